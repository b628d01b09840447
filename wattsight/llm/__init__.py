"""Operators that prepare text corpora for language-model training.

Nothing else in the library imports this subpackage.  Each module holds one
operator on DataFrames and, last in the file, the thin job of (spark,
tables_dir) that applies it to the stored tables.
"""
