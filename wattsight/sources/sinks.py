"""Idempotent and non-destructive writes of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattsight.sources.storage import append_batch, appended_folder, stored_paths


def has_rows(spark: SparkSession, path: str) -> bool:
    """Whether the table at ``path`` exists and holds at least one row.

    What a write leaves behind that was stopped before or during its commit does not count.
    """
    return any(not spark.read.parquet(p).isEmpty() for p in stored_paths(spark, path))


def append_rows(df: DataFrame, target: str) -> None:
    """Append ``df`` to the table at ``target``, which may not exist yet.

    The rows become a batch beside the table, which ``read_table`` and ``read_stored``
    see once its commit finished: after a stop at any moment either all of them are
    stored or none, and nothing that was stored before is touched.
    """
    append_batch(df, appended_folder(target))


def load_if_empty(df: DataFrame, target: str) -> bool:
    """Bulk load ``df`` into ``target`` only when the target has no row at all.

    A second run, or a rerun after a stop that had already committed, finds
    rows and writes nothing.  Returns whether the batch was written.
    """
    if has_rows(df.sparkSession, target):
        return False
    append_rows(df, target)
    return True


def write_table(df: DataFrame, target: str) -> None:
    """Write a full table to a new location; an existing one is an error,
    so nothing stored is ever replaced."""
    df.write.mode("errorifexists").parquet(target)


def write_csv(df: DataFrame, target: str) -> None:
    """CSV files with a header row and no index column, timestamps as text,
    into a new folder."""
    (df.write.mode("errorifexists").option("header", True)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(target))
