"""Structured Streaming ingest of client requests.

Each job reads its request feed with ``readStream`` and an explicit schema,
processes micro-batches with ``foreachBatch`` and keeps its progress in a
checkpoint folder, so a stopped job resumes where it left off.  Every
micro-batch writes its outputs once under ``batch=<id>``; a batch replayed
after a failure between write and commit finds its committed output and keeps
it, so nothing is appended twice and nothing stored is replaced.
"""
