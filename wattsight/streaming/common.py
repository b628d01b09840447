"""Shared plumbing of the micro-batch ingest jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattsight.session import temporary_settings
from wattsight.sources.files import is_file
from wattsight.sources.storage import batch_paths, first_attempt, write_once


def read_request_stream(spark: SparkSession, path: str, schema: StructType,
                        files_per_batch: int | None = None) -> DataFrame:
    """A request feed of Parquet files as a stream with a fixed schema.

    ``path`` is a folder that new files land in, or one file, which is then
    watched as the only matching name in its folder.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def write_batch(df: DataFrame, folder: str, batch_id: int) -> str:
    """Write one micro-batch's rows under ``folder/batch=<id>`` and return the
    path to read them from.  A replayed batch finds its committed output and
    keeps it, since a replay carries the same rows."""
    return write_once(df, f"{folder}/batch={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """All committed micro-batch outputs of a folder, or an empty frame."""
    paths = batch_paths(spark, folder)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def ids_before(spark: SparkSession, ledger: str, batch_id: int) -> int:
    """How many ids the batches before ``batch_id`` assigned.

    Batches are numbered without gaps and each ledger entry holds the running total, so
    only the entry before is read, however long the stream has been running.
    """
    before = first_attempt(spark, f"{ledger}/batch={batch_id - 1}")
    return int(spark.read.parquet(before).first()["total"]) if before else 0


def record_ledger(spark: SparkSession, ledger: str, batch_id: int, total: int) -> None:
    """Note how many ids were assigned up to and including this batch (kept as is if
    the batch is replayed)."""
    write_once(spark.createDataFrame([(total,)], "total long"), f"{ledger}/batch={batch_id}")


def run_until_caught_up(stream: DataFrame, checkpoint: str,
                        process: Callable[[DataFrame, int], None],
                        every: str | None = None) -> StreamingQuery | None:
    """Process everything available now and stop, or with ``every`` (such as
    '1 minute') keep running and return the started query.  Progress is
    checkpointed either way, so both modes resume where the other stopped."""
    writer = (stream.writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    query = _start_with_stored_state(stream.sparkSession, writer)
    if every:
        return query
    query.awaitTermination()
    return None


# A stream's state lies on the executors' disks, with its changes written to the checkpoint
# after each batch, so ids can be remembered for good without filling their memory.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _start_with_stored_state(spark: SparkSession, writer) -> StreamingQuery:
    """Start a stream whose state (if any) is kept on disk, with one partition per core.

    A stream copies the session's settings when it starts and keeps these in its
    checkpoint from then on, so they are set for the start only and put back right after.
    """
    settings = STATE_SETTINGS | {
        "spark.sql.shuffle.partitions": str(max(1, spark.sparkContext.defaultParallelism))}
    with temporary_settings(spark, settings):
        return writer.start()


def id_baseline(spark: SparkSession, stored: DataFrame, path: str) -> int:
    """The highest stored id when the stream first started.

    It is written next to the stream's checkpoint on the first run and read
    back on every restart, so ids continue from the same point even when the
    stream appends into the table it was started from.  (The aggregate is
    only computed when no committed baseline exists.)
    """
    done = write_once(
        stored.agg(F.coalesce(F.max("record_id"), F.lit(0)).cast("long").alias("max_id")), path)
    return int(spark.read.parquet(done).first()["max_id"])


def appended_rows(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The rows a stream appended to a target folder, one committed folder per batch."""
    return read_batches(spark, target, schema)
