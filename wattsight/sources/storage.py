"""Write-once storage of job outputs.

Jobs never delete or overwrite what is already stored: every write goes to a
folder that did not exist before.  A result that may be written more than
once (a micro-batch replayed after a failure, a model retrained) is kept as
attempts ``<folder>/attempt=<stamp>``; readers take the first attempt whose
commit finished (``_SUCCESS``) for replayable outputs, or the newest one for
versions such as models.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from wattsight.sources.files import children, is_complete, is_file


def appended_folder(target: str) -> str:
    """Where batches appended to the table at ``target`` lie: a folder beside it."""
    return f"{target.rstrip('/').removesuffix('.parquet')}.appended"


def deleted_folder(target: str) -> str:
    """Where the keys of rows deleted from the table at ``target`` lie: a folder beside it."""
    return f"{target.rstrip('/').removesuffix('.parquet')}.deleted"


def new_stamp() -> str:
    """A sortable, unique folder suffix: UTC time to the microsecond plus a random tail."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def _children(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    return [f"{folder.rstrip('/')}/{n}" for n in children(spark, folder) if n.startswith(prefix)]


def attempts(spark: SparkSession, folder: str) -> list[str]:
    """Committed attempts of a folder, oldest first."""
    return [p for p in _children(spark, folder, "attempt=") if is_complete(spark, p)]


def first_attempt(spark: SparkSession, folder: str) -> str | None:
    found = attempts(spark, folder)
    return found[0] if found else None


def latest_attempt(spark: SparkSession, folder: str) -> str | None:
    found = attempts(spark, folder)
    return found[-1] if found else None


def write_once(df: DataFrame, folder: str) -> str:
    """Write ``df`` unless a committed attempt exists; return the attempt to read.

    Used where a rerun must produce the same rows (a replayed micro-batch):
    the first committed attempt stays the answer and nothing is replaced.
    """
    spark = df.sparkSession
    done = first_attempt(spark, folder)
    if done:
        return done
    target = f"{folder.rstrip('/')}/attempt={new_stamp()}"
    df.write.parquet(target)
    return target


def write_version(df: DataFrame, folder: str, partition_by: str | None = None) -> str:
    """Write ``df`` as a new attempt of ``folder``, with a folder for each value of the
    column ``partition_by`` if one is named, and return its path."""
    target = f"{folder.rstrip('/')}/attempt={new_stamp()}"
    df.write.parquet(target, partitionBy=partition_by)
    return target


def batch_paths(spark: SparkSession, folder: str) -> list[str]:
    """For each ``batch=<id>`` of a folder, its first committed attempt."""
    paths = []
    for batch in _children(spark, folder, "batch="):
        done = first_attempt(spark, batch)
        if done:
            paths.append(done)
    return paths


def stored_paths(spark: SparkSession, target: str) -> list[str]:
    """What makes up the table at ``target``: its own files, if it has any, and every
    batch appended to it whose commit finished.  Readers follow this list, so a batch
    that was cut short is never seen, and a batch is seen whole."""
    own = [target] if is_file(spark, target) or children(spark, target) else []
    return own + batch_paths(spark, appended_folder(target))


def read_stored(spark: SparkSession, target: str) -> DataFrame:
    """The rows of a stored table of any schema."""
    return spark.read.parquet(*(stored_paths(spark, target) or [target]))


def append_batch(df: DataFrame, folder: str) -> None:
    """Add the rows to a folder of batches as one more, all or none of them."""
    write_version(df, f"{folder.rstrip('/')}/batch={new_stamp()}")
