"""Copies of stored tables arranged for lookups, so that a scan opens few files.

A copy has one folder per value of the table's first arranging column, whose files follow
each other in the second.  A filter on the first column then opens only that value's folder,
and one on the second skips row groups by their stored extremes.

Each copy comes with a list of the parts of the table that it holds.  Parts added later are
read beside it; a copy of a table that was replaced since is not read any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattsight.sources.files import data_mark
from wattsight.sources.storage import latest_attempt, stored_paths, write_version

# By what each table with a copy is arranged.
ARRANGED_BY = {"energy_usage": ("facility_id", "timestamp")}


def arranged_folder(target: str) -> str:
    """Where copies of the table at ``target`` lie: a folder beside it."""
    return f"{target.rstrip('/').removesuffix('.parquet')}.arranged"


def table_parts(spark: SparkSession, target: str) -> dict[tuple[str, str], str]:
    """The path of each part of a stored table, by the part's place beside the table and a
    mark of its state.  Appended batches never change, so only the table's own files have one."""
    beside = target.rstrip("/").rpartition("/")[0]
    return {(path.removeprefix(beside), data_mark(spark, path) if path == target else ""): path
            for path in stored_paths(spark, target)}


def write_arranged(rows: DataFrame, parts: list[tuple[str, str]], target: str, keys: tuple[str, str]) -> None:
    """Store ``rows``, which are all rows of these parts of a table, as its newest copy.

    Rows are dealt out by ranges of both keys, so a value with many rows is written by many
    tasks.  The list of parts is written last: a copy that was cut short is never read.
    """
    folder = arranged_folder(target)
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    copy = write_version(ordered, f"{folder}/rows", partition_by=keys[0])
    listed = rows.sparkSession.createDataFrame([(*part, copy.removeprefix(folder)) for part in parts],
                                               "part string, mark string, copy string")
    write_version(listed.coalesce(1), f"{folder}/contents")


def arranged_copy(spark: SparkSession, target: str) -> tuple[str | None, list[str]]:
    """(copy, others): the newest copy of a table, if there is one of its present state, and
    the parts that are not in it."""
    newest = latest_attempt(spark, f"{arranged_folder(target)}/contents")
    if newest is None:
        return None, stored_paths(spark, target)
    parts = table_parts(spark, target)
    held = {(row["part"], row["mark"]): row["copy"] for row in spark.read.parquet(newest).collect()}
    if not held or not held.keys() <= parts.keys():
        return None, list(parts.values())
    return (arranged_folder(target) + next(iter(held.values())),
            [path for part, path in parts.items() if part not in held])
