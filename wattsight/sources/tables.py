"""Stored tables as Parquet folders or files, read with their fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from wattsight.schemas import SENSOR_RAW, TABLES
from wattsight.sources.arranged import ARRANGED_BY, arranged_copy, table_parts, write_arranged
from wattsight.sources.storage import append_batch, appended_folder, batch_paths, deleted_folder, stored_paths


def table_path(tables_dir: str, name: str) -> str:
    """Location of a stored table: ``<dir>/<name>.parquet`` (file or folder)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def appended_path(tables_dir: str, name: str) -> str:
    """Folder of the batches appended to a stored table, beside the table itself.

    A stream or load that is given this folder as its target makes its rows part of
    the table, without touching the files already stored.
    """
    return appended_folder(table_path(tables_dir, name))


# What names a row to be deleted; tables without an entry have no deletions.
DELETE_KEYS = {"energy_usage": ["record_id", "facility_id"], "maintenance_records": ["record_id"]}


def read_table(spark: SparkSession, tables_dir: str, name: str, deleted: bool = False) -> DataFrame:
    """Read one stored table with its explicit schema (no inference): the stored
    files and every committed batch appended to them, without the rows that its
    delete log names (``deleted`` keeps those too).  Where a copy arranged for lookups
    holds some of them, they are read from there.

    The log holds keys only, so the planner sends it to the scanning tasks while its files
    are small, and shuffles both sides by key beyond that.
    """
    path = table_path(tables_dir, name)
    copy, others = arranged_copy(spark, path) if name in ARRANGED_BY else (None, stored_paths(spark, path))
    reader = spark.read.schema(TABLES[name])
    rows = reader.parquet(*(others or [path])) if others or not copy else None
    if copy:
        arranged = reader.parquet(copy).select(*TABLES[name].fieldNames())
        rows = arranged.union(rows) if rows else arranged
    gone = [] if deleted or name not in DELETE_KEYS else batch_paths(spark, deleted_folder(path))
    return without_deleted(rows, name, gone) if gone else rows


def arrange_table(spark: SparkSession, tables_dir: str, name: str) -> None:
    """Write a copy of a stored table that later reads open only in part; see ``ARRANGED_BY``."""
    path = table_path(tables_dir, name)
    parts = table_parts(spark, path)
    if parts:
        rows = spark.read.schema(TABLES[name]).parquet(*parts.values())
        write_arranged(rows, list(parts), path, ARRANGED_BY[name])


def without_deleted(rows: DataFrame, name: str, logs: list[str]) -> DataFrame:
    """``rows`` of the table ``name`` without those that the log files name."""
    keys = DELETE_KEYS[name]
    log = rows.sparkSession.read.schema(StructType([TABLES[name][key] for key in keys])).parquet(*logs)
    return rows.join(log, keys, "left_anti").select(*rows.columns)


def log_deletes(keys: DataFrame, tables_dir: str, name: str) -> None:
    """Delete rows from a stored table by adding their keys to its delete log."""
    append_batch(keys.select(*DELETE_KEYS[name]), deleted_folder(table_path(tables_dir, name)))


# Header names of the sensor CSV export and the column each one becomes.
SENSOR_CSV_HEADERS = [
    ("UDI", "udi"), ("Product ID", "product_id"), ("Type", "type"),
    ("Air temperature [K]", "air_temperature"),
    ("Process temperature [K]", "process_temperature"),
    ("Rotational speed [rpm]", "rotational_speed"), ("Torque [Nm]", "torque"),
    ("Tool wear [min]", "tool_wear"), ("Machine failure", "machine_failure"),
    ("TWF", "twf"), ("HDF", "hdf"), ("PWF", "pwf"), ("OSF", "osf"), ("RNF", "rnf"),
]


def read_sensor_csv(spark: SparkSession, path: str, facility_id: int | None = None) -> DataFrame:
    """Sensor CSV exports with a header row, read with an explicit schema.

    A file whose headings differ from ``SENSOR_CSV_HEADERS`` fails the read, which names
    it.  Columns are renamed to snake case, giving the ``sensor_raw`` layout.  The facility
    is ``facility_id``, or without it the number in each file's ``facility_id=<n>`` folder.
    Quotes inside a quoted field are doubled; text keeps its spaces, backslashes and line
    breaks, and an empty field is null.
    """
    fields = [StructField(header, SENSOR_RAW[name].dataType, True) for header, name in SENSOR_CSV_HEADERS]
    if facility_id is None:
        fields.append(SENSOR_RAW["facility_id"])
    raw = (spark.read.schema(StructType(fields)).option("header", True)
           .option("enforceSchema", False).option("mode", "FAILFAST")
           .option("multiLine", True).option("escape", '"').csv(path))
    facility = F.col("facility_id") if facility_id is None else F.lit(facility_id).cast("long")
    renamed = raw.select(facility.alias("facility_id"), *[
        F.col(f"`{header}`").alias(name) for header, name in SENSOR_CSV_HEADERS])
    return renamed.select(*SENSOR_RAW.fieldNames())
