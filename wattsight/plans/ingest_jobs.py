"""Load, export and delete jobs over a folder of stored tables.

Writes never touch the folder a job reads from unless it is the target of an
idempotent load, and never replace stored files.  Quarantine reports, exports
and post-delete tables go to ``out_dir``, by default a new folder per run
under the session's shared working folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.operators import changes, ingest
from wattsight.session import dataset_key, work_dir
from wattsight.sources.sinks import append_rows, has_rows, load_if_empty, write_csv, write_table
from wattsight.sources.storage import new_stamp, read_stored
from wattsight.sources.tables import arrange_table, log_deletes, read_table, table_path
from wattsight.sources.workbooks import read_energy_workbooks


def default_out_dir(spark: SparkSession, tables_dir: str, job: str) -> str:
    """A new folder per run, ``<shared working folder>/<job>/<dataset key>/run=<stamp>``,
    so a run never writes over an earlier run's outputs."""
    return f"{work_dir(spark)}/{job}/{dataset_key(tables_dir)}/run={new_stamp()}"


def energy_workbook_load(spark: SparkSession, tables_dir: str, target_dir: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Load workbook rows (``energy_raw``) into ``energy_usage``.

    Rows without a date are written to the quarantine folder.  Missing
    facilities are registered and the readings written only when the target
    ``energy_usage`` holds no row, so a second run or a rerun after a stop
    changes nothing.  Returns the conformed batch either way.
    """
    target_dir = target_dir or tables_dir
    out_dir = out_dir or default_out_dir(spark, tables_dir, "energy_workbook_load")
    raw = read_table(spark, tables_dir, "energy_raw")
    _, undated = ingest.split_undated(raw)
    write_table(undated, f"{out_dir}/quarantine")
    batch = ingest.conform_energy_rows(raw)
    target = table_path(target_dir, "energy_usage")
    if not has_rows(spark, target):
        facilities = read_table(spark, target_dir, "facilities")
        new = ingest.missing_facilities(facilities, batch)
        if not new.isEmpty():
            append_rows(new, table_path(target_dir, "facilities"))
        load_if_empty(batch, target)
    return batch


def sensor_file_load(spark: SparkSession, tables_dir: str, target_dir: str | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """Load sensor export rows (``sensor_raw``) into ``maintenance_records``.

    Rows of facilities without assets go to the quarantine folder; the
    records are written only when the target table is empty.
    """
    target_dir = target_dir or tables_dir
    out_dir = out_dir or default_out_dir(spark, tables_dir, "sensor_file_load")
    raw = read_table(spark, tables_dir, "sensor_raw")
    assets = read_table(spark, tables_dir, "assets")
    _, unassigned = ingest.split_unassigned(raw, assets)
    write_table(unassigned, f"{out_dir}/quarantine")
    records = ingest.conform_sensor_rows(raw, assets)
    load_if_empty(records, table_path(target_dir, "maintenance_records"))
    return records


def energy_feature_export(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Workbook rows with calendar features, written as CSV with a header."""
    out_dir = out_dir or default_out_dir(spark, tables_dir, "energy_feature_export")
    features = ingest.energy_features(read_table(spark, tables_dir, "energy_raw"))
    write_csv(features, f"{out_dir}/csv")
    return features


def delete_request_apply(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Apply ``delete_requests``; write both tables without the deleted rows.

    The new tables go to ``out_dir`` (never over the tables read), the
    per-request statuses are returned.
    """
    out_dir = out_dir or default_out_dir(spark, tables_dir, "delete_request_apply")
    requests = read_table(spark, tables_dir, "delete_requests")
    energy = read_table(spark, tables_dir, "energy_usage")
    records = read_table(spark, tables_dir, "maintenance_records")
    statuses = changes.delete_statuses(requests, energy, records)
    write_table(statuses, f"{out_dir}/statuses")
    applied = spark.read.parquet(f"{out_dir}/statuses")
    write_table(changes.apply_energy_deletes(energy, applied), f"{out_dir}/energy_usage")
    write_table(changes.apply_record_deletes(records, applied),
                f"{out_dir}/maintenance_records")
    return applied.select("request_id", "domain", "record_id", "status")


def arrange_stored_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a copy of the readings by facility and time, from which later jobs read.

    A report on one facility then opens only that facility's files.  Run it again when many
    batches were added, which are read beside the copy until then.  Returns how many
    readings each facility has, and the first and last time.
    """
    arrange_table(spark, tables_dir, "energy_usage")
    return read_table(spark, tables_dir, "energy_usage").groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("readings"), F.min("timestamp").alias("first_reading"),
        F.max("timestamp").alias("last_reading"))


def delete_stored_rows(spark: SparkSession, tables_dir: str, requests: DataFrame | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Apply deletion requests for good: every later job leaves the deleted rows out.

    The keys of the rows go to the delete logs beside the stored tables, whose files stay
    as they are.  ``requests`` defaults to the stored ``delete_requests``.  A repeated run,
    or one after a stop, finds rows that are gone already and logs only the others.
    Returns each request's outcome, as ``delete_request_apply`` does.
    """
    out_dir = out_dir or default_out_dir(spark, tables_dir, "delete_stored_rows")
    if requests is None:
        requests = read_table(spark, tables_dir, "delete_requests")
    statuses = changes.delete_statuses(requests, read_table(spark, tables_dir, "energy_usage"),
                                       read_table(spark, tables_dir, "maintenance_records"))
    write_table(statuses, f"{out_dir}/statuses")
    applied = spark.read.parquet(f"{out_dir}/statuses")
    for domain, name in (("energy", "energy_usage"), ("maintenance", "maintenance_records")):
        gone = applied.where((F.col("status") == "deleted") & (F.col("domain") == domain))
        if not gone.isEmpty():
            log_deletes(gone, tables_dir, name)
    return applied.select("request_id", "domain", "record_id", "status")


def load_workbook_files(spark: SparkSession, upload_dir: str, target_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Load uploaded ``.xlsx`` workbooks straight into ``target_dir/energy_usage``.

    The same load as ``energy_workbook_load``, starting from the files: every
    workbook under ``upload_dir`` is read in parallel, rows without a date are
    quarantined, facilities are registered and the readings written only when
    the target table is empty.
    """
    out_dir = out_dir or default_out_dir(spark, upload_dir, "load_workbook_files")
    raw = read_energy_workbooks(spark, upload_dir, relative_to=upload_dir)
    _, undated = ingest.split_undated(raw)
    write_table(undated, f"{out_dir}/quarantine")
    batch = ingest.conform_energy_rows(raw)
    target = table_path(target_dir, "energy_usage")
    if not has_rows(spark, target):
        facilities_path = table_path(target_dir, "facilities")
        if has_rows(spark, facilities_path):
            new = ingest.missing_facilities(read_stored(spark, facilities_path), batch)
        else:
            new = ingest.missing_facilities(batch.limit(0).select("facility_id"), batch)
        if not new.isEmpty():
            append_rows(new, facilities_path)
        load_if_empty(batch, target)
    return batch
