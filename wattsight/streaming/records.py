"""Streaming ingest of hand-entered maintenance records.

Requests are validated (known asset, complete values, exact product type),
their failure type normalised, and accepted records numbered above every
stored ``record_id`` in arrival order and appended to the records table;
rejected ones go to a quarantine folder with the first reason they fail.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wattsight.operators import changes
from wattsight.operators.ordinals import assign_dense_ids
from wattsight.schemas import MAINTENANCE_RECORDS, RECORD_REQUESTS
from wattsight.session import dataset_key, state_dir
from wattsight.sources.tables import read_table, table_path
from wattsight.streaming.common import (id_baseline, ids_before, read_batches,
                                        read_request_stream, record_ledger,
                                        run_until_caught_up, write_batch)

ACCEPTED = StructType(
    [RECORD_REQUESTS["request_id"]] + list(MAINTENANCE_RECORDS.fields)
    + [RECORD_REQUESTS["received_at"]])
REJECTED = StructType([
    RECORD_REQUESTS["request_id"], StructField("reason", StringType()),
    RECORD_REQUESTS["product_type"]])


def record_stream_dir(spark: SparkSession, tables_dir: str) -> str:
    """Default folder of the stream's checkpoint and outputs for a dataset."""
    return f"{state_dir(spark)}/record_stream/{dataset_key(tables_dir)}"


def run_record_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      target_dir: str | None = None, every: str | None = None) -> str:
    """Run (or resume) the record stream until it has caught up, or with
    ``every`` keep it running in the background; returns its folder."""
    out = out_dir or record_stream_dir(spark, tables_dir)
    target = target_dir or f"{out}/maintenance_records"
    # Ids of deleted rows are not given again, since the delete log would hide the new rows too.
    base = id_baseline(spark, read_table(spark, tables_dir, "maintenance_records", deleted=True), f"{out}/baseline/max_id")
    assets = read_table(spark, tables_dir, "assets").select("asset_id")
    ledger = f"{out}/ledger"

    def process(batch: DataFrame, batch_id: int) -> None:
        # The batch feeds several writes; keep it instead of re-reading the source.
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _process(batch, batch_id)
        finally:
            batch.unpersist()

    def _process(batch: DataFrame, batch_id: int) -> None:
        accepted, rejected = changes.validate_record_requests(batch, assets)
        write_batch(rejected, f"{out}/rejected", batch_id)
        before = ids_before(spark, ledger, batch_id)
        numbered = assign_dense_ids(accepted, [F.col("received_at"), F.col("request_id")],
                                    "record_id", start=base + before + 1)
        done = spark.read.parquet(write_batch(numbered.select(*ACCEPTED.fieldNames()),
                                              f"{out}/accepted", batch_id))
        write_batch(done.select(*MAINTENANCE_RECORDS.fieldNames()), target, batch_id)
        record_ledger(spark, ledger, batch_id, before + done.count())

    stream = read_request_stream(spark, table_path(tables_dir, "record_requests"),
                                 RECORD_REQUESTS)
    run_until_caught_up(stream, f"{out}/checkpoint", process, every)
    return out


def record_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted hand-entered records with their new record ids."""
    out = run_record_stream(spark, tables_dir)
    return read_batches(spark, f"{out}/accepted", ACCEPTED).drop("received_at")


def rejected_record_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine report of hand-entered records, with the first reason."""
    out = run_record_stream(spark, tables_dir)
    return read_batches(spark, f"{out}/rejected", REJECTED)
