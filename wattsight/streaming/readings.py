"""Streaming ingest of client-submitted meter readings.

One stream over ``reading_requests`` drops redelivered copies by their request id,
however late they or their originals arrive, validates each request,
quarantines the rejected ones with a reason, numbers the accepted ones above
every stored ``record_id`` in arrival order and appends them to the readings
table.  Per micro-batch it also writes the z-score flags against the stored
history and partial hourly aggregates.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

from wattsight.operators import changes
from wattsight.operators.energy import facility_power_stats
from wattsight.operators.joins import join_small
from wattsight.operators.ordinals import assign_dense_ids
from wattsight.schemas import ENERGY_USAGE, READING_REQUESTS
from wattsight.session import dataset_key, state_dir
from wattsight.sources.tables import read_table, table_path
from wattsight.sources.storage import batch_paths, write_once
from wattsight.streaming.common import (appended_rows, id_baseline, ids_before, read_batches,
                                        read_request_stream, record_ledger,
                                        run_until_caught_up, write_batch)

LATE_AFTER_WINDOW = "2 hours"

ACCEPTED = StructType([
    StructField("request_id", LongType()), StructField("record_id", LongType()),
    StructField("facility_id", LongType()), StructField("timestamp", TimestampNTZType()),
    StructField("power_consumption", DoubleType()), StructField("outdoor_temp", DoubleType()),
    StructField("occupancy", DoubleType()), StructField("received_at", TimestampNTZType())])
REJECTED = StructType([
    StructField("request_id", LongType()), StructField("reason", StringType()),
    StructField("raw_timestamp", StringType())])
FLAGS = StructType([
    StructField("request_id", LongType()), StructField("facility_id", LongType()),
    StructField("timestamp", TimestampNTZType()),
    StructField("power_consumption", DoubleType()), StructField("z_score", DoubleType()),
    StructField("type", StringType())])
HOURLY_PARTS = StructType([
    StructField("facility_id", LongType()), StructField("window_start", TimestampNTZType()),
    StructField("readings", LongType()), StructField("power_sum", DoubleType()),
    StructField("power_count", LongType()), StructField("late_dropped", LongType())])


def reading_stream_dir(spark: SparkSession, tables_dir: str) -> str:
    """Default folder of the stream's checkpoint and outputs for a dataset."""
    return f"{state_dir(spark)}/reading_stream/{dataset_key(tables_dir)}"


def z_flags(accepted: DataFrame, stats: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Accepted readings beyond ``threshold`` deviations of the stored history."""
    joined = join_small(accepted, stats, ["facility_id"], "inner", salt_from=["request_id"])
    z = F.try_divide(F.col("power_consumption") - F.col("power_mean"),
                     F.when(F.col("power_sd") != 0, F.col("power_sd")))
    flagged = joined.withColumn("z_score", z).where(F.abs(F.col("z_score")) > threshold)
    return flagged.select("request_id", "facility_id", "timestamp", "power_consumption",
                          "z_score",
                          F.when(F.col("z_score") > 0, F.lit("spike")).otherwise(F.lit("drop"))
                          .alias("type"))


def hourly_parts(accepted: DataFrame) -> DataFrame:
    """Per facility and clock hour of reading time: this batch's partial counts.

    A reading counts when it was received at most ``LATE_AFTER_WINDOW`` after
    the end of its hour; otherwise it is counted as dropped.  Each reading's
    lateness depends only on its own two times, so partial counts of separate
    micro-batches add up to the same totals however the stream is batched.
    """
    # Plain subtraction keeps wall-clock hours; truncating would go by the session's zone.
    start = F.expr("timestamp - make_dt_interval(0, 0, minute(timestamp), extract(SECOND FROM timestamp))")
    late = F.col("received_at") > start + F.expr(f"INTERVAL 1 HOUR + INTERVAL {LATE_AFTER_WINDOW}")
    rows = accepted.select("facility_id", start.alias("window_start"), "power_consumption",
                           late.alias("late"))
    return rows.groupBy("facility_id", "window_start").agg(
        F.count_if(~F.col("late")).alias("readings"),
        F.sum(F.when(~F.col("late"), F.col("power_consumption"))).alias("power_sum"),
        F.count(F.when(~F.col("late"), F.col("power_consumption"))).alias("power_count"),
        F.count_if(F.col("late")).alias("late_dropped"))


def run_reading_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       target_dir: str | None = None, threshold: float = 2.0,
                       files_per_batch: int | None = None, every: str | None = None) -> str:
    """Run (or resume) the reading stream until it has caught up; returns its folder.

    Accepted readings are appended to ``target_dir`` (default ``<out>/energy_usage``)
    as one committed folder per micro-batch; ``appended_readings`` reads them.  With
    ``sources.tables.appended_path`` as the target they become part of the stored table.
    With ``every`` (a trigger interval) the stream keeps running in the
    background instead; ``spark.streams`` lists it.
    """
    out = out_dir or reading_stream_dir(spark, tables_dir)
    target = target_dir or f"{out}/energy_usage"
    stored = read_table(spark, tables_dir, "energy_usage")
    # Ids of deleted rows are not given again, since the delete log would hide the new rows too.
    base = id_baseline(spark, read_table(spark, tables_dir, "energy_usage", deleted=True), f"{out}/baseline/max_id")
    # Statistics of the history as stored when the stream first started, kept
    # with the stream so that a restart does not count readings it appended.
    stats = spark.read.parquet(write_once(
        facility_power_stats(stored).select("facility_id", "power_mean", "power_sd"),
        f"{out}/baseline/stats"))
    ledger = f"{out}/ledger"

    def process(batch: DataFrame, batch_id: int) -> None:
        # The batch feeds several writes; keep it instead of re-reading the source.
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _process(batch, batch_id)
        finally:
            batch.unpersist()

    def _process(batch: DataFrame, batch_id: int) -> None:
        accepted, rejected = changes.validate_reading_requests(batch)
        write_batch(rejected, f"{out}/rejected", batch_id)
        before = ids_before(spark, ledger, batch_id)
        numbered = assign_dense_ids(accepted, [F.col("received_at"), F.col("request_id")],
                                    "record_id", start=base + before + 1)
        done = spark.read.parquet(write_batch(numbered.select(*ACCEPTED.fieldNames()),
                                              f"{out}/accepted", batch_id))
        write_batch(done.select("record_id", "facility_id", "timestamp", "power_consumption",
                                "outdoor_temp", "occupancy"), target, batch_id)
        write_batch(z_flags(done, stats, threshold), f"{out}/flags", batch_id)
        write_batch(hourly_parts(done), f"{out}/hourly", batch_id)
        record_ledger(spark, ledger, batch_id, before + done.count())

    stream = read_request_stream(spark, table_path(tables_dir, "reading_requests"),
                                 READING_REQUESTS, files_per_batch)
    # Ids are remembered for good, spread over the state partitions: a request may arrive
    # at any time after newer ones, and its copy at any time after it.
    deduped = stream.dropDuplicates(["request_id"])
    run_until_caught_up(deduped, f"{out}/checkpoint", process, every)
    return out


def reading_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted, de-duplicated readings with their new record ids."""
    out = run_reading_stream(spark, tables_dir)
    return read_batches(spark, f"{out}/accepted", ACCEPTED).drop("received_at")


def rejected_reading_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine report: each rejected request once, with its first reason."""
    out = run_reading_stream(spark, tables_dir)
    return read_batches(spark, f"{out}/rejected", REJECTED)


def streaming_anomaly_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed readings beyond two deviations of their facility's stored history."""
    out = run_reading_stream(spark, tables_dir)
    return read_batches(spark, f"{out}/flags", FLAGS)


def streaming_hourly_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly counts and mean power of streamed readings, late ones dropped."""
    return hourly_totals(spark, run_reading_stream(spark, tables_dir))


def hourly_totals(spark: SparkSession, out: str) -> DataFrame:
    """Sum the per-batch hourly partial counts of a stream folder."""
    parts = read_batches(spark, f"{out}/hourly", HOURLY_PARTS)
    totals = parts.groupBy("facility_id", "window_start").agg(
        F.sum("readings").alias("readings"), F.sum("power_sum").alias("power_sum"),
        F.sum("power_count").alias("power_count"), F.sum("late_dropped").alias("late_dropped"))
    return totals.select(
        "facility_id", "window_start", "readings",
        F.try_divide(F.col("power_sum"), F.when(F.col("power_count") > 0, F.col("power_count")))
        .alias("avg_consumption"),
        "late_dropped")


def appended_readings(spark: SparkSession, out: str, target_dir: str | None = None) -> DataFrame:
    """The readings a reading stream appended (to ``target_dir`` or its default)."""
    return appended_rows(spark, target_dir or f"{out}/energy_usage", ENERGY_USAGE)
