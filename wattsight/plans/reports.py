"""Refreshing a dashboard's report tables after the stored data changed.

The changed table is written once, and every report of the domain is computed from
that one state, each scanning only the columns it needs.  A report is stored as a new
version, which readers take from then on (``latest_report``); nothing is cached.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.operators import changes, rules
from wattsight.operators import energy as eops
from wattsight.operators import maintenance as mops
from wattsight.operators.joins import join_small
from wattsight.session import dataset_key, state_dir
from wattsight.sources.storage import latest_attempt, write_version
from wattsight.sources.tables import read_table
from wattsight.streaming import readings, records
from wattsight.streaming.common import read_batches

ENERGY_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "energy_summary": eops.energy_summary,
    "hourly_profile": eops.hourly_profile,
    "weekend_profile": eops.weekend_profile,
    "day_of_week_profile": eops.day_of_week_profile,
    "monthly_trend": eops.monthly_trend,
    "temperature_correlation": eops.temperature_correlation,
    "temperature_band_profile": eops.temperature_band_profile,
    "scatter_sample": eops.scatter_sample,
    "anomaly_totals": eops.anomaly_totals,
    "top_anomalies": eops.top_anomalies,
    "energy_recommendations": rules.energy_recommendations,
    "recent_energy_readings": eops.recent_energy_readings,
}

MAINTENANCE_REPORTS: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "asset_health": mops.asset_health,
    "high_risk_total": mops.high_risk_total,
    "maintenance_alerts": mops.maintenance_alerts,
    "maintenance_recommendations": rules.maintenance_recommendations,
    "recent_maintenance_records": mops.recent_maintenance_records,
    "asset_list": lambda scored, assets: mops.asset_list(assets),
}


def reports_dir(spark: SparkSession, tables_dir: str) -> str:
    """Default folder of a dataset's written reports."""
    return f"{state_dir(spark)}/reports/{dataset_key(tables_dir)}"


def latest_report(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The current version of a written report."""
    return spark.read.parquet(latest_attempt(spark, f"{out_dir}/{name}"))


def _changed(spark: SparkSession, tables_dir: str, name: str, accepted: DataFrame,
             apply: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """A stored table without its deleted rows, plus the accepted ones, each once.

    Accepted rows may have been stored by an earlier run; they are taken out first, so
    that deletions touch only what was stored before.
    """
    def before(table: str) -> DataFrame:
        stored = read_table(spark, tables_dir, table)
        if table != name:
            return stored
        return join_small(stored, accepted.select("record_id"), ["record_id"], "left_anti")

    statuses = changes.delete_statuses(read_table(spark, tables_dir, "delete_requests"),
                                       before("energy_usage"), before("maintenance_records"))
    kept = apply(before(name), statuses)
    return kept.unionByName(accepted.select(*kept.columns))


def _write_reports(reports: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each report as its new version: (report, rows_written, facilities)."""
    listed = []
    for name, report in reports.items():
        written = report.sparkSession.read.parquet(write_version(report, f"{out_dir}/{name}"))
        listed.append(written.agg(F.count(F.lit(1)).alias("rows_written"),
                                  F.count_distinct("facility_id").alias("facilities"))
                      .select(F.lit(name).alias("report"), "rows_written", "facilities"))
    return reduce(DataFrame.unionAll, listed)


def refresh_energy_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply new and deleted readings, then rewrite every energy report.

    Returns one row per report with its rows and facilities and the number of readings
    that all of them were computed from.
    """
    out = out_dir or reports_dir(spark, tables_dir)
    stream = readings.run_reading_stream(spark, tables_dir)
    accepted = read_batches(spark, f"{stream}/accepted", readings.ACCEPTED).withColumnRenamed(
        "received_at", "_received_at")
    changed = _changed(spark, tables_dir, "energy_usage", accepted, changes.apply_energy_deletes)
    energy = spark.read.parquet(write_version(changed, f"{out}/changed_energy_usage"))
    listed = _write_reports({name: report(energy) for name, report in ENERGY_REPORTS.items()}, out)
    return listed.withColumn("readings", F.lit(energy.count()).cast("long"))


def refresh_maintenance_reports(spark: SparkSession, tables_dir: str,
                                score: Callable[[DataFrame], DataFrame],
                                out_dir: str | None = None) -> DataFrame:
    """Apply new and deleted maintenance records, then rewrite every maintenance report.

    ``score`` adds ``failure_probability`` to the records; it runs once for all reports.
    Returns one row per report, as ``refresh_energy_reports`` does, with ``records``.
    """
    out = out_dir or reports_dir(spark, tables_dir)
    stream = records.run_record_stream(spark, tables_dir)
    accepted = read_batches(spark, f"{stream}/accepted", records.ACCEPTED)
    changed = _changed(spark, tables_dir, "maintenance_records", accepted, changes.apply_record_deletes)
    scored = spark.read.parquet(write_version(score(changed), f"{out}/changed_maintenance_records"))
    assets = read_table(spark, tables_dir, "assets")
    listed = _write_reports(
        {name: report(scored, assets) for name, report in MAINTENANCE_REPORTS.items()}, out)
    return listed.withColumn("records", F.lit(scored.count()).cast("long"))
