"""Maintenance report jobs over a folder of stored tables.

Reports that need a failure probability read the scored table written by
``wattsight.plans.model_jobs.failure_scoring`` (or any frame with a
``failure_probability`` column passed to the operators directly).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattsight.operators import maintenance as ops
from wattsight.operators import rules
from wattsight.sources.tables import read_table


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "maintenance_records")


def _assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "assets")


def asset_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every asset's facility, id and type."""
    return ops.asset_list(_assets(spark, tables_dir))


def failure_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per asset and logged failure type."""
    return ops.failure_breakdown(_records(spark, tables_dir), _assets(spark, tables_dir))


def asset_dominant_failure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each asset's commonest logged failure type and its share."""
    return ops.asset_dominant_failure(_records(spark, tables_dir), _assets(spark, tables_dir))


def fleet_dominant_failure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each facility's commonest failure type, share and assets affected."""
    return ops.fleet_dominant_failure(_records(spark, tables_dir), _assets(spark, tables_dir))


def rule_systemic_failure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A failure type above 40% of a facility's logged failures."""
    return rules.rule_systemic_failure(
        ops.fleet_dominant_failure(_records(spark, tables_dir), _assets(spark, tables_dir)))


def recent_maintenance_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty latest records per facility by record id."""
    return ops.recent_maintenance_records(_records(spark, tables_dir),
                                          _assets(spark, tables_dir))


def sensor_label_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per facility and failure label of the raw sensor exports."""
    return ops.sensor_label_profile(read_table(spark, tables_dir, "sensor_raw"))
