"""Energy report jobs over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattsight.operators import energy as ops
from wattsight.operators import rules
from wattsight.sources.tables import read_table


def _energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "energy_usage")


def energy_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, peak, lowest consumption and peak time per facility."""
    return ops.energy_summary(_energy(spark, tables_dir))


def meter_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of time without a consumption value per facility."""
    return ops.meter_outages(_energy(spark, tables_dir))


def hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean consumption per facility and hour of day."""
    return ops.hourly_profile(_energy(spark, tables_dir))


def weekend_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean consumption on weekdays and weekends per facility."""
    return ops.weekend_profile(_energy(spark, tables_dir))


def day_of_week_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean consumption per day of week, seven rows per facility."""
    return ops.day_of_week_profile(_energy(spark, tables_dir))


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean consumption and temperature per calendar month."""
    return ops.monthly_trend(_energy(spark, tables_dir))


def temperature_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of consumption and outdoor temperature."""
    return ops.temperature_correlation(_energy(spark, tables_dir))


def temperature_band_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean consumption per outdoor temperature band."""
    return ops.temperature_band_profile(_energy(spark, tables_dir))


def zscore_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All readings beyond two standard deviations of their facility mean."""
    return ops.zscore_anomalies(_energy(spark, tables_dir))


def anomaly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anomaly count and share per facility."""
    return ops.anomaly_totals(_energy(spark, tables_dir))


def idle_waste(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unoccupied above-average readings per facility."""
    return ops.idle_waste(_energy(spark, tables_dir))


def load_gauges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load-factor and weekend-ratio gauges per facility."""
    return ops.load_gauges(_energy(spark, tables_dir))


def top_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifteen strongest spikes and drops per facility in time order."""
    return ops.top_anomalies(_energy(spark, tables_dir))


def filter_anomalies(spark: SparkSession, tables_dir: str, kind: str = "drop",
                     search: str = "2024-0") -> DataFrame:
    """The top anomalies filtered by type and timestamp text."""
    return ops.filter_anomalies(ops.top_anomalies(_energy(spark, tables_dir)), kind, search)


def anomaly_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reading at each requested facility and time, with its z context."""
    return ops.anomaly_detail(_energy(spark, tables_dir),
                              read_table(spark, tables_dir, "detail_targets"))


def anomaly_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings two hours either side of each requested reading."""
    return ops.anomaly_context(_energy(spark, tables_dir),
                               read_table(spark, tables_dir, "detail_targets"))


def recent_energy_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty latest readings per facility."""
    return ops.recent_energy_readings(_energy(spark, tables_dir))


def scatter_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable sample of 500 readings per facility."""
    return ops.scatter_sample(_energy(spark, tables_dir))


def energy_quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values, repeated timestamps and off-grid readings per facility."""
    return ops.energy_quality_audit(_energy(spark, tables_dir))


def facility_energy_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline energy figures for every registered facility."""
    return ops.facility_energy_scorecard(read_table(spark, tables_dir, "facilities"),
                                         _energy(spark, tables_dir))


def rule_weekend_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekend consumption close to weekday levels."""
    return rules.rule_weekend_load(_energy(spark, tables_dir))


def rule_peak_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hour with the highest mean consumption."""
    return rules.rule_peak_hour(_energy(spark, tables_dir))


def rule_idle_waste(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Above-average consumption while unoccupied."""
    return rules.rule_idle_waste(_energy(spark, tables_dir))


def rule_temperature_driver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cooling or heating load driven by outdoor temperature."""
    return rules.rule_temperature_driver(_energy(spark, tables_dir))


def rule_worst_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A day of week far above the lowest one."""
    return rules.rule_worst_day(_energy(spark, tables_dir))


def rule_anomaly_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistical anomaly count and listed spikes."""
    return rules.rule_anomaly_rate(_energy(spark, tables_dir))


def energy_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All six energy rules that fire, per facility, in rule order."""
    return rules.energy_recommendations(_energy(spark, tables_dir))
