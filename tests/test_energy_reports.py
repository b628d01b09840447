"""Energy reports against independent DuckDB SQL over the sf0.01 tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows
from wattsight.plans import energy_jobs as jobs
from wattsight.plans import energy_sql as sql

CASES = [
    ("meter_outages", sql.METER_OUTAGES_SQL),
    ("energy_summary", sql.ENERGY_SUMMARY_SQL),
    ("hourly_profile", sql.HOURLY_PROFILE_SQL),
    ("weekend_profile", sql.WEEKEND_PROFILE_SQL),
    ("day_of_week_profile", sql.DAY_OF_WEEK_PROFILE_SQL),
    ("monthly_trend", sql.MONTHLY_TREND_SQL),
    ("temperature_correlation", sql.TEMPERATURE_CORRELATION_SQL),
    ("temperature_band_profile", sql.TEMPERATURE_BAND_PROFILE_SQL),
    ("zscore_anomalies", sql.ZSCORE_ANOMALIES_SQL),
    ("anomaly_totals", sql.ANOMALY_TOTALS_SQL),
    ("idle_waste", sql.IDLE_WASTE_SQL),
    ("load_gauges", sql.LOAD_GAUGES_SQL),
    ("top_anomalies", sql.TOP_ANOMALIES_SQL),
    ("filter_anomalies", sql.FILTER_ANOMALIES_SQL),
    ("anomaly_detail", sql.ANOMALY_DETAIL_SQL),
    ("anomaly_context", sql.ANOMALY_CONTEXT_SQL),
    ("recent_energy_readings", sql.RECENT_ENERGY_READINGS_SQL),
    ("scatter_sample", sql.SCATTER_SAMPLE_SQL),
    ("energy_quality_audit", sql.ENERGY_QUALITY_AUDIT_SQL),
    ("facility_energy_scorecard", sql.FACILITY_ENERGY_SCORECARD_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_energy_report_matches_sql(spark, duck, tables_dir, name, query):
    assert_same_rows(getattr(jobs, name)(spark, tables_dir), duck, query)


RULES = [
    ("rule_weekend_load", sql.RULE_WEEKEND_LOAD_SQL),
    ("rule_peak_hour", sql.RULE_PEAK_HOUR_SQL),
    ("rule_idle_waste", sql.RULE_IDLE_WASTE_SQL),
    ("rule_temperature_driver", sql.RULE_TEMPERATURE_DRIVER_SQL),
    ("rule_worst_day", sql.RULE_WORST_DAY_SQL),
    ("rule_anomaly_rate", sql.RULE_ANOMALY_RATE_SQL),
    ("energy_recommendations", sql.ENERGY_RECOMMENDATIONS_SQL),
]


@pytest.mark.parametrize("name,query", RULES, ids=[c[0] for c in RULES])
def test_energy_rule_matches_sql_apart_from_wording(spark, duck, tables_dir, name, query):
    df = getattr(jobs, name)(spark, tables_dir)
    assert "message" in df.columns
    assert_same_rows(df.drop("message"), duck, query)
