"""Maintenance reports without a model, against DuckDB SQL over sf0.01."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows
from wattsight.plans import maintenance_jobs as jobs
from wattsight.plans import maintenance_sql as sql

CASES = [
    ("asset_list", sql.ASSET_LIST_SQL),
    ("failure_breakdown", sql.FAILURE_BREAKDOWN_SQL),
    ("asset_dominant_failure", sql.ASSET_DOMINANT_FAILURE_SQL),
    ("fleet_dominant_failure", sql.FLEET_DOMINANT_FAILURE_SQL),
    ("recent_maintenance_records", sql.RECENT_MAINTENANCE_RECORDS_SQL),
    ("sensor_label_profile", sql.SENSOR_LABEL_PROFILE_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_maintenance_report_matches_sql(spark, duck, tables_dir, name, query):
    assert_same_rows(getattr(jobs, name)(spark, tables_dir), duck, query)


def test_systemic_rule_matches_sql(spark, duck, tables_dir):
    df = jobs.rule_systemic_failure(spark, tables_dir).drop("message")
    assert_same_rows(df, duck, sql.RULE_SYSTEMIC_FAILURE_SQL)
