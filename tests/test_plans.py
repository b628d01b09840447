"""Physical plans keep the properties that matter at scale."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from wattsight.operators import energy, maintenance
from wattsight.plans import energy_jobs, maintenance_jobs
from wattsight.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


JOBS = [energy_jobs.energy_summary, energy_jobs.top_anomalies, energy_jobs.anomaly_context,
        energy_jobs.anomaly_detail, energy_jobs.energy_recommendations,
        energy_jobs.facility_energy_scorecard, energy_jobs.energy_quality_audit,
        maintenance_jobs.recent_maintenance_records, maintenance_jobs.fleet_dominant_failure]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_nested_loops_products_or_python(spark, small, job):
    plan = plan_of(job(spark, small))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython",
                "ArrowEvalPython"):
        assert bad not in plan


def test_top_lists_limit_before_the_shuffle(spark, small):
    plan = plan_of(energy_jobs.top_anomalies(spark, small))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    plan = plan_of(energy_jobs.recent_energy_readings(spark, small))
    assert "WindowGroupLimit" in plan


def test_facility_filter_and_columns_reach_the_scan(spark, small):
    readings = read_table(spark, small, "energy_usage")
    plan = plan_of(energy.facility_readings(readings, 1).select("record_id", "timestamp"))
    assert "PushedFilters: [IsNotNull(facility_id), EqualTo(facility_id,1)]" in plan
    assert "ReadSchema: struct<record_id:bigint,facility_id:bigint,timestamp:timestamp_ntz>" in plan


def test_summary_aggregates_are_hash_based(spark, small):
    plan = plan_of(energy_jobs.energy_summary(spark, small))
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_records_are_aggregated_before_meeting_assets(spark, small):
    records = read_table(spark, small, "maintenance_records")
    scored = records.withColumn("failure_probability", records.torque / 100.0)
    plan = plan_of(maintenance.asset_health(scored, read_table(spark, small, "assets")))
    assert "partial_avg" in plan


def test_deletes_filter_stored_keys_by_requested_ids(spark, small):
    from wattsight.operators import changes

    plan = plan_of(changes.delete_statuses(read_table(spark, small, "delete_requests"),
                                           read_table(spark, small, "energy_usage"),
                                           read_table(spark, small, "maintenance_records")))
    assert "LeftSemi" in plan
