"""Copies arranged for lookups: what a scan opens, and that they follow the table."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F

from tests.conftest import data_dir
from wattsight.operators.energy import facility_readings, recent_energy_readings
from wattsight.plans import ingest_jobs
from wattsight.sources.storage import append_batch
from wattsight.sources.tables import appended_path, read_table


def scanned(frame) -> tuple[int, str]:
    """How many files the frame's scan opened, and the scan itself."""
    frame.collect()
    scan = frame._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numFiles").value(), scan.verboseStringWithOperatorId()


def test_one_facility_opens_only_its_files(spark, tmp_path):
    shutil.copy(f"{data_dir('odd')}/energy_usage.parquet", tmp_path)
    folder, before = str(tmp_path), read_table(spark, str(tmp_path), "energy_usage")
    # A made-up row without a facility has a folder of its own too.
    append_batch(before.limit(1).withColumn("facility_id", F.lit(None).cast("long")), appended_path(folder, "energy_usage"))
    before = sorted(map(str, read_table(spark, folder, "energy_usage").collect()))
    held = ingest_jobs.arrange_stored_readings(spark, folder).collect()
    assert sum(row["readings"] for row in held) == len(before)
    rows = read_table(spark, folder, "energy_usage")
    assert sorted(map(str, rows.collect())) == before

    one = next(row["facility_id"] for row in held if row["facility_id"] is not None)
    files = list(tmp_path.glob(f"energy_usage.arranged/rows/*/facility_id={one}/*.parquet"))
    opened, scan = scanned(facility_readings(rows, one).where("timestamp >= '2024-03-01'"))
    assert opened == len(files) < len(list(tmp_path.glob("energy_usage.arranged/rows/*/*/*.parquet")))
    assert "GreaterThanOrEqual(timestamp" in scan
    latest = recent_energy_readings(rows).where(F.col("facility_id") == one)
    assert "PartitionFilters: [isnotnull(facility_id" in latest._jdf.queryExecution().executedPlan().toString()


def test_an_absent_or_empty_table_is_arranged_without_rows(spark, tmp_path):
    read_table(spark, data_dir("sf0.001"), "energy_usage").limit(0).write.parquet(f"{tmp_path}/energy_usage.parquet")
    assert ingest_jobs.arrange_stored_readings(spark, str(tmp_path)).count() == 0
