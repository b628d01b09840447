"""Round trips of the readers and sinks, asset seeding and report refresh."""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.conftest import data_dir
from wattsight.operators import ingest
from wattsight.plans import energy_jobs, facility_jobs, ingest_jobs, reports
from wattsight.sources.sinks import load_if_empty
from wattsight.sources.storage import appended_folder, read_stored
from wattsight.sources.tables import SENSOR_CSV_HEADERS, read_sensor_csv, read_table


def test_sensor_csv_round_trip(spark, tmp_path):
    raw = read_table(spark, data_dir("sf0.001"), "sensor_raw").where("facility_id = 1")
    path = str(tmp_path / "export")
    headers = [F.col(name).alias(header) for header, name in SENSOR_CSV_HEADERS]
    raw.select(*headers).write.option("header", True).csv(path)
    back = read_sensor_csv(spark, path, facility_id=1)
    assert sorted(back.collect()) == sorted(raw.collect())


def test_load_if_empty_is_idempotent(spark, tmp_path):
    df = spark.range(5).withColumnRenamed("id", "x")
    target = str(tmp_path / "t")
    assert load_if_empty(df, target) is True
    assert load_if_empty(spark.range(3).withColumnRenamed("id", "x"), target) is False
    assert read_stored(spark, target).count() == 5


def test_seed_assets_per_facility(spark):
    facilities = spark.createDataFrame([(3,), (1,)], "facility_id long")
    out = ingest.seed_assets(facilities).orderBy("asset_id").collect()
    assert [(r["asset_id"], r["facility_id"], r["asset_type"]) for r in out[:6]] == [
        (1, 1, "HVAC Unit"), (2, 1, "Chiller"), (3, 1, "Lighting Panel"),
        (4, 1, "Water Pump"), (5, 1, "Backup Generator"), (6, 3, "HVAC Unit")]
    assert {str(r["install_date"]) for r in out} == {"2017-01-01"}
    existing = spark.createDataFrame([(1, 1, "Boiler", None, "active")],
                                     "asset_id long, facility_id long, asset_type string, "
                                     "install_date date, status string")
    more = ingest.seed_assets(facilities, existing).collect()
    assert {r["facility_id"] for r in more} == {3} and min(r["asset_id"] for r in more) == 2


def test_energy_reports_refresh(spark, tmp_path):
    out = str(tmp_path / "reports")
    listed = {r["report"]: r for r in reports.refresh_energy_reports(spark, data_dir("sf0.001"), out).collect()}
    assert set(listed) == set(reports.ENERGY_REPORTS)
    energy = reports.latest_report(spark, out, "changed_energy_usage")
    assert {r["readings"] for r in listed.values()} == {energy.count()}
    assert energy.count() == energy.select("record_id").distinct().count()
    for name in ("energy_summary", "hourly_profile"):
        written = reports.latest_report(spark, out, name)
        assert written.count() == listed[name]["rows_written"] > 0
        assert sorted(written.collect()) == sorted(reports.ENERGY_REPORTS[name](energy).collect())


def test_load_fills_an_empty_table_stored_as_one_file(spark, tmp_path):
    stored = read_table(spark, data_dir("sf0.001"), "facilities")
    pq.write_table(stored.limit(0).toArrow(), tmp_path / "facilities.parquet")
    target = str(tmp_path / "facilities.parquet")
    assert load_if_empty(stored, target) is True
    assert load_if_empty(stored, target) is False
    assert sorted(read_table(spark, str(tmp_path), "facilities").collect()) == sorted(stored.collect())


def test_onboarding_equips_new_sites_once(spark, tmp_path):
    known = spark.createDataFrame([(1, "North")], "facility_id long, facility_name string")
    known.write.parquet(str(tmp_path / "facilities.parquet"))
    spark.createDataFrame([(7, 1, 1)], "asset_id long, facility_id long, x int").drop("x") \
        .write.parquet(str(tmp_path / "assets.parquet"))
    spark.createDataFrame([(1,), (4,), (4,)], "facility_id long") \
        .write.parquet(str(tmp_path / "energy_workbooks.parquet"))
    for _ in range(2):
        added = facility_jobs.site_onboarding(spark, str(tmp_path), str(tmp_path)).collect()
        assert sorted((r["asset_id"], r["facility_id"]) for r in added) == [(i, 4) for i in range(8, 13)]
        assert read_table(spark, str(tmp_path), "facilities").count() == 2
        assert read_table(spark, str(tmp_path), "assets").count() == 6


def test_interrupted_load_counts_as_empty(spark, tmp_path):
    target = tmp_path / "t"
    (target / "_temporary" / "0").mkdir(parents=True)
    df = spark.range(4).withColumnRenamed("id", "x")
    assert load_if_empty(df, str(target)) is True
    assert read_stored(spark, str(target)).count() == 4


def test_load_stopped_during_its_commit_is_done_again_as_a_whole(spark, tmp_path):
    """A commit moves files one by one and marks the batch last; here it got through half of them."""
    rows, target = spark.range(100).repartition(4), str(tmp_path / "t.parquet")
    half = tmp_path / "t.appended" / "batch=1" / "attempt=1"
    rows.where("id < 50").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(str(half))
    assert appended_folder(target) == str(tmp_path / "t.appended") and not (half / "_SUCCESS").exists()
    assert load_if_empty(rows, target) is True
    assert load_if_empty(rows, target) is False
    assert sorted(r["id"] for r in read_stored(spark, target).collect()) == list(range(100))


def test_later_reports_leave_deleted_rows_out(spark, tmp_path):
    source, folder = data_dir("sf0.001"), str(tmp_path)
    for name in ("energy_usage", "maintenance_records", "assets"):
        shutil.copy(f"{source}/{name}.parquet", tmp_path)
    readings = read_table(spark, folder, "energy_usage")
    top = readings.orderBy(F.desc("record_id")).first()
    record = read_table(spark, folder, "maintenance_records").first()["record_id"]
    requests = spark.createDataFrame(
        [(1, "energy", top["facility_id"], top["record_id"]), (2, "maintenance", None, record),
         (3, "energy", -1, top["record_id"]), (4, "energy", top["facility_id"], top["record_id"])],
        "request_id long, domain string, facility_id long, record_id long").withColumn(
        "received_at", F.lit("2025-01-01").cast("timestamp_ntz"))
    before, files = readings.count(), sorted(p.name for p in tmp_path.glob("*.parquet"))
    for expected in ("deleted", "not_found"):
        outcome = {r["request_id"]: r["status"]
                   for r in ingest_jobs.delete_stored_rows(spark, folder, requests).collect()}
        assert outcome == {1: expected, 2: expected, 3: "not_found", 4: "not_found"}
    assert energy_jobs.energy_quality_audit(spark, folder).agg(F.sum("readings")).first()[0] == before - 1
    assert read_table(spark, folder, "maintenance_records").where(F.col("record_id") == record).isEmpty()
    assert read_table(spark, folder, "energy_usage").columns == readings.columns
    # The stored files stay, and the highest id is not given again.
    assert sorted(p.name for p in tmp_path.glob("*.parquet")) == files
    assert read_table(spark, folder, "energy_usage", deleted=True).agg(F.max("record_id")).first()[0] == top["record_id"]
