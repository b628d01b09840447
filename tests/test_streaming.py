"""Streaming ingest against DuckDB SQL, id promises and resumption."""

from __future__ import annotations

import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir, spark_rows
from wattsight.streaming import readings, records
from wattsight.streaming import streaming_sql as sql
from wattsight.streaming.common import write_batch

CASES = [
    (readings.reading_stream_ingest, sql.READING_STREAM_INGEST_SQL, ["record_id"]),
    (readings.rejected_reading_requests, sql.REJECTED_READING_REQUESTS_SQL, []),
    (readings.streaming_anomaly_flags, sql.STREAMING_ANOMALY_FLAGS_SQL, []),
    (readings.streaming_hourly_consumption, sql.STREAMING_HOURLY_CONSUMPTION_SQL, []),
    (records.record_stream_ingest, sql.RECORD_STREAM_INGEST_SQL, ["record_id"]),
    (records.rejected_record_requests, sql.REJECTED_RECORD_REQUESTS_SQL, []),
]


@pytest.mark.parametrize("job,query,drop", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_output_matches_sql(spark, duck, tables_dir, job, query, drop):
    df = job(spark, tables_dir)
    assert_same_rows(df.drop(*drop) if drop else df, duck, query)


@pytest.mark.parametrize("job,table", [(readings.reading_stream_ingest, "energy_usage"),
                                       (records.record_stream_ingest, "maintenance_records")])
def test_new_ids_are_unique_above_stored_and_in_arrival_order(spark, tables_dir, job, table):
    out = job(spark, tables_dir)
    stored_max = spark.read.parquet(f"{tables_dir}/{table}.parquet").agg(
        F.max("record_id")).first()[0]
    source = "reading_requests" if table == "energy_usage" else "record_requests"
    arrivals = spark.read.parquet(f"{tables_dir}/{source}.parquet").select(
        "request_id", "received_at").dropDuplicates(["request_id"])
    rows = out.join(arrivals, "request_id").orderBy("received_at", "request_id").collect()
    ids = [r["record_id"] for r in rows]
    assert len(set(ids)) == len(ids)
    assert min(ids) > stored_max
    assert ids == sorted(ids)


def test_reading_stream_resumes_without_double_append(spark, tables_dir):
    out = tempfile.mkdtemp(prefix="wattsight-stream-")
    readings.run_reading_stream(spark, tables_dir, out_dir=out)
    first = sorted(readings.appended_readings(spark, out).collect())
    assert first
    readings.run_reading_stream(spark, tables_dir, out_dir=out)
    assert sorted(readings.appended_readings(spark, out).collect()) == first


def test_replayed_batch_keeps_its_first_output(spark, tmp_path):
    folder = str(tmp_path / "out")
    first = write_batch(spark.range(3), folder, 0)
    again = write_batch(spark.range(5), folder, 0)
    assert again == first
    assert spark.read.parquet(first).count() == 3


def test_many_micro_batches_give_the_same_readings(spark, tables_dir, tmp_path):
    """The feed is split into four arrival-ordered files, one micro-batch each;
    redelivered copies then fall into different batches."""
    import time

    import pyarrow.parquet as pq

    tables = tmp_path / "tables"
    spark.read.parquet(f"{tables_dir}/energy_usage.parquet") \
        .write.parquet(str(tables / "energy_usage.parquet"))
    feed = tables / "reading_requests.parquet"
    feed.mkdir()
    rows = (spark.read.parquet(f"{tables_dir}/reading_requests.parquet")
            .orderBy("received_at", "request_id").toArrow())
    quarter = (rows.num_rows + 3) // 4
    for part in range(4):
        pq.write_table(rows.slice(part * quarter, quarter), feed / f"part-{part}.parquet")
        time.sleep(1.1)
    out = str(tmp_path / "stream")
    readings.run_reading_stream(spark, str(tables), out_dir=out, files_per_batch=1)
    batched = readings.read_batches(spark, f"{out}/accepted", readings.ACCEPTED)
    whole = readings.reading_stream_ingest(spark, tables_dir)
    assert spark_rows(batched.drop("record_id", "received_at")) == \
        spark_rows(whole.drop("record_id"))
    ordered = batched.orderBy("received_at", "request_id").collect()
    ids = [r["record_id"] for r in ordered]
    assert ids == sorted(ids) and len(set(ids)) == len(ids)
    assert len(readings.batch_paths(spark, f"{out}/accepted")) >= 4
    assert spark_rows(readings.hourly_totals(spark, out)) == \
        spark_rows(readings.streaming_hourly_consumption(spark, tables_dir))


def test_record_stream_keeps_running_on_a_trigger(spark, tables_dir, tmp_path):
    out = str(tmp_path / "records")
    records.run_record_stream(spark, tables_dir, out_dir=out, every="1 second")
    running = spark.streams.active
    assert running
    for query in running:
        query.processAllAvailable()
        query.stop()
    accepted = records.read_batches(spark, f"{out}/accepted", records.ACCEPTED)
    assert accepted.count() == records.record_stream_ingest(spark, tables_dir).count()


def test_late_requests_are_kept_and_copies_ignored(spark, tables_dir, tmp_path):
    """Made-up requests, one file each: the last original arrives three hours late, and
    a copy of the first comes after it."""
    import time

    tables = tmp_path / "late"
    for name in ("energy_usage", "facilities"):
        spark.read.parquet(f"{tables_dir}/{name}.parquet").write.parquet(str(tables / f"{name}.parquet"))
    request = spark.read.parquet(f"{tables_dir}/reading_requests.parquet").schema
    for i, (number, hour) in enumerate([(1, 15), (2, 16), (3, 17), (4, 12), (1, 15)]):
        row = spark.range(1).selectExpr(
            f"{number}L AS request_id", "1L AS facility_id", "'2024-11-03T10:15:00' AS timestamp",
            "5D AS power_consumption", "10D AS outdoor_temp", "0.5D AS occupancy",
            f"timestamp_ntz'2024-11-03 {hour}:00:00' AS received_at").to(request)
        row.coalesce(1).write.mode("append").parquet(str(tables / "reading_requests.parquet"))
        time.sleep(0.05)
    out = readings.run_reading_stream(spark, str(tables), out_dir=str(tmp_path / "out"), files_per_batch=1)
    accepted = readings.read_batches(spark, f"{out}/accepted", readings.ACCEPTED)
    assert sorted(r.request_id for r in accepted.collect()) == [1, 2, 3, 4]


def test_request_ids_outlive_a_restart(spark, tables_dir, tmp_path):
    """Made-up requests: after the stream stopped, a copy of the first and a new one arrive."""
    tables, out = tmp_path / "tables", str(tmp_path / "out")
    tables.mkdir()
    shutil.copy(f"{data_dir('sf0.001')}/energy_usage.parquet", tables)
    rows = spark.read.parquet(f"{tables_dir}/reading_requests.parquet").where(
        "facility_id IS NOT NULL AND power_consumption + outdoor_temp + occupancy IS NOT NULL").limit(1)
    for number, ids in enumerate(([1], [1, 2])):
        for i in ids:
            rows.withColumns({"request_id": F.lit(i).cast("long"), "timestamp": F.lit("2024-11-03T10:15:00")}) \
                .coalesce(1).write.mode("append").parquet(str(tables / "reading_requests.parquet"))
        readings.run_reading_stream(spark, str(tables), out_dir=out)
        accepted = readings.read_batches(spark, f"{out}/accepted", readings.ACCEPTED).collect()
        assert sorted(r["request_id"] for r in accepted) == list(range(1, number + 2))
    state = [p.name for p in (tmp_path / "out" / "checkpoint" / "state").rglob("*") if p.suffix in (".changelog", ".zip")]
    assert state
