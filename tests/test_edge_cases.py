"""Edge cases of the operators on small frames built here.

Readings and records below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from wattsight.functions.calendar import temperature_band_label, temperature_band_order
from wattsight.functions.failures import health_band
from wattsight.functions.parsing import parse_iso_timestamp
from wattsight.functions.rounding import round_half_even
from wattsight.operators import changes, energy, ingest, maintenance
from wattsight.operators.ordinals import assign_dense_ids, running_totals
from wattsight.schemas import ASSETS, ENERGY_USAGE, MAINTENANCE_RECORDS, SENSOR_RAW

T0 = dt.datetime(2024, 1, 1, 0, 0)  # a Monday


def readings(spark, rows):
    """rows: (record_id, facility_id, timestamp, power, temp, occupancy)."""
    return spark.createDataFrame(rows, ENERGY_USAGE)


def simple(spark, powers, start=T0, occupancy=None, temps=None, facility=1):
    rows = []
    for i, p in enumerate(powers):
        rows.append((i + 1, facility, start + dt.timedelta(minutes=15 * i), p,
                     temps[i] if temps else 10.0,
                     occupancy[i] if occupancy else 1.0))
    return readings(spark, rows)


def test_summary_mean_and_first_peak(spark):
    df = simple(spark, [10.0, 30.0, 30.0, None])
    row = energy.energy_summary(df).first()
    assert row["average_consumption"] == 23.33
    assert row["peak_timestamp"] == T0 + dt.timedelta(minutes=15)


def test_summary_of_all_null_power_is_null(spark):
    row = energy.energy_summary(simple(spark, [None, None])).first()
    assert row["average_consumption"] is None and row["peak_timestamp"] is None


def test_monthly_trend_merges_years(spark):
    df = readings(spark, [(1, 1, dt.datetime(2024, 1, 5), 10.0, 1.0, 1.0),
                          (2, 1, dt.datetime(2025, 1, 5), 30.0, 1.0, 1.0)])
    rows = energy.monthly_trend(df).collect()
    assert [(r["month"], r["avg_consumption"]) for r in rows] == [("Jan", 20.0)]


def test_temperature_bands_are_closed_on_the_right(spark):
    df = spark.createDataFrame([(-10.0,), (0.0,), (10.0,), (45.0,), (45.1,), (None,)], "t double")
    out = df.select(temperature_band_label(temperature_band_order(F.col("t"))).alias("b"))
    assert [r["b"] for r in out.collect()] == [None, "<0°C", "0-10°C", "30°C+", None, None]


def test_single_spike_detail_and_deviation(spark):
    df = simple(spark, [10.0] * 9 + [110.0])
    anomalies = energy.zscore_anomalies(df).collect()
    assert len(anomalies) == 1 and anomalies[0]["type"] == "spike"
    targets = spark.createDataFrame([(1, 1, T0 + dt.timedelta(minutes=135))],
                                    "target_id long, facility_id long, timestamp timestamp_ntz")
    detail = energy.anomaly_detail(df, targets).first()
    assert detail["z_score"] == 2.85
    assert detail["deviation_from_mean_pct"] == 450.0
    assert detail["found"] and detail["type"] == "spike"


def test_strict_threshold_and_undefined_deviation(spark):
    assert energy.zscore_anomalies(simple(spark, [0.0, 10.0, 20.0]), 1.0).count() == 0
    assert energy.zscore_anomalies(simple(spark, [5.0, 5.0, 5.0])).count() == 0
    assert energy.zscore_anomalies(simple(spark, [5.0])).count() == 0
    corr = energy.temperature_correlation(simple(spark, [5.0, 5.0, 5.0])).first()
    assert corr["correlation_coefficient"] is None and corr["pair_count"] == 3


def test_idle_waste_divides_by_all_readings(spark):
    df = simple(spark, [10.0, 10.0, 10.0, 50.0], occupancy=[1.0, 1.0, 0.0, 0.0])
    row = energy.idle_waste(df).first()
    assert (row["idle_count"], row["idle_pct"]) == (1, 25.0)


def _week(spark, weekday_power, weekend_power):
    rows, rid = [], 0
    for day in range(7):
        rid += 1
        p = weekend_power if day >= 5 else weekday_power
        rows.append((rid, 1, T0 + dt.timedelta(days=day), p, 10.0, 1.0))
    return readings(spark, rows)


def test_weekend_ratio_rounds_half_up(spark):
    row = energy.load_gauges(_week(spark, 80.0, 50.0)).first()
    assert row["weekend_ratio"] == 63


def test_context_keeps_shared_timestamps(spark):
    rows = [(i + 1, 1, T0 + dt.timedelta(minutes=15 * i), 1.0, 1.0, 1.0) for i in range(40)]
    target = T0 + dt.timedelta(minutes=15 * 20)
    rows.append((100, 1, target, 2.0, 1.0, 1.0))
    df = readings(spark, rows)
    targets = spark.createDataFrame([(1, 1, target), (2, 1, target)],
                                    "target_id long, facility_id long, timestamp timestamp_ntz")
    out = energy.anomaly_context(df, targets).collect()
    assert len(out) == 18
    assert sum(r["is_target"] for r in out) == 2


def test_context_skips_targets_without_a_reading(spark):
    df = simple(spark, [1.0] * 10)
    targets = spark.createDataFrame([(1, 1, T0 + dt.timedelta(minutes=7))],
                                    "target_id long, facility_id long, timestamp timestamp_ntz")
    assert energy.anomaly_context(df, targets).count() == 0
    assert energy.anomaly_detail(df, targets).first()["found"] is False


def sensor_rows(spark, flags):
    rows = []
    for i, (mf, twf, hdf, pwf, osf, rnf) in enumerate(flags):
        rows.append((i + 1, 1, f"P{i}", "L", 300.0, 310.0, 1500, 40.0, 10, mf,
                     twf, hdf, pwf, osf, rnf))
    return spark.createDataFrame(rows, SENSOR_RAW)


def five_assets(spark, facility=1):
    return spark.createDataFrame(
        [(i, facility, t, dt.date(2017, 1, 1), "active") for i, t in
         enumerate(["HVAC Unit", "Chiller", "Lighting Panel", "Water Pump",
                    "Backup Generator"], start=1)], ASSETS)


def test_failure_type_first_flag_wins_and_is_independent(spark):
    raw = sensor_rows(spark, [(1, 0, 1, 0, 1, 0), (0, 0, 0, 0, 0, 1)])
    out = ingest.conform_sensor_rows(raw, five_assets(spark)).orderBy("record_id").collect()
    assert out[0]["failure_type"] == "Heat Dissipation Failure" and out[0]["machine_failure"]
    assert out[1]["failure_type"] == "Random Failure" and not out[1]["machine_failure"]


def test_round_robin_asset_assignment(spark):
    raw = sensor_rows(spark, [(0, 0, 0, 0, 0, 0)] * 7)
    raw = raw.withColumn("udi", F.monotonically_increasing_id() + 1)
    out = ingest.conform_sensor_rows(raw, five_assets(spark)).orderBy("record_id").collect()
    assert [r["asset_id"] for r in out] == [1, 2, 3, 4, 5, 1, 2]


def records(spark, probs, failures=None, types=None, asset=1):
    rows = []
    for i, p in enumerate(probs):
        rows.append((i + 1, asset, f"P{i}", "L", 300.0, 310.0, 1500.0, 40.0, 10.0,
                     bool(failures[i]) if failures else False,
                     types[i] if types else None, p))
    schema = StructType(MAINTENANCE_RECORDS.fields
                        + [StructField("failure_probability", DoubleType())])
    return spark.createDataFrame(rows, schema)


def test_health_score_formula(spark):
    row = maintenance.asset_health(records(spark, [0.0, 0.0, 0.0, 1.0]), five_assets(spark)).first()
    assert row["health_score"] == 52.5


def test_health_bands(spark):
    df = spark.createDataFrame([(59.9,), (60.0,), (79.9,), (80.0,), (None,)], "s double")
    out = [r["b"] for r in df.select(health_band(F.col("s")).alias("b")).collect()]
    assert out == ["Critical", "Moderate", "Moderate", "Good", None]


def test_alert_buckets(spark):
    scored = records(spark, [0.049, 0.05, 0.899, 0.9])
    out = maintenance.maintenance_alerts(scored, five_assets(spark)).orderBy("position").collect()
    assert [(r["failure_probability"], r["bucket"]) for r in out] == [
        (0.9, "critical"), (0.899, "elevated"), (0.05, "elevated")]


def test_energy_delete_needs_the_right_facility_maintenance_does_not(spark):
    energy_rows = readings(spark, [(5, 1, T0, 1.0, 1.0, 1.0)])
    recs = records(spark, [0.0]).withColumn("record_id", F.lit(7).cast("long"))
    reqs = spark.createDataFrame(
        [(1, "energy", 2, 5, T0), (2, "maintenance", 2, 7, T0),
         (3, "maintenance", None, 7, T0 + dt.timedelta(hours=1)), (4, "Energy", 1, 5, T0)],
        "request_id long, domain string, facility_id long, record_id long, "
        "received_at timestamp_ntz")
    out = {r["request_id"]: r["status"]
           for r in changes.delete_statuses(reqs, energy_rows, recs).collect()}
    assert out == {1: "not_found", 2: "deleted", 3: "not_found", 4: "invalid"}


def test_rounding_is_exact_half_even(spark):
    random.seed(7)
    values = [2.675, 1.015, 0.125, 0.375, -0.0, -0.004, 148.165, 1e-9, None]
    values += [random.randint(-10**6, 10**6) / 1000 for _ in range(3000)]
    values += [random.uniform(-1000, 1000) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for digits in (0, 1, 2, 3):
        got = [r[0] for r in df.select(round_half_even("x", digits)).collect()]
        want = [None if v is None else round(v, digits) + 0.0 for v in values]
        assert got == want


@pytest.mark.parametrize("text,ok", [
    ("2024-11-03T10:15:00", True), ("2024-11-03 10:15", True),
    ("2024-11-03T10:15:00+01:00", True), ("2024-11-03T10:15:00.250000", True),
    ("2024-11-03T10:15Z", True), ("03/11/2024 10:15", False), ("", False),
    ("  ", False), ("0", False), (" 2024-11-03T10:15:00", False),
    ("2024-02-30T10:15:00", False), (None, False)])
def test_iso_timestamp_parsing(spark, text, ok):
    df = spark.createDataFrame([(text,)], "t string")
    assert (df.select(parse_iso_timestamp("t")).first()[0] is not None) == ok


def test_offset_is_dropped_keeping_wall_time(spark):
    df = spark.createDataFrame([("2024-11-03T10:15:00+01:00",)], "t string")
    assert df.select(parse_iso_timestamp("t")).first()[0] == dt.datetime(2024, 11, 3, 10, 15)


def test_dense_ids_do_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([(f"f{i % 7}", i) for i in range(500)], "f string, n long")
    one = assign_dense_ids(df.coalesce(1), [F.col("f"), F.col("n")], "id", num_blocks=2)
    many = assign_dense_ids(df.repartition(9), [F.col("f"), F.col("n")], "id", num_blocks=5)
    assert sorted(one.collect()) == sorted(many.collect())
    ids = sorted(r["id"] for r in one.collect())
    assert ids == list(range(1, 501))


def test_running_totals_match_a_direct_sum(spark):
    random.seed(3)
    rows = [(random.randint(1, 3), random.random(), random.randint(1, 5)) for _ in range(400)]
    df = spark.createDataFrame(rows, "g long, v double, w long")
    out = running_totals(df, ["g"], [F.col("v")], F.col("w"), "cum", num_blocks=4).collect()
    for r in out:
        want = sum(w for g, v, w in rows if g == r["g"] and v <= r["v"])
        assert r["cum"] == want


def test_salted_join_matches_a_plain_join(spark):
    from wattsight.operators.joins import join_small

    big = spark.createDataFrame([(i, 1 if i % 3 else i % 5) for i in range(300)],
                                "record_id long, k long")
    small = spark.createDataFrame([(k, f"v{k}") for k in range(4)], "k long, v string")
    for how in ("inner", "left", "left_semi"):
        want = sorted(big.join(small, ["k"], how).collect())
        broadcast = sorted(join_small(big, small, ["k"], how).collect())
        salted = sorted(join_small(big, small, ["k"], how, salt_from=["record_id"],
                                   broadcast_bytes=0).collect())
        assert want == broadcast == salted


def test_append_then_delete_restores_the_table(spark):
    stored = simple(spark, [1.0, 2.0, 3.0])
    requests = spark.createDataFrame(
        [(10, 1, "2024-01-02T00:00:00", 5.0, 1.0, 0.5, T0),
         (11, 1, "2024-01-02 00:15", 6.0, 1.0, 0.5, T0 + dt.timedelta(seconds=1)),
         (12, None, "2024-01-02T00:30:00", 6.0, 1.0, 0.5, T0),
         (13, 1, "02/01/2024 00:45", 6.0, 1.0, 0.5, T0)],
        "request_id long, facility_id long, timestamp string, power_consumption double, "
        "outdoor_temp double, occupancy double, received_at timestamp_ntz")
    table, statuses = changes.append_energy_readings(stored, requests)
    status = {r["request_id"]: (r["status"], r["record_id"]) for r in statuses.collect()}
    assert status == {10: ("appended", 4), 11: ("appended", 5),
                      12: ("missing_facility", None), 13: ("bad_timestamp", None)}
    assert table.count() == 5
    deletes = spark.createDataFrame(
        [(1, "energy", 1, 4, T0), (2, "energy", 1, 5, T0)],
        "request_id long, domain string, facility_id long, record_id long, "
        "received_at timestamp_ntz")
    records_empty = records(spark, [])
    done = changes.delete_statuses(deletes, table, records_empty)
    restored = changes.apply_energy_deletes(table, done)
    assert sorted(restored.collect()) == sorted(stored.collect())


def test_salted_anti_join_matches_a_plain_one(spark):
    from wattsight.operators.joins import join_small

    big = spark.createDataFrame([(i, i % 6) for i in range(200)], "record_id long, k long")
    small = spark.createDataFrame([(k,) for k in range(3)], "k long")
    want = sorted(big.join(small, ["k"], "left_anti").collect())
    salted = sorted(join_small(big, small, ["k"], "left_anti", salt_from=["record_id"],
                               broadcast_bytes=0).collect())
    assert want == salted


def test_key_only_tables_join_beyond_the_broadcast_limit(spark):
    from wattsight.operators.joins import join_small

    found = join_small(spark.range(10), spark.range(5), ["id"], "left_semi", broadcast_bytes=0)
    assert sorted(r.id for r in found.collect()) == [0, 1, 2, 3, 4]


def test_timestamp_text_with_a_final_newline_is_rejected(spark):
    from wattsight.functions.parsing import parse_iso_timestamp

    rows = spark.createDataFrame([("2024-11-03T10:15:00",), ("2024-11-03T10:15:00\n",)], "t string")
    assert [r.p is None for r in rows.select(parse_iso_timestamp("t").alias("p")).collect()] == [False, True]
