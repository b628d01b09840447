"""Model promises: sizes, quality floors, ranges, importances and reloading."""

from __future__ import annotations

import hashlib
import math
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from wattsight.models import consumption


@pytest.fixture(scope="module")
def small_dir():
    return data_dir("sf0.001")


def test_merged_readings_teach_the_same_forest(spark):
    """Large tables are merged by binned features: no reading is lost, and the error stays."""
    energy = spark.read.parquet(f"{data_dir('sf0.01')}/energy_usage.parquet")
    rows = consumption.consumption_features(energy).withColumns(
        {"temp_f": F.round("outdoor_temp", -1), "occupancy_f": F.round("occupancy", -1)})
    merged = consumption.merged_readings(rows, ["hour", "temp_f", "occupancy_f", "weekend"], 4000)
    kept = merged.agg(F.count("*"), F.sum("weight"), F.sum(F.col("weight") * F.col("label"))).first()
    whole = rows.agg(F.count("*"), F.sum("label")).first()
    assert kept[0] <= 4000 and kept[1] == whole[0] and kept[2] == pytest.approx(whole[1])

    model, report = consumption.train_consumption_model(energy, 20, 6, merged_rows=10_000)
    _, single = consumption.train_consumption_model(energy, 20, 6)
    found, expected = report.first(), single.first()
    assert (found["train_rows"], found["test_rows"]) == (expected["train_rows"], expected["test_rows"])
    assert found["mae"] == pytest.approx(expected["mae"], rel=0.02)
    assert found["r2"] == pytest.approx(expected["r2"], abs=0.02)
    again = {r["record_id"]: r["prediction"] for r in model.transform(rows.drop("temp_f", "occupancy_f").limit(200)).collect()}
    scored = {r["record_id"]: r["expected_consumption"] for r in consumption.score_readings(model, energy).collect()}
    assert all(scored[i] == again[i] for i in again)


def test_bins_hold_single_values_or_equal_shares(spark):
    few = spark.createDataFrame([(float(i % 3),) for i in range(30)], "x double")
    assert consumption.bin_limits(few, "x") == [-math.inf, 0.5, 1.5, math.inf]
    many = consumption.bin_limits(spark.range(10_000).select(F.col("id").cast("double").alias("x")), "x")
    assert len(many) == consumption.MAX_BINS + 1 and many == sorted(many)
