"""The size that decides whether a table may be broadcast."""

from __future__ import annotations

from pyspark.sql import functions as F

from wattsight.operators.joins import join_small, measured_bytes


def test_long_values_count_by_their_length(spark):
    rows = spark.range(10).select(
        "id", F.lit(None).cast("string").alias("none"), F.repeat(F.lit("x"), 1000).alias("a.b"),
        F.sequence(F.lit(1), F.lit(500)).alias("places"), F.array(F.repeat(F.lit("y"), 700)).alias("names"))
    assert measured_bytes(rows.limit(0)) == 0
    assert measured_bytes(rows.select("id", "none")) == 10 * 32
    assert measured_bytes(rows.select("`a.b`")) >= 10_000
    assert measured_bytes(rows.select("places")) >= 40_000
    assert measured_bytes(rows.select("names")) >= 7_000


def test_few_rows_with_long_texts_are_not_broadcast(spark):
    big = spark.range(100).withColumn("key", F.col("id") % 3)
    small = spark.range(3).select(F.col("id").alias("key"), F.repeat(F.lit("x"), 5000).alias("text"))
    for limit, kind in ((10_000, "_salt"), (100_000, "BroadcastHashJoin")):
        joined = join_small(big, small, ["key"], salt_from=["id"], broadcast_bytes=limit)
        assert joined.count() == 100 and joined.columns == ["key", "id", "text"]
        assert kind in joined._jdf.queryExecution().toString()
