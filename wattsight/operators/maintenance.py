"""Maintenance analytics over sensor records and their failure probabilities.

``scored`` is ``maintenance_records`` plus a ``failure_probability`` column
(from the failure model, see ``wattsight.models.failure``).  Records are
aggregated per asset first and only the per-asset rows are joined to
``assets``: the aggregate is combined map-side, so an asset holding a large
share of all records never lands in one task, and the join that follows is
between two tables of asset size.  Where single records need their asset's
facility, ``operators.joins.join_small`` broadcasts ``assets`` after counting
it, or salts the join when it is too large to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattsight.functions.failures import health_band, health_score
from wattsight.functions.rounding import round_half_even, round_half_up
from wattsight.operators.joins import join_small
from wattsight.operators.ordinals import running_totals

P = "failure_probability"


def _p() -> Column:
    return F.col(P)


def asset_list(assets: DataFrame) -> DataFrame:
    """Every asset's facility, id and type, whatever its status."""
    return assets.select("facility_id", "asset_id", "asset_type")


def attach_assets(df: DataFrame, assets: DataFrame) -> DataFrame:
    """Inner join adding ``facility_id``, ``asset_type`` and ``status``."""
    return df.join(assets.select("asset_id", "facility_id", "asset_type", "status"),
                   "asset_id", "inner")


def facility_records(records: DataFrame, assets: DataFrame, facility_id: int) -> DataFrame:
    """Records whose asset belongs to one facility (a semi join)."""
    mine = assets.where(F.col("facility_id") == F.lit(facility_id)).select("asset_id")
    return join_small(records, mine, ["asset_id"], "left_semi", salt_from=["record_id"])


def per_asset(scored: DataFrame, threshold: float = 0.05) -> DataFrame:
    """One row per asset with records: risk, counts (``high_risk`` at the alert
    threshold) and mean operating values."""
    return scored.groupBy("asset_id").agg(
        F.count_if(_p() >= F.lit(threshold)).alias("high_risk"),
        F.avg(_p()).alias("avg_p"),
        F.max(_p()).alias("max_p"),
        F.count(F.lit(1)).alias("total_readings"),
        F.count_if(F.col("machine_failure")).alias("total_failures"),
        F.avg("torque").alias("avg_torque"),
        F.avg("tool_wear").alias("avg_tool_wear"),
        F.avg("rotational_speed").alias("avg_rotational_speed"),
    )


def _health_order() -> Window:
    return Window.partitionBy("facility_id").orderBy(
        F.col("health_score").asc_nulls_last(), F.col("asset_id"))


def asset_health(scored: DataFrame, assets: DataFrame,
                 per: DataFrame | None = None) -> DataFrame:
    """Per asset with records: risk figures and the 0-100 health score, worst first.

    ``per`` may pass a shared ``per_asset`` aggregate of the same records.
    """
    per = attach_assets(per_asset(scored) if per is None else per, assets)
    health = per.withColumn(
        "health_score", round_half_even(health_score(F.col("avg_p"), F.col("max_p")), 1))
    return health.select(
        "facility_id", F.row_number().over(_health_order()).alias("position"),
        "asset_id", "asset_type", "status",
        F.col("avg_p").alias("avg_failure_probability"),
        F.col("max_p").alias("max_failure_probability"),
        "total_readings", "total_failures", "health_score")


def asset_health_bands(scored: DataFrame, assets: DataFrame) -> DataFrame:
    """Each scored asset's rounded health and its dashboard band."""
    health = asset_health(scored, assets)
    return health.select("facility_id", "asset_id", "health_score",
                         health_band(F.col("health_score")).alias("band"))


def high_risk_total(scored: DataFrame, assets: DataFrame, threshold: float = 0.05,
                    per: DataFrame | None = None) -> DataFrame:
    """Per facility: records at or above the alert threshold, uncapped.

    ``per`` may pass a shared ``per_asset`` aggregate computed at ``threshold``.
    """
    if per is None:
        per = scored.groupBy("asset_id").agg(
            F.count_if(_p() >= F.lit(threshold)).alias("high_risk"))
    by_facility = attach_assets(per.select("asset_id", "high_risk"), assets) \
        .groupBy("facility_id").agg(F.sum("high_risk").alias("total_high_risk_readings"))
    return by_facility.select("facility_id", "total_high_risk_readings",
                              F.lit(float(threshold)).alias("threshold_used"))


def type_counts(records: DataFrame, assets: DataFrame) -> DataFrame:
    """Per known asset and exact failure-type text: count and first record id."""
    typed = records.where(F.col("failure_type").isNotNull())
    counts = typed.groupBy("asset_id", "failure_type").agg(
        F.count(F.lit(1)).alias("failure_count"),
        F.min("record_id").alias("first_record"))
    return counts.join(assets.select("asset_id", "facility_id"), "asset_id", "inner")


def failure_breakdown(records: DataFrame, assets: DataFrame) -> DataFrame:
    """Per asset and logged failure type, its record count, commonest first."""
    counts = type_counts(records, assets)
    order = Window.partitionBy("asset_id").orderBy(
        F.col("failure_count").desc(), F.col("first_record"))
    return counts.select("facility_id", "asset_id", "failure_type", "failure_count",
                         F.row_number().over(order).alias("position"))


def _dominant(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Commonest type per ``keys`` (ties to the earliest record) and totals."""
    key = F.struct(F.col("failure_count"), -F.col("first_record"))
    return counts.groupBy(*keys).agg(
        F.max_by("failure_type", key).alias("top_failure_type"),
        F.max_by("failure_count", key).alias("top_failure_count"),
        F.sum("failure_count").alias("typed_failures"))


def asset_dominant_failure(records: DataFrame, assets: DataFrame,
                           counts: DataFrame | None = None) -> DataFrame:
    """Each asset's commonest logged failure type and its share (1 dp)."""
    counts = type_counts(records, assets) if counts is None else counts
    dom = _dominant(counts, ["facility_id", "asset_id"])
    return dom.select(
        "facility_id", "asset_id", "top_failure_type", "top_failure_count", "typed_failures",
        round_half_even(F.col("top_failure_count") / F.col("typed_failures") * F.lit(100.0), 1)
        .alias("top_failure_pct"))


def fleet_dominant_failure(records: DataFrame, assets: DataFrame,
                           counts: DataFrame | None = None) -> DataFrame:
    """Per facility: the commonest failure type, its share and assets affected."""
    asset_types = type_counts(records, assets) if counts is None else counts
    per_type = asset_types.groupBy("facility_id", "failure_type").agg(
        F.sum("failure_count").alias("failure_count"),
        F.min("first_record").alias("first_record"),
        F.count(F.lit(1)).alias("assets"))
    key = F.struct(F.col("failure_count"), -F.col("first_record"))
    dom = per_type.groupBy("facility_id").agg(
        F.max_by("failure_type", key).alias("top_failure_type"),
        F.max_by("failure_count", key).alias("top_count"),
        F.max_by("assets", key).alias("affected_assets"),
        F.sum("failure_count").alias("typed"))
    return dom.select(
        "facility_id", "top_failure_type",
        round_half_even(F.col("top_count") / F.col("typed") * F.lit(100.0), 1)
        .alias("top_failure_pct"),
        "affected_assets")


def asset_detail(scored: DataFrame, assets: DataFrame) -> DataFrame:
    """Diagnostic figures for every asset, including assets without records."""
    per = per_asset(scored)
    joined = assets.select("asset_id", "facility_id", "asset_type", "status") \
        .join(per, "asset_id", "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "asset_id", "facility_id", "asset_type", "status",
        F.coalesce(F.col("total_readings"), zero).alias("total_readings"),
        F.coalesce(F.col("total_failures"), zero).alias("total_failures"),
        round_half_even(F.col("avg_p"), 3).alias("avg_failure_probability"),
        round_half_even(F.col("max_p"), 3).alias("max_failure_probability"),
        round_half_even(health_score(F.col("avg_p"), F.col("max_p")), 1).alias("health_score"),
        round_half_even(F.col("avg_torque"), 2).alias("avg_torque"),
        round_half_even(F.col("avg_tool_wear"), 2).alias("avg_tool_wear"),
        round_half_even(F.col("avg_rotational_speed"), 2).alias("avg_rotational_speed"))


def fleet_summary(health: DataFrame) -> DataFrame:
    """Per facility, the dashboard's fleet figures from ``asset_health`` rows."""
    s = F.col("health_score")
    per = health.groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("asset_count"),
        F.min(s).alias("lowest_score"),
        F.sum("total_failures").alias("total_failures"),
        F.count_if(s < 60).alias("critical_assets"),
        F.count_if((s >= 60) & (s < 80)).alias("moderate_assets"),
        F.count_if(s >= 80).alias("good_assets"),
        F.avg(s).alias("_avg"))
    return per.select(
        "facility_id", "asset_count", "lowest_score", "total_failures", "critical_assets",
        "moderate_assets", "good_assets",
        round_half_up(F.col("_avg"), 0).cast("int").alias("avg_score"),
        round_half_up(F.col("good_assets") / F.col("asset_count") * F.lit(100.0), 0)
        .cast("int").alias("healthy_pct"))


def recent_maintenance_records(records: DataFrame, assets: DataFrame,
                               limit: int = 20) -> DataFrame:
    """The latest records per facility by record id (a window group limit)."""
    joined = join_small(records, assets.select("asset_id", "facility_id"), ["asset_id"],
                        "inner", salt_from=["record_id"])
    latest = Window.partitionBy("facility_id").orderBy(F.col("record_id").desc())
    ranked = (joined.withColumn("position", F.row_number().over(latest))
              .where(F.col("position") <= limit))
    return ranked.select("facility_id", "position", "record_id", "asset_id", "product_type",
                         "torque", "tool_wear", "rotational_speed", "machine_failure")


def maintenance_alerts(scored: DataFrame, assets: DataFrame, threshold: float = 0.05,
                       per_bucket: int = 10, critical: float = 0.9) -> DataFrame:
    """The riskiest critical and elevated readings per facility, highest first."""
    risky = scored.where(_p() >= F.lit(threshold)).select(
        "record_id", "asset_id", P, "tool_wear", "torque", "rotational_speed")
    joined = join_small(risky, assets.select("asset_id", "facility_id", "asset_type"),
                        ["asset_id"], "inner", salt_from=["record_id"])
    bucketed = joined.withColumn(
        "bucket", F.when(_p() >= F.lit(critical), F.lit("critical")).otherwise(F.lit("elevated")))
    top = Window.partitionBy("facility_id", "bucket").orderBy(_p().desc(), F.col("record_id"))
    kept = bucketed.withColumn("_rank", F.row_number().over(top)).where(
        F.col("_rank") <= per_bucket)
    order = Window.partitionBy("facility_id").orderBy(_p().desc(), F.col("record_id"))
    return kept.select(
        "facility_id", F.row_number().over(order).alias("position"), "bucket", "record_id",
        "asset_id", "asset_type", round_half_even(_p(), 3).alias(P),
        "tool_wear", "torque", "rotational_speed")


def filter_alerts(alerts: DataFrame, asset_type: str = "all", search: str = "") -> DataFrame:
    """The dashboard filter over ``maintenance_alerts``: type choice and search."""
    out = alerts
    if asset_type != "all":
        out = out.where(F.col("asset_type") == F.lit(asset_type))
    if search:
        out = out.where(F.lower(F.col("asset_type")).contains(search.lower()))
    return out


def alert_asset_types(alerts: DataFrame) -> DataFrame:
    """Distinct asset types among a facility's alerts, by first appearance."""
    first = alerts.groupBy("facility_id", "asset_type").agg(
        F.min("position").alias("_first"))
    order = Window.partitionBy("facility_id").orderBy("_first")
    return first.select("facility_id", F.row_number().over(order).alias("type_order"),
                        "asset_type")


def top_risky_readings(scored: DataFrame, assets: DataFrame, floor: float = 0.5,
                       k: int = 10) -> DataFrame:
    """Per asset, its highest-risk readings at or above ``floor``."""
    risky = join_small(scored.where(_p() >= F.lit(floor)), assets.select("asset_id"),
                       ["asset_id"], "left_semi", salt_from=["record_id"])
    order = Window.partitionBy("asset_id").orderBy(_p().desc(), F.col("record_id"))
    ranked = risky.withColumn("position", F.row_number().over(order)).where(
        F.col("position") <= k)
    return ranked.select("asset_id", "position", "record_id",
                         round_half_even(_p(), 3).alias(P),
                         "torque", "tool_wear", "rotational_speed")


def _facility_probabilities(scored: DataFrame, assets: DataFrame) -> DataFrame:
    probs = scored.where(_p().isNotNull()).select("record_id", "asset_id", P)
    return join_small(probs, assets.select("asset_id", "facility_id"), ["asset_id"], "inner",
                      salt_from=["record_id"]).drop("record_id")


def risk_distribution(scored: DataFrame, assets: DataFrame,
                      quantiles: tuple[float, ...] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact interpolated quartiles.

    Exact quantiles need order statistics.  The probabilities are reduced to a
    histogram of distinct values per facility, and a distributed running count
    over it (see ``running_totals``) locates the two order statistics around
    each ``q * (n - 1)``; no facility's values are ever gathered in one place.
    """
    probs = _facility_probabilities(scored, assets)
    moments = probs.groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("count"), F.avg(P).alias("mean"),
        F.stddev_samp(P).alias("std"), F.min(P).alias("min"), F.max(P).alias("max"))
    hist = probs.groupBy("facility_id", P).agg(F.count(F.lit(1)).alias("_n"))
    cum = running_totals(hist, ["facility_id"], [_p()], F.col("_n"), "_cum")
    with_n = join_small(cum, moments.select("facility_id", "count"), ["facility_id"], "inner",
                        salt_from=[P])
    def covers(rank: Column) -> Column:
        # A value covers the 0-based ranks [cum - n, cum).
        return (F.col("_cum") - F.col("_n") <= rank) & (rank < F.col("_cum"))

    aggs = []
    for i, q in enumerate(quantiles):
        pos = F.lit(q) * (F.col("count") - 1).cast("double")
        lo = F.floor(pos)
        aggs.append(F.max(F.when(covers(lo), _p())).alias(f"_lo{i}"))
        aggs.append(F.max(F.when(covers(lo + 1), _p())).alias(f"_hi{i}"))
        aggs.append(F.first(pos - lo).alias(f"_f{i}"))
    picked = with_n.groupBy("facility_id").agg(*aggs)
    out = moments.join(picked, "facility_id", "inner")
    cols = []
    for i, q in enumerate(quantiles):
        lo = F.col(f"_lo{i}")
        hi = F.coalesce(F.col(f"_hi{i}"), lo)
        frac = F.col(f"_f{i}")
        cols.append((lo + (hi - lo) * frac).alias(f"p{int(round(q * 100))}"))
    return out.select("facility_id", "count", "mean", "std", "min", *cols, "max")


def risk_quantiles_approx(scored: DataFrame, assets: DataFrame,
                          quantiles: tuple[float, ...] = (0.1, 0.25, 0.5, 0.75, 0.9),
                          accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per facility from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded summary per group (relative rank
    error 1 / ``accuracy``), so memory does not grow with the record count.
    """
    probs = _facility_probabilities(scored, assets)
    per = probs.groupBy("facility_id").agg(
        F.percentile_approx(P, list(quantiles), accuracy).alias("_v"),
        F.count(F.lit(1)).alias("count"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    pairs = F.arrays_zip(qs.alias("q"), F.col("_v").alias("value"))
    return per.select("facility_id", F.inline(pairs), "count")


def risk_value_counts(scored: DataFrame, assets: DataFrame, floor: float = 0.01,
                      k: int = 20) -> DataFrame:
    """The most frequent probabilities above ``floor`` per facility."""
    probs = _facility_probabilities(scored, assets).where(_p() > F.lit(floor))
    counts = probs.groupBy("facility_id", P).agg(F.count(F.lit(1)).alias("record_count"))
    order = Window.partitionBy("facility_id").orderBy(F.col("record_count").desc(), _p().desc())
    ranked = counts.withColumn("position", F.row_number().over(order)).where(
        F.col("position") <= k)
    return ranked.select("facility_id", "position", P, "record_count")


def asset_risk_scorecard(scored: DataFrame, assets: DataFrame,
                         threshold: float = 0.05) -> DataFrame:
    """One row per asset: health, band, alert count and dominant failure mode."""
    per = scored.groupBy("asset_id").agg(
        F.avg(_p()).alias("avg_p"), F.max(_p()).alias("max_p"),
        F.count(F.lit(1)).alias("total_readings"),
        F.count_if(F.col("machine_failure")).alias("total_failures"),
        F.count_if(_p() >= F.lit(threshold)).alias("high_risk_readings"))
    dom = asset_dominant_failure(scored, assets).select(
        "asset_id", "top_failure_type", "top_failure_pct")
    score = round_half_even(health_score(F.col("avg_p"), F.col("max_p")), 1)
    zero = F.lit(0).cast("long")
    joined = (assets.select("asset_id", "facility_id", "asset_type", "status")
              .join(per, "asset_id", "left").join(dom, "asset_id", "left"))
    return joined.select(
        "asset_id", "facility_id", "asset_type", "status",
        score.alias("health_score"), health_band(score).alias("band"),
        F.coalesce(F.col("total_readings"), zero).alias("total_readings"),
        F.coalesce(F.col("total_failures"), zero).alias("total_failures"),
        F.coalesce(F.col("high_risk_readings"), zero).alias("high_risk_readings"),
        "top_failure_type", "top_failure_pct")


def sensor_label_profile(sensor_raw: DataFrame, label: str = "machine_failure") -> DataFrame:
    """Rows per facility and label value of raw sensor exports, with shares."""
    columns = len(sensor_raw.columns)
    per_label = sensor_raw.groupBy("facility_id", label).agg(
        F.count(F.lit(1)).alias("label_rows"))
    # At most two label values per facility, so this window is tiny.
    joined = per_label.withColumn(
        "total_rows", F.sum("label_rows").over(Window.partitionBy("facility_id")))
    return joined.select(
        "facility_id", label, "label_rows", "total_rows",
        F.lit(columns).alias("column_count"),
        round_half_even(F.col("label_rows") / F.col("total_rows") * F.lit(100.0), 2)
        .alias("label_pct"))
