"""Energy analytics over stored meter readings (``energy_usage``).

Facility statistics are always an aggregate joined back to the readings,
never a window partitioned by facility: one facility may hold a large share of
all rows, and a window would pull all of them into one task.  The aggregate is
computed with map-side partial aggregation and is one row per facility; it is
materialised and counted, then broadcast when small and otherwise joined with
salted keys (see ``operators.joins``), so a hot facility is never one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattsight.functions.calendar import (DAY_NAMES, day_index, day_name, hour_of,
                                          is_weekend, month_abbreviation,
                                          temperature_band_label,
                                          temperature_band_order, timestamp_text)
from wattsight.functions.rounding import round_half_even
from wattsight.functions.sampling import seeded_key
from wattsight.operators.joins import join_small
from wattsight.session import work_dir

POWER = "power_consumption"
# Groups of input splits whose sample candidates are narrowed down separately.
SAMPLE_GROUPS = 1024


def _power() -> Column:
    return F.col(POWER)


def facility_power_stats(energy: DataFrame) -> DataFrame:
    """Per facility: reading count, mean and sample deviation of non-NULL power,
    and the power/temperature correlation (3 dp) with its pair count.

    ``power_sd`` is NULL with fewer than two values; a zero deviation is kept
    as 0 and every division by it below is a ``try_divide``.  Catalyst prunes
    the columns a caller does not use.
    """
    both = _power().isNotNull() & F.col("outdoor_temp").isNotNull()
    return energy.groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(_power()).alias("power_mean"),
        F.stddev_samp(_power()).alias("power_sd"),
        round_half_even(_pearson(_power(), F.col("outdoor_temp")), 3)
        .alias("correlation_coefficient"),
        F.count_if(both).alias("pair_count"),
    )


def with_zscores(energy: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Readings with ``z_score`` = (power - facility mean) / facility sample sd."""
    stats = facility_power_stats(energy) if stats is None else stats
    joined = join_small(energy, stats.select("facility_id", "power_mean", "power_sd"),
                        ["facility_id"], "inner", salt_from=["record_id"])
    return joined.withColumn(
        "z_score", F.try_divide(_power() - F.col("power_mean"),
                                F.when(F.col("power_sd") != 0, F.col("power_sd"))))


def facility_readings(energy: DataFrame, facility_id: int) -> DataFrame:
    """One facility's readings: keys, time and the three measures."""
    return energy.where(F.col("facility_id") == F.lit(facility_id)).select(
        "record_id", "facility_id", "timestamp", POWER, "outdoor_temp", "occupancy")


def calendar_features(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Adds ``hour``, full English ``day_of_week`` and ``is_weekend``."""
    return df.withColumns({
        "hour": hour_of(ts),
        "day_of_week": day_name(ts),
        "is_weekend": is_weekend(ts),
    })


def energy_summary(energy: DataFrame) -> DataFrame:
    """Mean, peak and lowest power (2 dp) and the first peak's timestamp.

    The peak's time comes from a second, selective pass: the per-facility
    extremes are joined back on (facility, power <=> maximum), which keeps
    only the readings at the maximum (or, for a facility without any power
    value, its NULL rows), and the lowest record id wins.  Both passes are
    hash aggregates; a single ``max_by`` over a (power, -id) struct would
    force a sort of every input split instead.
    """
    extremes = energy.groupBy("facility_id").agg(
        F.avg(_power()).alias("_avg"), F.max(_power()).alias("_max"),
        F.min(_power()).alias("_min"))
    def null_safe(c: Column) -> Column:
        # An equi-join key that also matches NULL with NULL.
        return F.struct(c.isNull().alias("is_null"), F.coalesce(c, F.lit(0.0)).alias("value"))

    readings = energy.select("facility_id", null_safe(_power()).alias("_k"),
                             "record_id", "timestamp")
    at_peak = join_small(readings, extremes.withColumn("_k", null_safe(F.col("_max"))),
                         ["facility_id", "_k"], "inner", salt_from=["record_id"])
    per = at_peak.groupBy("facility_id").agg(
        F.any_value("_avg").alias("_avg"), F.any_value("_max").alias("_max"),
        F.any_value("_min").alias("_min"),
        F.min_by("timestamp", F.col("record_id")).alias("_peak_ts"))
    return per.select(
        "facility_id",
        round_half_even(F.col("_avg"), 2).alias("average_consumption"),
        round_half_even(F.col("_max"), 2).alias("peak_consumption"),
        round_half_even(F.col("_min"), 2).alias("lowest_consumption"),
        F.when(F.col("_max").isNotNull(), F.col("_peak_ts")).alias("peak_timestamp"))


def calendar_cube(energy: DataFrame) -> DataFrame:
    """Per facility, hour of day and day of week: rows, non-NULL power values
    and their sum.  At most 168 rows per facility, from which the hourly,
    daily and weekday/weekend means are all derived without another scan."""
    return energy.groupBy("facility_id", hour_of("timestamp").alias("hour"),
                          day_index("timestamp").alias("day_index")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(_power()).alias("values"),
        F.sum(_power()).alias("total"))


def cube_and_stats(energy: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``calendar_cube`` and ``facility_power_stats`` from one scan of the readings.

    Both are groupings of the same aggregate, which is stored once (at most 169 rows per
    facility), so reports that need both read the table a single time.
    """
    work_dir(energy.sparkSession)
    both = _power().isNotNull() & F.col("outdoor_temp").isNotNull()
    keys = ["facility_id", "hour", "day_index"]
    rows = energy.select("facility_id", hour_of("timestamp").alias("hour"), day_index("timestamp").alias("day_index"),
                         _power(), "outdoor_temp")
    grouped = rows.groupingSets([keys, keys[:1]], *keys).agg(
        F.grouping("hour").alias("whole"), F.count(F.lit(1)).alias("rows"), F.count(_power()).alias("values"),
        F.sum(_power()).alias("total"), F.avg(_power()).alias("power_mean"), F.stddev_samp(_power()).alias("power_sd"),
        round_half_even(_pearson(_power(), F.col("outdoor_temp")), 3).alias("correlation_coefficient"),
        F.count_if(both).alias("pair_count")).checkpoint(eager=True)
    cube = grouped.where("whole = 0").select(*keys, "rows", "values", "total")
    stats = grouped.where("whole = 1").select("facility_id", F.col("rows").alias("readings"), "power_mean", "power_sd",
                                              "correlation_coefficient", "pair_count")
    return cube, stats


def _mean(total: Column, values: Column) -> Column:
    return F.try_divide(total, F.when(values > 0, values.cast("double")))


def hourly_profile(energy: DataFrame, cube: DataFrame | None = None) -> DataFrame:
    """Mean power (2 dp) per facility and hour of day that has readings."""
    cube = calendar_cube(energy) if cube is None else cube
    return (cube.groupBy("facility_id", "hour")
            .agg(round_half_even(_mean(F.sum("total"), F.sum("values")), 2)
                 .alias("avg_consumption")))


def weekend_profile(energy: DataFrame, cube: DataFrame | None = None) -> DataFrame:
    """Mean power (2 dp) on weekdays and on weekends, groups present only."""
    cube = calendar_cube(energy) if cube is None else cube
    return (cube.groupBy("facility_id", (F.col("day_index") >= 5).alias("is_weekend"))
            .agg(round_half_even(_mean(F.sum("total"), F.sum("values")), 2)
                 .alias("avg_consumption")))


def day_of_week_profile(energy: DataFrame, cube: DataFrame | None = None) -> DataFrame:
    """Seven rows per facility, Monday (0) first; NULL for a day without data.

    The seven day means are computed side by side and unfolded with
    ``inline``, so no list of days has to be joined in.
    """
    cube = calendar_cube(energy) if cube is None else cube
    d = F.col("day_index")
    sums = []
    for i in range(7):
        sums.append(F.sum(F.when(d == i, F.col("total"))).alias(f"t{i}"))
        sums.append(F.sum(F.when(d == i, F.col("values"))).alias(f"v{i}"))
    per_facility = cube.groupBy("facility_id").agg(*sums)
    days = F.array(*[
        F.struct(F.lit(i).alias("day_index"), F.lit(name).alias("day_of_week"),
                 F.col(f"t{i}").alias("_total"), F.col(f"v{i}").alias("_values"))
        for i, name in enumerate(DAY_NAMES)])
    return per_facility.select("facility_id", F.inline(days)).select(
        "facility_id", "day_index", "day_of_week",
        round_half_even(_mean(F.col("_total"), F.col("_values")), 2).alias("avg_consumption"))


def monthly_trend(energy: DataFrame) -> DataFrame:
    """Mean power and temperature (2 dp) per calendar month, years merged."""
    month = F.month("timestamp")
    return (energy.groupBy("facility_id", month.alias("month_num"))
            .agg(round_half_even(F.avg(_power()), 2).alias("avg_consumption"),
                 round_half_even(F.avg("outdoor_temp"), 2).alias("avg_temp"))
            .select("facility_id", "month_num",
                    month_abbreviation(F.col("month_num")).alias("month"),
                    "avg_consumption", "avg_temp"))


def _pearson(y: Column, x: Column) -> Column:
    """Pearson r over rows where both are non-NULL; NULL when undefined."""
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    sxy = F.regr_sxy(y, x)
    return F.try_divide(sxy, F.when((sxx > 0) & (syy > 0), F.sqrt(sxx * syy)))


def temperature_correlation(energy: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Pearson r (3 dp) of power and outdoor temperature, with its pair count."""
    stats = facility_power_stats(energy) if stats is None else stats
    return stats.select("facility_id", "correlation_coefficient", "pair_count")


def temperature_band_profile(energy: DataFrame) -> DataFrame:
    """Mean power (2 dp) per outdoor temperature band that holds readings."""
    banded = energy.select("facility_id", POWER,
                           temperature_band_order("outdoor_temp").alias("band_order"))
    return (banded.where(F.col("band_order").isNotNull())
            .groupBy("facility_id", "band_order")
            .agg(round_half_even(F.avg(_power()), 2).alias("avg_consumption"))
            .select("facility_id", "band_order",
                    temperature_band_label(F.col("band_order")).alias("temp_range"),
                    "avg_consumption"))


def _anomaly_type(z: Column) -> Column:
    return F.when(z > 0, F.lit("spike")).otherwise(F.lit("drop"))


def zscore_anomalies(energy: DataFrame, threshold: float = 2.0,
                     stats: DataFrame | None = None,
                     scored: DataFrame | None = None) -> DataFrame:
    """Readings with |z| strictly above the threshold, typed spike or drop.

    ``scored`` may pass readings already joined to their statistics
    (``with_zscores``), shared with other reports of the same job.
    """
    z = F.col("z_score")
    scored = with_zscores(energy, stats) if scored is None else scored
    return (scored.where(F.abs(z) > F.lit(threshold))
            .select("record_id", "facility_id", "timestamp", POWER, "z_score",
                    _anomaly_type(z).alias("type")))


def anomaly_and_idle_counts(energy: DataFrame, threshold: float = 2.0,
                            stats: DataFrame | None = None,
                            scored: DataFrame | None = None) -> DataFrame:
    """Per facility: readings, anomalies (|z| > threshold) and idle-waste rows."""
    scored = with_zscores(energy, stats) if scored is None else scored
    idle = (F.col("occupancy") == 0) & (_power() > F.col("power_mean"))
    return scored.groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.abs(F.col("z_score")) > F.lit(threshold)).alias("total_anomalies"),
        F.count_if(F.col("z_score") > F.lit(threshold)).alias("spike_anomalies"),
        F.count_if(idle).alias("idle_count"),
    )


def _share(count: Column, total: Column, digits: int) -> Column:
    ratio = F.try_divide(count.cast("double"), total.cast("double"))
    return round_half_even(ratio * F.lit(100.0), digits)


def anomaly_totals(energy: DataFrame, threshold: float = 2.0,
                   counts: DataFrame | None = None) -> DataFrame:
    """Uncapped anomaly count, the threshold and the share of all readings."""
    counts = anomaly_and_idle_counts(energy, threshold) if counts is None else counts
    return counts.select(
        "facility_id", "total_anomalies",
        F.lit(float(threshold)).alias("threshold_used"),
        _share(F.col("total_anomalies"), F.col("readings"), 2).alias("anomaly_pct"))


def idle_waste(energy: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Unoccupied readings above the facility mean: count and share (1 dp)."""
    counts = anomaly_and_idle_counts(energy, 2.0) if counts is None else counts
    return counts.select(
        "facility_id", "idle_count",
        _share(F.col("idle_count"), F.col("readings"), 1).alias("idle_pct"))


def weekday_weekend_means(energy: DataFrame, cube: DataFrame | None = None) -> DataFrame:
    """Per facility: rounded weekday and weekend means and whether each exists."""
    cube = calendar_cube(energy) if cube is None else cube
    wk = F.col("day_index") >= 5
    per = cube.groupBy("facility_id").agg(
        F.sum(F.when(~wk, F.col("rows"))).alias("weekday_rows"),
        F.sum(F.when(wk, F.col("rows"))).alias("weekend_rows"),
        _mean(F.sum(F.when(~wk, F.col("total"))), F.sum(F.when(~wk, F.col("values"))))
        .alias("_wd"),
        _mean(F.sum(F.when(wk, F.col("total"))), F.sum(F.when(wk, F.col("values"))))
        .alias("_we"))
    return per.select("facility_id",
                      F.coalesce(F.col("weekday_rows"), F.lit(0)).alias("weekday_rows"),
                      F.coalesce(F.col("weekend_rows"), F.lit(0)).alias("weekend_rows"),
                      round_half_even(F.col("_wd"), 2).alias("weekday_avg"),
                      round_half_even(F.col("_we"), 2).alias("weekend_avg"))


def load_gauges(energy: DataFrame) -> DataFrame:
    """Load factor (mean / peak, capped at 100) and weekend ratio gauges."""
    wk = is_weekend("timestamp")
    per = energy.groupBy("facility_id").agg(
        round_half_even(F.avg(_power()), 2).alias("avg"),
        round_half_even(F.max(_power()), 2).alias("peak"),
        round_half_even(F.avg(F.when(~wk, _power())), 2).alias("weekday"),
        round_half_even(F.avg(F.when(wk, _power())), 2).alias("weekend"),
    )
    factor = F.try_divide(F.col("avg"), F.when(F.col("peak") != 0, F.col("peak"))) * F.lit(100.0)
    ratio = F.floor(F.try_divide(F.col("weekend"), F.col("weekday")) * F.lit(100.0) + F.lit(0.5))
    usable = (F.col("weekday").isNotNull() & (F.col("weekday") != 0)
              & F.col("weekend").isNotNull() & (F.col("weekend") != 0))
    return per.select(
        "facility_id",
        F.when(factor > 100, F.lit(100.0)).otherwise(factor).alias("load_factor"),
        F.when(usable, F.least(F.lit(100), ratio.cast("int"))).otherwise(F.lit(0))
        .alias("weekend_ratio"))


def top_anomalies(energy: DataFrame, threshold: float = 2.0,
                  limit_per_type: int = 15, stats: DataFrame | None = None,
                  scored: DataFrame | None = None) -> DataFrame:
    """The strongest spikes and drops per facility, listed in time order.

    ``row_number() <= k`` over (facility, type) is planned as a window group
    limit, which keeps only k rows per key on the map side before the shuffle.
    """
    anomalies = zscore_anomalies(energy, threshold, stats, scored)
    strongest = Window.partitionBy("facility_id", "type").orderBy(
        F.abs(F.col("z_score")).desc(), F.col("record_id").asc())
    top = (anomalies.withColumn("_rank", F.row_number().over(strongest))
           .where(F.col("_rank") <= limit_per_type))
    in_time = Window.partitionBy("facility_id").orderBy("timestamp", "record_id")
    return top.select(
        "facility_id",
        F.row_number().over(in_time).alias("position"),
        "record_id", "timestamp",
        round_half_even(POWER, 2).alias(POWER),
        round_half_even("z_score", 2).alias("z_score"),
        "type")


def filter_anomalies(top: DataFrame, kind: str = "all", search: str = "") -> DataFrame:
    """The dashboard filter over ``top_anomalies``: type and timestamp text."""
    out = top
    if kind != "all":
        out = out.where(F.col("type") == F.lit(kind))
    if search:
        out = out.where(F.lower(timestamp_text("timestamp")).contains(search.lower()))
    return out


def _distinct_targets(targets: DataFrame) -> DataFrame:
    return targets.select("facility_id", "timestamp").distinct()


def anomaly_detail(energy: DataFrame, targets: DataFrame) -> DataFrame:
    """The first reading at each requested facility and time, with z context."""
    wanted = _distinct_targets(targets)
    reading = F.struct("record_id", POWER, "outdoor_temp", "occupancy")
    matched = (join_small(energy, wanted, ["facility_id", "timestamp"], "left_semi",
                          salt_from=["record_id"])
               .groupBy("facility_id", "timestamp")
               .agg(F.min_by(reading, F.col("record_id")).alias("r")))
    stats = facility_power_stats(energy)
    joined = (wanted.join(matched, ["facility_id", "timestamp"], "left")
              .join(stats, "facility_id", "left"))
    power = F.col("r." + POWER)
    z = F.try_divide(power - F.col("power_mean"),
                     F.when(F.col("power_sd") != 0, F.col("power_sd")))
    found = F.col("r").isNotNull()
    deviation = F.try_divide(power - F.col("power_mean"),
                             F.when(F.col("power_mean") != 0, F.col("power_mean"))) * F.lit(100.0)

    def if_found(c: Column) -> Column:
        return F.when(found, c)

    return joined.select(
        "facility_id", "timestamp", found.alias("found"),
        F.col("r.record_id").alias("record_id"),
        round_half_even(power, 2).alias(POWER),
        round_half_even(F.col("r.outdoor_temp"), 2).alias("outdoor_temp"),
        F.col("r.occupancy").alias("occupancy"),
        if_found(hour_of("timestamp")).alias("hour"),
        if_found(day_name("timestamp")).alias("day_of_week"),
        round_half_even(z, 2).alias("z_score"),
        if_found(_anomaly_type(z)).alias("type"),
        round_half_even(deviation, 1).alias("deviation_from_mean_pct"))


def _wall_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00 of a zone-less wall-clock time."""
    return (F.unix_date(F.to_date(ts)).cast("long") * F.lit(86400)
            + F.hour(ts) * F.lit(3600) + F.minute(ts) * F.lit(60) + F.second(ts))


def anomaly_context(energy: DataFrame, targets: DataFrame, hours: int = 2) -> DataFrame:
    """Readings within ``hours`` either side of each existing target reading.

    A range join done as an equi-join: time is cut into buckets as wide as the
    radius, each target is repeated into its own and both neighbouring buckets,
    and the exact ``between`` test runs after the join on (facility, bucket).
    The large side is never exploded and no facility-wide nested loop occurs.
    A target is kept when one of its joined readings sits exactly at its time,
    which a window over the target's few context rows decides.
    """
    width = hours * 3600

    def bucket(ts: Column) -> Column:
        return F.floor(_wall_seconds(ts) / F.lit(width))

    spread = _distinct_targets(targets).select(
        "facility_id", F.col("timestamp").alias("target_timestamp"),
        F.explode(F.array(*[bucket(F.col("timestamp")) + F.lit(k)
                            for k in (-1, 0, 1)])).alias("_bucket"))
    readings = energy.select("facility_id", "record_id", "timestamp", POWER,
                             bucket(F.col("timestamp")).alias("_bucket"))
    radius = F.expr(f"INTERVAL {hours} HOURS")
    joined = (join_small(readings, spread, ["facility_id", "_bucket"], "inner",
                         salt_from=["record_id"])
              .where(F.col("timestamp").between(F.col("target_timestamp") - radius,
                                                F.col("target_timestamp") + radius))
              .withColumn("is_target", F.col("timestamp") == F.col("target_timestamp")))
    per_target = Window.partitionBy("facility_id", "target_timestamp")
    return (joined.withColumn("_has_target",
                              F.max(F.col("is_target").cast("int")).over(per_target))
            .where(F.col("_has_target") == 1)
            .select("facility_id", "target_timestamp", "record_id", "timestamp",
                    round_half_even(POWER, 2).alias(POWER), "is_target"))


def recent_energy_readings(energy: DataFrame, limit: int = 20) -> DataFrame:
    """The latest readings per facility by timestamp, then record id."""
    latest = Window.partitionBy("facility_id").orderBy(
        F.col("timestamp").desc(), F.col("record_id").desc())
    ranked = (energy.withColumn("position", F.row_number().over(latest))
              .where(F.col("position") <= limit))
    return ranked.select("facility_id", "position", "record_id", "timestamp", POWER,
                         "outdoor_temp", "occupancy")


def scatter_sample(energy: DataFrame, n: int = 500, seed: int = 42) -> DataFrame:
    """Exactly min(n, readings) readings per facility, chosen by a seeded hash.

    Candidates are narrowed down per group of input splits first, so that a facility
    found in every split does not send all of its candidates to one task.
    """
    chosen = energy.select("facility_id", "record_id", "outdoor_temp", POWER,
                           seeded_key(seed, "record_id").alias("_key"),
                           (F.spark_partition_id() % SAMPLE_GROUPS).alias("_group"))
    for keys in (["facility_id", "_group"], ["facility_id"]):
        order = Window.partitionBy(*keys).orderBy("_key", "record_id")
        chosen = (chosen.withColumn("_rank", F.row_number().over(order))
                  .where(F.col("_rank") <= n).drop("_rank"))
    return chosen.select("facility_id", "record_id", "outdoor_temp", POWER)


def meter_outages(energy: DataFrame) -> DataFrame:
    """Unbroken runs of quarter hours in which a facility's meter delivered no value.

    Readings are first reduced to the distinct quarter hours they cover, so the ordered
    pass over a facility grows with the time it was metered, not with its readings.
    """
    minute, second = F.expr("minute(timestamp) % 15"), F.expr("extract(SECOND FROM timestamp)")
    quarter = F.col("timestamp") - F.make_dt_interval(F.lit(0), F.lit(0), minute, second)
    covered = (energy.where(F.col(POWER).isNotNull() & ~F.isnan(POWER))
               .select("facility_id", quarter.alias("quarter")).distinct())
    following = F.lead("quarter").over(Window.partitionBy("facility_id").orderBy("quarter"))
    step = F.expr("INTERVAL 15 MINUTES")
    runs = covered.withColumn("outage_end", following).withColumn("gap", F.expr("outage_end - quarter"))
    missing = F.expr("extract(DAY FROM gap) * 96 + extract(HOUR FROM gap) * 4 "
                     "+ extract(MINUTE FROM gap) div 15 - 1").cast("long")
    return runs.where(F.col("gap") > step).select(
        "facility_id", (F.col("quarter") + step).alias("outage_start"), "outage_end",
        missing.alias("missing_intervals"))


def energy_quality_audit(energy: DataFrame) -> DataFrame:
    """Missing values per measure, repeated timestamps and off-grid readings.

    A day's readings on the 15-minute grid set one bit each in two numbers, so a facility
    and day are one row before anything is shuffled; only times off the grid are rows of
    their own.
    """
    ts = F.col("timestamp")
    off_grid = ((F.minute(ts) % 15 != 0) | (F.date_format(ts, "ss.SSSSSS") != "00.000000"))
    quarter = F.hour(ts) * 4 + F.call_function("div", F.minute(ts), F.lit(15))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (quarter % 48).cast("int"))
    per_day = energy.groupBy("facility_id", ts.cast("date").alias("day"), F.when(off_grid, ts).alias("off_time")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(_power().isNull()).alias("np"),
        F.count_if(F.col("outdoor_temp").isNull()).alias("nt"),
        F.count_if(F.col("occupancy").isNull()).alias("no"),
        F.bit_or(F.when(quarter < 48, bit).otherwise(F.lit(0))).alias("morning"),
        F.bit_or(F.when(quarter >= 48, bit).otherwise(F.lit(0))).alias("evening"))
    # An off-grid time is one time, and so is a missing one.
    times = F.when(F.col("off_time").isNotNull() | F.col("day").isNull(), F.lit(1)).otherwise(
        F.bit_count("morning") + F.bit_count("evening"))
    return per_day.groupBy("facility_id").agg(
        F.sum("n").alias("readings"),
        F.sum("np").alias("null_power"),
        F.sum("nt").alias("null_temp"),
        F.sum("no").alias("null_occupancy"),
        (F.sum("n") - F.sum(times)).alias("duplicate_timestamp_rows"),
        F.sum(F.when(F.col("off_time").isNotNull(), F.col("n")).otherwise(F.lit(0))).alias("off_grid_rows"),
    )


def facility_energy_scorecard(facilities: DataFrame, energy: DataFrame,
                              threshold: float = 2.0) -> DataFrame:
    """One row per registered facility with its headline energy figures.

    Two passes over the readings: one aggregate for the means, deviation,
    peak and correlation, and one over the readings joined to that aggregate
    for the anomaly and idle counts.
    """
    wk = is_weekend("timestamp")
    both = _power().isNotNull() & F.col("outdoor_temp").isNotNull()
    figures = energy.groupBy("facility_id").agg(
        F.avg(_power()).alias("power_mean"),
        F.stddev_samp(_power()).alias("power_sd"),
        F.max(_power()).alias("_peak"),
        round_half_even(F.avg(F.when(~wk, _power())), 2).alias("weekday_avg"),
        round_half_even(F.avg(F.when(wk, _power())), 2).alias("weekend_avg"),
        round_half_even(_pearson(_power(), F.col("outdoor_temp")), 3)
        .alias("correlation_coefficient"),
        F.count_if(both).alias("pair_count"),
    ).withColumns({
        "average_consumption": round_half_even(F.col("power_mean"), 2),
        "peak_consumption": round_half_even(F.col("_peak"), 2),
    })
    counts = anomaly_and_idle_counts(energy, threshold, figures).select(
        "facility_id", "readings",
        _share(F.col("total_anomalies"), F.col("readings"), 2).alias("anomaly_pct"),
        _share(F.col("idle_count"), F.col("readings"), 1).alias("idle_pct"))
    return (facilities.select("facility_id", "facility_name", "facility_type")
            .join(figures.drop("power_mean", "power_sd", "_peak", "pair_count"),
                  "facility_id", "left")
            .join(counts, "facility_id", "left")
            .select("facility_id", "facility_name", "facility_type",
                    F.coalesce(F.col("readings"), F.lit(0).cast("long")).alias("readings"),
                    "average_consumption", "peak_consumption", "weekday_avg",
                    "weekend_avg", "correlation_coefficient", "anomaly_pct", "idle_pct"))
