"""Conforming raw meter workbook rows and sensor export rows into stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattsight.functions.calendar import day_name, hour_of, is_weekend
from wattsight.functions.failures import failure_type_from_flags
from wattsight.operators.joins import join_small
from wattsight.operators.ordinals import assign_dense_ids


def _no_nan(c: str) -> Column:
    """A double column with NaN (spreadsheet error cells) turned into NULL."""
    return F.when(F.isnan(F.col(c)), F.lit(None).cast("double")).otherwise(F.col(c))


def split_undated(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Workbook rows with a date, and the quarantined rows without one."""
    dated = raw.where(F.col("date").isNotNull())
    undated = raw.where(F.col("date").isNull()).select(
        "source_file", "row_num", "facility_id",
        F.lit("missing_date").alias("reason"))
    return dated, undated


def conform_energy_rows(raw: DataFrame, start_id: int = 1) -> DataFrame:
    """Dated workbook rows as ``energy_usage`` rows with ids in file order.

    Ids follow source file (binary text order), then sheet row.  Nothing is
    cleaned beyond NaN -> NULL: repeats, fault codes and resets are kept.
    """
    dated, _ = split_undated(raw)
    numbered = assign_dense_ids(dated, [F.col("source_file"), F.col("row_num")],
                                "record_id", start=start_id)
    return numbered.select(
        "record_id", "facility_id", F.col("date").alias("timestamp"),
        _no_nan("power_consumption").alias("power_consumption"),
        _no_nan("outdoor_temperature").alias("outdoor_temp"),
        _no_nan("occupancy").alias("occupancy"))


def missing_facilities(existing: DataFrame, facility_ids: DataFrame) -> DataFrame:
    """Facility rows to insert for ids not yet registered; existing ones untouched.
    Rows that name no facility register none."""
    new_ids = facility_ids.select("facility_id").where("facility_id IS NOT NULL").distinct().join(
        existing.select("facility_id"), "facility_id", "left_anti")
    return new_ids.select(
        "facility_id",
        F.format_string("Facility %d", F.col("facility_id")).alias("facility_name"),
        F.lit(None).cast("string").alias("facility_type"),
        F.lit(None).cast("string").alias("zone_location"),
        F.lit(None).cast("double").alias("area_sqft"),
        F.lit(None).cast("int").alias("num_floors"))


def energy_features(raw: DataFrame) -> DataFrame:
    """Raw workbook rows plus ``hour``, ``day_of_week`` and ``is_weekend``."""
    return raw.select("*", hour_of("date").alias("hour"), day_name("date").alias("day_of_week"),
                      is_weekend("date").alias("is_weekend"))


SENSOR_ORDER = ["facility_id", "udi", "product_id", "type", "air_temperature",
                "process_temperature", "rotational_speed", "torque", "tool_wear",
                "machine_failure", "twf", "hdf", "pwf", "osf", "rnf"]


def split_unassigned(raw: DataFrame, assets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sensor rows of facilities with assets, and the quarantined others."""
    facilities = assets.select("facility_id").distinct()
    kept = join_small(raw, facilities, ["facility_id"], "left_semi", salt_from=["udi"])
    dropped = join_small(raw, facilities, ["facility_id"], "left_anti", salt_from=["udi"])
    dropped = dropped.withColumn("reason", F.lit("facility_without_assets"))
    return kept, dropped


def conform_sensor_rows(raw: DataFrame, assets: DataFrame, start_id: int = 1) -> DataFrame:
    """Sensor export rows as ``maintenance_records`` rows.

    Rows are numbered in (facility, udi, remaining columns) order; within a
    facility the i-th row (from 0) goes to the facility's asset number
    ``i mod n`` by asset id.  Since ids are facility-major, i is the row's id
    minus its facility's first id, so no per-facility window over the rows is
    needed, only one small aggregate per facility.
    """
    kept, _ = split_unassigned(raw, assets)
    numbered = assign_dense_ids(kept, [F.col(c).asc_nulls_first() for c in SENSOR_ORDER],
                                "record_id", start=start_id)
    per_facility = Window.partitionBy("facility_id")
    ranked_assets = assets.select(
        "facility_id", "asset_id",
        (F.row_number().over(per_facility.orderBy("asset_id")) - 1).alias("_slot"),
        F.count(F.lit(1)).over(per_facility).alias("_n"))
    first = numbered.groupBy("facility_id").agg(F.min("record_id").alias("_first")).join(
        ranked_assets.select("facility_id", "_n").distinct(), "facility_id", "inner")
    positioned = join_small(numbered, first, ["facility_id"], "inner",
                            salt_from=["record_id"]).withColumn(
        "_slot", F.pmod(F.col("record_id") - F.col("_first"), F.col("_n")))
    joined = join_small(positioned, ranked_assets.select("facility_id", "_slot", "asset_id"),
                        ["facility_id", "_slot"], "inner", salt_from=["record_id"])
    return joined.select(
        "record_id", "asset_id", "product_id", F.col("type").alias("product_type"),
        "air_temperature", "process_temperature",
        F.col("rotational_speed").cast("double").alias("rotational_speed"),
        "torque", F.col("tool_wear").cast("double").alias("tool_wear"),
        (F.col("machine_failure") == 1).alias("machine_failure"),
        failure_type_from_flags().alias("failure_type"))


# The standard equipment every facility starts with, in asset id order.
STANDARD_ASSET_TYPES = ["HVAC Unit", "Chiller", "Lighting Panel", "Water Pump",
                        "Backup Generator"]
STANDARD_INSTALL_DATE = "2017-01-01"


def seed_assets(facilities: DataFrame, existing_assets: DataFrame | None = None,
                types: list[str] | None = None) -> DataFrame:
    """One asset per standard type for every facility, ids in (facility, type) order.

    New ids continue after the highest existing asset id; facilities that
    already have assets get none.  Installed 2017-01-01, status 'active'.
    """
    types = types or STANDARD_ASSET_TYPES
    todo = facilities.select("facility_id").distinct()
    start = 1
    if existing_assets is not None:
        todo = todo.join(existing_assets.select("facility_id"), "facility_id", "left_anti")
        top = existing_assets.agg(F.max("asset_id")).first()[0]
        start = (top or 0) + 1
    kinds = F.array(*[F.lit(t) for t in types])
    exploded = todo.select("facility_id", F.posexplode(kinds).alias("_slot", "asset_type"))
    numbered = assign_dense_ids(exploded, [F.col("facility_id"), F.col("_slot")], "asset_id",
                                start=start)
    return numbered.select("asset_id", "facility_id", "asset_type",
                           F.lit(STANDARD_INSTALL_DATE).cast("date").alias("install_date"),
                           F.lit("active").alias("status"))
