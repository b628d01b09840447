"""Changes to stored tables: validated appends and keyed deletions.

Requests arrive as DataFrames of many changes at once.  Validation yields an
accepted frame and a quarantine frame with the first reason each rejected
request fails; deletions are anti joins that produce a new table plus a
status for every request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattsight.functions.failures import known_product_type, normalized_failure_type
from wattsight.functions.parsing import parse_iso_timestamp
from wattsight.operators.joins import join_small
from wattsight.operators.ordinals import assign_dense_ids
from wattsight.schemas import SENSOR_FEATURES

ENERGY_MEASURES = ["power_consumption", "outdoor_temp", "occupancy"]


def _first_reason(checks: list[tuple[Column, str]]) -> Column:
    """The name of the first failing check, NULL when every check passes."""
    expr = None
    for failed, reason in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def reading_request_reason(requests: DataFrame) -> Column:
    """Why a submitted reading is rejected, or NULL when it is accepted."""
    missing_value = F.lit(False)
    for c in ENERGY_MEASURES:
        missing_value = missing_value | F.col(c).isNull()
    return _first_reason([
        (F.col("facility_id").isNull(), "missing_facility"),
        (missing_value, "missing_value"),
        (parse_iso_timestamp("timestamp").isNull(), "bad_timestamp"),
    ])


def validate_reading_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted readings (timestamp parsed) and rejected ones with a reason."""
    tagged = requests.withColumn("_reason", reading_request_reason(requests))
    accepted = tagged.where(F.col("_reason").isNull()).select(
        "request_id", "facility_id", parse_iso_timestamp("timestamp").alias("timestamp"),
        *ENERGY_MEASURES, "received_at")
    rejected = tagged.where(F.col("_reason").isNotNull()).select(
        "request_id", F.col("_reason").alias("reason"),
        F.col("timestamp").alias("raw_timestamp"))
    return accepted, rejected


def record_request_reason(requests: DataFrame, assets: DataFrame) -> DataFrame:
    """Record requests with ``_reason``: why each is rejected, NULL if accepted."""
    known = assets.select("asset_id", F.lit(True).alias("_known"))
    joined = join_small(requests, known, ["asset_id"], "left", salt_from=["request_id"])
    missing_value = F.col("product_id").isNull() | F.col("machine_failure").isNull()
    for c in SENSOR_FEATURES:
        missing_value = missing_value | F.col(c).isNull()
    return joined.withColumn("_reason", _first_reason([
        (F.col("_known").isNull(), "unknown_asset"),
        (missing_value, "missing_value"),
        (~F.coalesce(known_product_type(F.col("product_type")), F.lit(False)),
         "bad_product_type"),
    ])).drop("_known")


RECORD_COLUMNS = ["asset_id", "product_id", "product_type", *SENSOR_FEATURES,
                  "machine_failure", "failure_type"]


def validate_record_requests(requests: DataFrame,
                             assets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted records (failure type normalised) and rejected ones with a reason."""
    tagged = record_request_reason(requests, assets)
    accepted = tagged.where(F.col("_reason").isNull()).select(
        "request_id", *[c for c in RECORD_COLUMNS if c != "failure_type"],
        normalized_failure_type(F.col("machine_failure"), F.col("failure_type"))
        .alias("failure_type"),
        "received_at")
    rejected = tagged.where(F.col("_reason").isNotNull()).select(
        "request_id", F.col("_reason").alias("reason"), "product_type")
    return accepted, rejected


def delete_statuses(requests: DataFrame, energy: DataFrame,
                    records: DataFrame) -> DataFrame:
    """The outcome of every deletion request, applied in arrival order.

    'energy' deletes the reading with that id under that facility; 'maintenance'
    deletes the record with that id under any facility; anything else is
    'invalid'.  Of several requests for the same existing row only the first
    (by received_at, request_id) deletes it; the later ones find nothing.
    """
    # Only stored keys that some request names are kept: a semi join against
    # the requested ids filters the large tables map-side before any shuffle.
    asked = requests.select("record_id").distinct()
    energy_keys = join_small(energy.select("record_id", "facility_id"), asked, ["record_id"],
                             "left_semi").withColumn("_energy_hit", F.lit(True))
    record_keys = join_small(records.select("record_id"), asked, ["record_id"],
                             "left_semi").withColumn("_record_hit", F.lit(True))
    is_energy = F.col("domain") == "energy"
    is_maintenance = F.col("domain") == "maintenance"
    joined = (requests
              .join(energy_keys, ["record_id", "facility_id"], "left")
              .join(record_keys, "record_id", "left"))
    hit = ((is_energy & F.col("_energy_hit").isNotNull())
           | (is_maintenance & F.col("_record_hit").isNotNull()))
    same_row = Window.partitionBy("domain", "record_id", "_fac").orderBy(
        "received_at", "request_id")
    ranked = joined.withColumn("_hit", hit).withColumn(
        "_fac", F.when(is_energy, F.col("facility_id")))
    first = F.row_number().over(same_row) == 1
    status = (F.when(~(is_energy | is_maintenance), F.lit("invalid"))
              .when(F.col("_hit") & first, F.lit("deleted"))
              .otherwise(F.lit("not_found")))
    return ranked.select("request_id", "domain", "record_id", "facility_id",
                         status.alias("status"))


def apply_energy_deletes(energy: DataFrame, statuses: DataFrame) -> DataFrame:
    """``energy_usage`` without the readings deleted by ``statuses``."""
    gone = statuses.where((F.col("status") == "deleted") & (F.col("domain") == "energy"))
    return energy.join(gone.select("record_id", "facility_id"),
                       ["record_id", "facility_id"], "left_anti")


def apply_record_deletes(records: DataFrame, statuses: DataFrame) -> DataFrame:
    """``maintenance_records`` without the records deleted by ``statuses``."""
    gone = statuses.where((F.col("status") == "deleted") & (F.col("domain") == "maintenance"))
    return records.join(gone.select("record_id"), "record_id", "left_anti")


def _append(table: DataFrame, accepted: DataFrame,
            columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Number accepted rows after the table's highest id, in arrival order."""
    top = table.agg(F.coalesce(F.max("record_id"), F.lit(0)).alias("m")).first()["m"]
    numbered = assign_dense_ids(accepted, [F.col("received_at"), F.col("request_id")],
                                "record_id", start=int(top) + 1)
    return table.unionByName(numbered.select(*columns)), numbered


def append_energy_readings(energy: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A batch of submitted readings appended to ``energy_usage``.

    Returns the new table and one status row per request: 'appended' with
    its new ``record_id``, or the first reason it was rejected.  Readings are
    never de-duplicated against stored ones.
    """
    accepted, rejected = validate_reading_requests(requests)
    table, numbered = _append(energy, accepted, energy.columns)
    statuses = numbered.select("request_id", F.lit("appended").alias("status"), "record_id") \
        .unionByName(rejected.select("request_id", F.col("reason").alias("status"),
                                     F.lit(None).cast("long").alias("record_id")))
    return table, statuses


def append_maintenance_records(records: DataFrame, requests: DataFrame,
                               assets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A batch of hand-entered records appended to ``maintenance_records``,
    with one status row per request as in ``append_energy_readings``."""
    accepted, rejected = validate_record_requests(requests, assets)
    table, numbered = _append(records, accepted, records.columns)
    statuses = numbered.select("request_id", F.lit("appended").alias("status"), "record_id") \
        .unionByName(rejected.select("request_id", F.col("reason").alias("status"),
                                     F.lit(None).cast("long").alias("record_id")))
    return table, statuses
