"""Explicit schemas of the stored tables, the raw files and the request feeds."""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampNTZType)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


FACILITIES = _schema(
    ("facility_id", LongType()), ("facility_name", StringType()),
    ("facility_type", StringType()), ("zone_location", StringType()),
    ("area_sqft", DoubleType()), ("num_floors", IntegerType()))

ASSETS = _schema(
    ("asset_id", LongType()), ("facility_id", LongType()),
    ("asset_type", StringType()), ("install_date", DateType()),
    ("status", StringType()))

ENERGY_USAGE = _schema(
    ("record_id", LongType()), ("facility_id", LongType()),
    ("timestamp", TimestampNTZType()), ("power_consumption", DoubleType()),
    ("outdoor_temp", DoubleType()), ("occupancy", DoubleType()))

SENSOR_FEATURES = ["air_temperature", "process_temperature", "rotational_speed",
                   "torque", "tool_wear"]

MAINTENANCE_RECORDS = _schema(
    ("record_id", LongType()), ("asset_id", LongType()),
    ("product_id", StringType()), ("product_type", StringType()),
    ("air_temperature", DoubleType()), ("process_temperature", DoubleType()),
    ("rotational_speed", DoubleType()), ("torque", DoubleType()),
    ("tool_wear", DoubleType()), ("machine_failure", BooleanType()),
    ("failure_type", StringType()))

# Rows of uploaded meter workbooks with the file and sheet row they came from.
ENERGY_RAW = _schema(
    ("source_file", StringType()), ("row_num", IntegerType()),
    ("facility_id", LongType()), ("date", TimestampNTZType()),
    ("power_consumption", DoubleType()), ("outdoor_temperature", DoubleType()),
    ("occupancy", DoubleType()))

# Rows of sensor CSV exports: the export's own columns plus the facility.
SENSOR_RAW = _schema(
    ("udi", LongType()), ("facility_id", LongType()),
    ("product_id", StringType()), ("type", StringType()),
    ("air_temperature", DoubleType()), ("process_temperature", DoubleType()),
    ("rotational_speed", LongType()), ("torque", DoubleType()),
    ("tool_wear", LongType()), ("machine_failure", IntegerType()),
    ("twf", IntegerType()), ("hdf", IntegerType()), ("pwf", IntegerType()),
    ("osf", IntegerType()), ("rnf", IntegerType()))

READING_REQUESTS = _schema(
    ("request_id", LongType()), ("facility_id", LongType()),
    ("timestamp", StringType()), ("power_consumption", DoubleType()),
    ("outdoor_temp", DoubleType()), ("occupancy", DoubleType()),
    ("received_at", TimestampNTZType()))

RECORD_REQUESTS = _schema(
    ("request_id", LongType()), ("asset_id", LongType()),
    ("product_id", StringType()), ("product_type", StringType()),
    ("air_temperature", DoubleType()), ("process_temperature", DoubleType()),
    ("rotational_speed", DoubleType()), ("torque", DoubleType()),
    ("tool_wear", DoubleType()), ("machine_failure", BooleanType()),
    ("failure_type", StringType()), ("received_at", TimestampNTZType()))

DELETE_REQUESTS = _schema(
    ("request_id", LongType()), ("domain", StringType()),
    ("facility_id", LongType()), ("record_id", LongType()),
    ("received_at", TimestampNTZType()))

DETAIL_TARGETS = _schema(
    ("target_id", LongType()), ("facility_id", LongType()),
    ("timestamp", TimestampNTZType()))

ENERGY_SCENARIOS = _schema(
    ("scenario_id", LongType()), ("hour", IntegerType()),
    ("outdoor_temp", DoubleType()), ("occupancy", DoubleType()),
    ("is_weekend", BooleanType()))

SENSOR_SCENARIOS = _schema(
    ("scenario_id", LongType()), ("product_type", StringType()),
    ("air_temperature", DoubleType()), ("process_temperature", DoubleType()),
    ("rotational_speed", DoubleType()), ("torque", DoubleType()),
    ("tool_wear", DoubleType()))

TABLES = {
    "facilities": FACILITIES,
    "assets": ASSETS,
    "energy_usage": ENERGY_USAGE,
    "maintenance_records": MAINTENANCE_RECORDS,
    "energy_raw": ENERGY_RAW,
    "sensor_raw": SENSOR_RAW,
    "reading_requests": READING_REQUESTS,
    "record_requests": RECORD_REQUESTS,
    "delete_requests": DELETE_REQUESTS,
    "detail_targets": DETAIL_TARGETS,
    "energy_scenarios": ENERGY_SCENARIOS,
    "sensor_scenarios": SENSOR_SCENARIOS,
}
