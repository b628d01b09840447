"""Every job by name, for the command line."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wattsight.plans import energy_jobs, facility_jobs, ingest_jobs, maintenance_jobs, model_jobs, reports
from wattsight.streaming import readings, records


def _takes_tables_dir(fn) -> bool:
    params = inspect.signature(fn).parameters.values()
    required = [p for p in params if p.default is inspect.Parameter.empty]
    return [p.name for p in required] == ["spark", "tables_dir"]


def _public(module) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {name: getattr(module, name) for name in dir(module)
            if not name.startswith("_") and callable(getattr(module, name))
            and getattr(getattr(module, name), "__module__", "") == module.__name__
            and _takes_tables_dir(getattr(module, name))}


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Name -> job of ``(spark, tables_dir)`` for all report, load and model jobs."""
    found: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in (energy_jobs, facility_jobs, maintenance_jobs, ingest_jobs):
        found.update(_public(module))
    for name in ("consumption_model_training", "failure_model_training", "failure_scoring",
                 "consumption_scoring", "predict_consumption", "predict_failure_scenarios", "stratified_split",
                 "balanced_class_weights", "feature_importance", "model_asset_health",
                 "model_maintenance_alerts", "model_maintenance_recommendations"):
        found[name] = getattr(model_jobs, name)
    found["refresh_energy_reports"] = reports.refresh_energy_reports
    for name in ("reading_stream_ingest", "rejected_reading_requests", "streaming_anomaly_flags",
                 "streaming_hourly_consumption"):
        found[name] = getattr(readings, name)
    for name in ("record_stream_ingest", "rejected_record_requests"):
        found[name] = getattr(records, name)
    return found
