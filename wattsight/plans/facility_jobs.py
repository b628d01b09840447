"""Jobs about whole facilities: their own working sets, and the onboarding of new sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.functions.calendar import day_name, hour_of, is_weekend
from wattsight.operators.ingest import missing_facilities, seed_assets
from wattsight.operators.joins import join_small
from wattsight.plans.ingest_jobs import default_out_dir
from wattsight.schemas import ASSETS, FACILITIES
from wattsight.session import dataset_key, state_dir
from wattsight.sources.storage import batch_paths, write_once
from wattsight.sources.tables import appended_path, read_table, table_path


def facility_histories(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each facility's readings and records as its own folder; return what each holds.

    ``<out>/readings`` and ``<out>/records`` have one folder per ``facility_id``, so
    reading one facility opens only its files.  Readings carry calendar columns, records
    their asset's type and status; records of unknown assets belong to no facility.
    """
    out = out_dir or default_out_dir(spark, tables_dir, "facility_histories")
    energy = read_table(spark, tables_dir, "energy_usage")
    assets = read_table(spark, tables_dir, "assets")
    readings = energy.select("*", hour_of("timestamp").alias("hour"),
                             day_name("timestamp").alias("day_of_week"),
                             is_weekend("timestamp").alias("is_weekend"))
    records = join_small(read_table(spark, tables_dir, "maintenance_records"),
                         assets.select("asset_id", "facility_id", "asset_type", "status"),
                         ["asset_id"], "inner", salt_from=["record_id"])
    for name, rows in (("readings", readings), ("records", records)):
        # Rebalancing gathers a facility's rows into few files, yet splits a large facility.
        rows.hint("rebalance", "facility_id").write.partitionBy("facility_id").parquet(f"{out}/{name}")
    held = energy.groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("readings"), F.min("timestamp").alias("first_reading"),
        F.max("timestamp").alias("last_reading"))
    owned = assets.groupBy("facility_id").agg(F.count(F.lit(1)).alias("assets"))
    logged = records.groupBy("facility_id").agg(F.count(F.lit(1)).alias("records"))
    none = F.lit(0).cast("long")
    return held.join(owned, "facility_id", "full").join(logged, "facility_id", "left").select(
        "facility_id", F.coalesce("readings", none).alias("readings"), "first_reading", "last_reading",
        F.coalesce("assets", none).alias("assets"), F.coalesce("records", none).alias("records"))


def site_onboarding(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Register sites that only workbooks name, and equip every site that has no asset.

    New rows are appended beside the tables of ``target_dir``; the default is a folder of
    this job that outlives the application.  Returns all assets added there, so a second
    run adds nothing and returns the same rows.
    """
    target = target_dir or f"{state_dir(spark)}/site_onboarding/{dataset_key(tables_dir)}"
    uploads = spark.read.parquet(table_path(tables_dir, "energy_workbooks")).select("facility_id")
    facilities = read_table(spark, tables_dir, "facilities").unionByName(_added(spark, target, "facilities"))
    assets = read_table(spark, tables_dir, "assets").unionByName(_added(spark, target, "assets"))
    sites = facilities.select("facility_id").union(uploads).distinct()
    _add(missing_facilities(facilities, uploads), target, "facilities")
    _add(seed_assets(sites, assets), target, "assets")
    return _added(spark, target, "assets")


def _added(spark: SparkSession, target: str, name: str) -> DataFrame:
    schema = {"assets": ASSETS, "facilities": FACILITIES}[name]
    paths = batch_paths(spark, appended_path(target, name))
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _add(rows: DataFrame, target: str, name: str) -> None:
    if not rows.isEmpty():
        folder = appended_path(target, name)
        write_once(rows, f"{folder}/batch={len(batch_paths(rows.sparkSession, folder))}")
