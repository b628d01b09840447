"""Load, export and delete jobs against DuckDB SQL, plus their write rules."""

from __future__ import annotations

import os
import tempfile

import pytest

from tests.conftest import assert_same_rows
from wattsight.plans import ingest_jobs as jobs
from wattsight.plans import ingest_sql as sql
from wattsight.sources.tables import read_table

CASES = [
    ("energy_workbook_load", sql.ENERGY_WORKBOOK_LOAD_SQL),
    ("sensor_file_load", sql.SENSOR_FILE_LOAD_SQL),
    ("energy_feature_export", sql.ENERGY_FEATURE_EXPORT_SQL),
    ("delete_request_apply", sql.DELETE_REQUEST_APPLY_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_ingest_job_matches_sql(spark, duck, tables_dir, name, query):
    assert_same_rows(getattr(jobs, name)(spark, tables_dir), duck, query)


def test_workbook_load_writes_only_into_an_empty_table(spark, tables_dir):
    target = tempfile.mkdtemp(prefix="wattsight-load-")
    spark.read.parquet(os.path.join(tables_dir, "facilities.parquet")) \
        .write.parquet(os.path.join(target, "facilities.parquet"))
    first = jobs.energy_workbook_load(spark, tables_dir, target_dir=target)
    stored = read_table(spark, target, "energy_usage")
    assert stored.count() == first.count()
    jobs.energy_workbook_load(spark, tables_dir, target_dir=target)
    again = read_table(spark, target, "energy_usage")
    assert again.count() == first.count()
    assert sorted(again.collect()) == sorted(stored.collect())


def test_deletes_write_new_tables_without_deleted_rows(spark, tables_dir):
    out = tempfile.mkdtemp(prefix="wattsight-delete-")
    statuses = jobs.delete_request_apply(spark, tables_dir, out_dir=out)
    deleted = statuses.where("status = 'deleted'").groupBy("domain").count().collect()
    by_domain = {r["domain"]: r["count"] for r in deleted}
    energy = spark.read.parquet(os.path.join(tables_dir, "energy_usage.parquet"))
    kept = spark.read.parquet(os.path.join(out, "energy_usage"))
    assert energy.count() - kept.count() == by_domain.get("energy", 0)
    records = spark.read.parquet(os.path.join(tables_dir, "maintenance_records.parquet"))
    kept_records = spark.read.parquet(os.path.join(out, "maintenance_records"))
    assert records.count() - kept_records.count() == by_domain.get("maintenance", 0)
