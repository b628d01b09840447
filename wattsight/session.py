"""Spark session settings and the shared working folder of a job."""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins from runtime
# sizes (a small aggregate becomes a broadcast, a hot facility's partition is
# split by the skew-join rule) and wall-clock times carry no zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "wattsight", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def temporary_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Settings for the jobs and streams that are started inside; the session's own come back after."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, saved models and stream state.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh private folder, since there every task
    runs on this machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wattsight-"))
    else:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach")
    return sc.getCheckpointDir().rstrip("/")


def state_dir(spark: SparkSession) -> str:
    """The folder for models and stream progress, which later applications read again.

    It is ``spark.checkpoint.dir`` itself; Spark gives every application a new folder
    below it for checkpoints.  Without the setting it is the session's own folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return f"{configured.rstrip('/')}/wattsight" if configured else work_dir(spark)


def dataset_key(path: str) -> str:
    """A short stable name for a dataset folder, used to key derived files."""
    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:12]
