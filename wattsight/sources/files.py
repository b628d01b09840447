"""Questions about files, asked through Hadoop's file system layer.

The same calls work for local, HDFS and object-store paths.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    """The path's file system and its Hadoop path."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    fs, hpath = _located(spark, path)
    return fs.exists(hpath)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a single file rather than a folder."""
    fs, hpath = _located(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table written by Spark at ``path`` finished: its commit left a
    ``_SUCCESS`` marker.  A write cut short by a lost driver leaves none, so
    the writer runs again instead of trusting a partial folder."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def children(spark: SparkSession, folder: str) -> list[str]:
    """Visible names in a folder, sorted; none when the folder is missing."""
    fs, hpath = _located(spark, folder)
    if not fs.exists(hpath):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    return sorted(n for n in names if not n.startswith(("_", ".")))


def data_mark(spark: SparkSession, path: str) -> str:
    """A short mark of the files at ``path`` that changes when they are replaced or added to:
    their size and number, and when the file or folder was last changed."""
    fs, hpath = _located(spark, path)
    if not fs.exists(hpath):
        return "none"
    held = fs.getContentSummary(hpath)
    changed = fs.getFileStatus(hpath).getModificationTime()
    return hashlib.sha1(f"{held.getLength()} {held.getFileCount()} {changed}".encode()).hexdigest()[:12]
