"""Which files and folders exist, on any file system that Spark can reach."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def is_folder(spark: SparkSession, path: str) -> bool:
    found, files = _path(spark, path)
    return files.exists(found) and files.getFileStatus(found).isDirectory()


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match a pattern with ``*``, in order; none if its folder is missing."""
    found, files = _path(spark, pattern)
    return sorted(status.getPath().toString() for status in files.globStatus(found) or [])
