"""Listing files on whatever file system a path is on (local, HDFS, object store)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob pattern on the pattern's file system."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    statuses = fs.globStatus(path)
    return [] if statuses is None else [s.getPath().toString() for s in statuses]
