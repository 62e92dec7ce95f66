"""Listing folders through Hadoop's FileSystem, so any cluster file system works."""

from __future__ import annotations

from pyspark.sql import SparkSession


def list_dirs(spark: SparkSession, root: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    return [s.getPath().toString() for s in fs.listStatus(path) if s.isDirectory()]


def list_files(spark: SparkSession, root: str, suffix: str = "") -> list[str]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    return [s.getPath().toString() for s in fs.listStatus(path) if s.isFile() and s.getPath().getName().endswith(suffix)]
