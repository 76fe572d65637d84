"""Folders on whatever file system the session uses."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def delete_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created (staging output)."""
    fs, p = _path(spark, path)
    fs.delete(p, True)


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Full names of the folders directly in ``path``; none if it does not exist."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(status.getPath()) for status in fs.listStatus(p) if status.isDirectory())
