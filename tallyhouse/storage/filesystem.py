"""Hadoop FileSystem helpers for operations that Spark's reader and writer do not expose."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = resolve_path(spark, location)
    return fs.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the location as a fully qualified URI, so that equivalent paths compare equal."""
    fs, path = resolve_path(spark, location)
    return fs.makeQualified(path).toString()


def matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under `folder` that match a glob pattern."""
    fs, path = resolve_path(spark, f"{escape_glob(folder)}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(path) or ()]


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that the location is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def size(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of all files under a location."""
    fs, path = resolve_path(spark, location)
    return fs.getContentSummary(path).getLength()


def largest_file_size(spark: SparkSession, folder: str) -> int:
    """Return the size in bytes of the largest file in `folder`, excluding subdirectories."""
    fs, path = resolve_path(spark, folder)
    return max(
        (status.getLen() for status in fs.listStatus(path) if status.isFile()),
        default=0,
    )
