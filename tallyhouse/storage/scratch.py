"""Scratch storage in the cluster's shared directory, for intermediate results that are read more than once.

A result materialized here survives executor loss, gives Spark accurate size statistics for join
planning, and supports column pruning.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.sizing import has_only_small_inputs
from tallyhouse.storage import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Parquet options for full tables. Writer version 2 uses delta encoding for IDs and numbers.
COMPACT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "v2",
}

_written_in_scope: ContextVar[list[str] | None] = ContextVar(
    "written_in_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/tallyhouse/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str, compact: bool = False) -> DataFrame:
    """Write `df` to the shared directory and read it back, truncating its lineage.

    Use `compact` only for copies of full tables. It would make a large key set look small enough to broadcast.
    """
    spark = df.sparkSession
    scratch_dir = new_folder(spark, label)
    if (scratch_dirs := _written_in_scope.get()) is not None:
        scratch_dirs.append(scratch_dir)
    df.write.options(**(COMPACT_WRITE_OPTIONS if compact else {})).parquet(scratch_dir)
    return spark.read.schema(df.schema).parquet(scratch_dir)


def materialize_if_needed(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` for reuse, unless its inputs are small enough that recomputing it is cheaper."""
    return df if has_only_small_inputs(df) else materialize(df, label)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories that `materialize` created inside the block.

    Intended for work that ends by writing a table, such as a stage or a micro-batch. DataFrames
    materialized inside the block must not be used after it exits.
    """
    scratch_dirs: list[str] = []
    token = _written_in_scope.set(scratch_dirs)
    try:
        yield
    finally:
        _written_in_scope.reset(token)
        for scratch_dir in scratch_dirs:
            fs, path = filesystem.resolve_path(spark, scratch_dir)
            fs.delete(path, True)
