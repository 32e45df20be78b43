"""Helpers that prevent expensive parsing from being recomputed or running with low parallelism."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode

from tallyhouse.operators.sizing import estimate_size_bytes

# The typical size of a Parquet row group, the smallest unit of a file that can be assigned to a task.
ROW_GROUP_BYTES = 128 * 2**20


def add_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on the given columns without changing the data.

    Spark pushes a filter down by inlining the column's expression, which parses every value again.
    It cannot push a filter through `explode`, so each column is exploded from a single-element array.
    """
    for name in columns:
        df = df.withColumn(name, explode(array(name)))
    return df


def repartition_small_input(df: DataFrame, row_id: str) -> DataFrame:
    """Repartition by `row_id` if the input is too small to give every core a row group."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, row_id)
        if estimate_size_bytes(df) < num_cores * ROW_GROUP_BYTES
        else df
    )
