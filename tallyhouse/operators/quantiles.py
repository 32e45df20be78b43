"""Exact quantiles of large groups, computed from a histogram instead of a sorted copy of each group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, when

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import GroupOrder
from tallyhouse.storage.scratch import materialize_if_needed


def cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and distinct non-null value, excluding groups with null keys.

    `frequency` is the number of rows with the value, `at_most` is the cumulative count up to and
    including it, and `group_size` is the total count for the group.
    """
    counts = (
        df.filter(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(count("*").alias("frequency"))
    )
    counts = materialize_if_needed(counts, "histogram")
    group_sizes = counts.groupBy(*keys).agg(F.sum("frequency").alias("group_size"))
    cumulative = GroupOrder.of(counts, keys, [value_col]).running_sum(
        counts, at_most="frequency"
    )
    return lookup_join(cumulative, group_sizes, keys, "inner", row_id=[value_col])


def histogram_percentile(value_col: str, percent: int) -> Column:
    """Aggregate a cumulative histogram to the smallest value with at least `percent` % of rows at or below it."""
    return F.min(when(expr(f"at_most * 100 >= group_size * {percent}"), col(value_col)))


def histogram_median(value_col: str) -> Column:
    """Aggregate a cumulative histogram to its median, averaging the two middle values for an even count."""
    upper_middle = F.min(when(expr("at_most * 2 > group_size"), col(value_col)))
    return (histogram_percentile(value_col, 50) + upper_middle).cast("double") / 2
