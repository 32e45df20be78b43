"""Deduplication and top-N selection per key, based on an explicit sort order rather than file position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key, with a 1-based row number in `rank_col`.

    Spark also applies a filter on `row_number` before the shuffle (a partial
    WindowGroupLimit, for limits up to 1,000). Each input partition therefore shuffles at most
    `limit` rows per key, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the entire first row in sort order. Null keys are treated as equal."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their `row_count`. Keys containing a null are excluded."""
    counts = (
        df.dropna(subset=list(keys)).groupBy(*keys).agg(count("*").alias("row_count"))
    )
    return counts.filter("row_count > 1")
