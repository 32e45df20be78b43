"""Thresholds that determine when a key or group is too large for one task.

Size estimates come from Spark's query plan statistics, so they never trigger a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Session config key: groups with fewer rows than this are never worth splitting.
MIN_SPLIT_ROWS_SETTING = "spark.tallyhouse.minSplitRows"
DEFAULT_MIN_SPLIT_ROWS = 10_000


def min_split_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_SPLIT_ROWS_SETTING, str(DEFAULT_MIN_SPLIT_ROWS)))


def get_max_splits(spark: SparkSession) -> int:
    """Return the maximum number of splits per table, which bounds the number of hot keys and split points."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_split_threshold(spark: SparkSession, total_rows: int) -> int:
    """Return the row count above which a key is split: a quarter of an average shuffle partition, at least `min_split_rows`."""
    return max(min_split_rows(spark), total_rows // get_max_splits(spark))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the estimated size of `df` in bytes, as shown by `explain("cost")`."""
    return _plan_bytes(df._jdf.queryExecution().optimizedPlan())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the session's broadcast threshold."""
    return estimate_size_bytes(df) <= _broadcast_threshold(df)


def has_only_small_inputs(df: DataFrame) -> bool:
    """Return whether every table that `df` reads is within the broadcast threshold.

    If so, any group fits in one task, and detecting hot keys would cost more than the skew itself.
    """
    threshold = _broadcast_threshold(df)
    tables = df._jdf.queryExecution().analyzed().collectLeaves()
    return all(
        _plan_bytes(tables.apply(index)) <= threshold for index in range(tables.size())
    )


def _plan_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
