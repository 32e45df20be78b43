"""Operational reports on the daily job, built from its audit log.

Manual runs are excluded because they share one run id and cannot be distinguished.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    struct,
    when,
)

from tallyhouse import catalog
from tallyhouse.functions.dates import month_key, seconds_between
from tallyhouse.operators.ordered import GroupOrder
from tallyhouse.operators.quantiles import cumulative_histogram, histogram_median
from tallyhouse.sources.extracts import Extracts
from tallyhouse.storage.audit import FAILED, MANUAL_RUN, SUCCESS, TASKS
from tallyhouse.storage.scratch import materialize_if_needed


def find_restart_points(job_logs: DataFrame) -> DataFrame:
    """For each unfinished run, return the first task whose latest log entry is missing or unsuccessful."""
    entries = job_logs.filter(
        (col("run_id") != MANUAL_RUN) & col("task_name").isin(*TASKS)
    )
    entry = struct("log_time", "log_id", "status")
    runs = entries.groupBy("run_id").agg(
        *(
            F.max(when(col("task_name") == task, entry))["status"].alias(task)
            for task in TASKS
        ),
        count_if(col("status") == FAILED).alias("failed_entries"),
        F.max("log_time").alias("last_log_time"),
    )

    def build_restart_point(task: str) -> Column:
        reason = when(isnull(task), "NOT_LOGGED").otherwise(FAILED).alias("reason")
        return when(
            ~col(task).eqNullSafe(SUCCESS),
            struct(lit(task).alias("resume_task"), reason),
        )

    unfinished_runs = runs.withColumn(
        "stop", coalesce(*map(build_restart_point, TASKS))
    ).filter("stop IS NOT NULL")
    return unfinished_runs.select("run_id", "stop.*", "failed_entries", "last_log_time")


def run_restart_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the task each unfinished run must resume from, and the reason."""
    return find_restart_points(Extracts(spark, source_dir).read(catalog.JOB_LOGS))


def compute_task_reliability(job_logs: DataFrame) -> DataFrame:
    """Compute entry counts, failure counts and the exact median duration of successes, per month and task.

    Log entries are deduplicated first. Duration is the time since the previous entry in the same run.
    """
    dedupe_keys = ["run_id", "task_name", "status", "execution_date", "log_time"]
    entries = (
        job_logs.filter(col("run_id") != MANUAL_RUN)
        .groupBy(*dedupe_keys)
        .agg(F.min("log_id").alias("log_id"))
    )
    entries = materialize_if_needed(
        entries.withColumn("run_month", month_key("execution_date")), "entries"
    )
    group_keys = ["run_month", "task_name"]

    has_failed = col("status") == FAILED
    counts = entries.groupBy(*group_keys).agg(
        count("*").alias("entry_count"),
        count_if(has_failed).alias("failed_count"),
        count_distinct(when(has_failed, col("run_id"))).alias("runs_with_failure"),
    )
    with_start_time = GroupOrder.of(
        entries, ["run_id"], ["log_time", "log_id"]
    ).with_previous(entries, started="log_time")
    successes = with_start_time.filter(col("status") == SUCCESS).withColumn(
        "seconds", seconds_between("started", "log_time")
    )
    duration_histogram = cumulative_histogram(successes, group_keys, "seconds")
    medians = duration_histogram.groupBy(*group_keys).agg(
        histogram_median("seconds").alias("median_seconds")
    )
    return counts.join(medians, group_keys, "left")


def task_reliability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report monthly failure counts and the median duration of successes for each task of the daily job."""
    return compute_task_reliability(Extracts(spark, source_dir).read(catalog.JOB_LOGS))
