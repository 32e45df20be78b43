"""Point-in-time customer snapshots and segment migrations from the SCD2 profile history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    desc,
    explode,
    greatest,
    least,
    lit,
    sequence,
)

from tallyhouse import catalog
from tallyhouse.functions.dates import month_key, month_number, month_start
from tallyhouse.operators.dedupe import keep_first
from tallyhouse.operators.intervals import to_day_spans
from tallyhouse.plans.books import open_tables
from tallyhouse.rules import profiles
from tallyhouse.sources.extracts import Extracts


def build_risk_snapshots(
    versions: DataFrame, customer_ids: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count known customers by segment and KYC status as of 00:00 on the first day of each month in a range.

    If several versions are in effect, the one with the latest start is used. Versions that span the
    same snapshots are deduplicated by that rule first, so the number of months bounds the rows per
    customer before they are repartitioned and exploded.
    """

    def first_snapshot_on_or_after(date_column: str) -> Column:
        return month_number(date_sub(date_column, 1)) + 1

    spans = to_day_spans(
        versions.withColumn("started", col("effective_from")),
        "effective_from",
        "effective_to",
    )
    spans = spans.withColumns(
        {
            "first": greatest(
                first_snapshot_on_or_after("first_day"), month_number(lit(first_month))
            ),
            "last": least(
                first_snapshot_on_or_after("end_day") - 1, month_number(lit(last_month))
            ),
        }
    ).filter("first <= last")
    latest_first = [desc("started"), desc("profile_id")]
    deduplicated = keep_first(
        spans, ["customer_id", "first", "last"], latest_first
    ).repartition("customer_id")
    known_customer_spans = deduplicated.join(customer_ids, "customer_id", "left_semi")
    monthly_versions = known_customer_spans.withColumn(
        "month", explode(sequence("first", "last"))
    )
    effective_versions = keep_first(
        monthly_versions, ["customer_id", "month"], latest_first
    )
    return effective_versions.groupBy(
        month_start("month").alias("snapshot_date"), "segment", "kyc_status"
    ).agg(
        count("*").alias("customer_count"),
        count_if(profiles.is_high_risk()).alias("high_risk_count"),
        avg("risk_score").alias("mean_risk_score"),
    )


def month_end_risk_snapshot(
    spark: SparkSession,
    source_dir: str,
    first_month: date = date(2024, 2, 1),
    last_month: date = date(2026, 1, 1),
) -> DataFrame:
    """Count customers by segment, KYC status and risk as of each month boundary."""
    tables = open_tables(spark, source_dir)
    return build_risk_snapshots(
        tables.versions, tables.customer_ids, first_month, last_month
    )


def compute_segment_migrations(raw_versions: DataFrame) -> DataFrame:
    """Count segment transitions per month, with the mean number of days spent in the previous segment."""
    versions = raw_versions.filter("effective_from IS NOT NULL AND segment IS NOT NULL")
    ordering = profiles.version_order(versions)
    segment_starts = ordering.with_previous(versions, from_segment="segment").filter(
        "from_segment IS DISTINCT FROM segment"
    )
    transitions = ordering.with_previous(
        segment_starts, entered_before="effective_from"
    ).filter("from_segment IS NOT NULL")
    days_in_segment = datediff(
        col("effective_from").cast("date"), col("entered_before").cast("date")
    )
    return transitions.groupBy(
        month_key("effective_from").alias("move_month"),
        "from_segment",
        col("segment").alias("to_segment"),
    ).agg(
        count("*").alias("move_count"),
        count_distinct("customer_id").alias("customer_count"),
        avg(days_in_segment).alias("mean_stay_days"),
    )


def segment_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report monthly customer transitions between segments and the days spent in the previous segment."""
    return compute_segment_migrations(
        Extracts(spark, source_dir).read(catalog.RAW_PROFILES)
    )
