"""Repairs and point-in-time lookups for the SCD Type 2 customer history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, least, lit, when

from tallyhouse.operators.intervals import SpanLookup, to_day_spans
from tallyhouse.operators.joins import HotKeys, lookup_join
from tallyhouse.operators.ordered import GroupOrder

# Scores strictly above this threshold are high risk.
HIGH_RISK_SCORE = 80

# Sort each customer's versions by `effective_from`, nulls last.
VERSION_ORDER = ("effective_from IS NULL", "effective_from", "profile_id")


def version_order(versions: DataFrame) -> GroupOrder:
    return GroupOrder.of(versions, ["customer_id"], VERSION_ORDER)


def with_next_start(versions: DataFrame) -> DataFrame:
    """Add `next_effective_from`, the start of the customer's next version."""
    return version_order(versions).with_next(
        versions, next_effective_from="effective_from"
    )


def join_customer_country(versions: DataFrame, customers: DataFrame) -> DataFrame:
    """Add `customer_country`, the raw country from the customer record, or null if there is none."""
    countries = customers.selectExpr("customer_id", "country AS customer_country")
    return lookup_join(
        versions, countries, ["customer_id"], "left", row_id=["profile_id"]
    )


def find_country_mismatches(versions: DataFrame) -> DataFrame:
    """Return the uncorrected versions whose country does not exactly match a non-null `customer_country`."""
    mismatches = versions.filter(
        "customer_country IS NOT NULL AND country_iso2 IS DISTINCT FROM customer_country"
    )
    return mismatches.withColumn("issue", lit("INCONSISTENT_COUNTRY"))


def reconcile_country(versions: DataFrame) -> DataFrame:
    """Overwrite `country_iso2` with the customer record's country where available."""
    return versions.withColumn(
        "country_iso2", coalesce("customer_country", "country_iso2")
    )


def _overlaps_next() -> Column:
    return col("effective_to") > col("next_effective_from")


def find_overlaps(versions: DataFrame) -> DataFrame:
    """Return the versions that end after `next_effective_from`, with their original `effective_to`."""
    return versions.filter(_overlaps_next()).withColumn(
        "issue", lit("OVERLAPPING_SCD2")
    )


def truncate_overlaps(versions: DataFrame) -> DataFrame:
    """Truncate overlapping versions at the next version's start. Open-ended versions stay open."""
    effective_to = when(_overlaps_next(), col("next_effective_from")).otherwise(
        col("effective_to")
    )
    return versions.withColumn("effective_to", effective_to)


def close_at_next_start(versions: DataFrame) -> DataFrame:
    """Close overlapping and open-ended versions at the next version's start.

    Only versions that have a start and remain open-ended are marked as current.
    """
    effective_to = least("effective_to", "next_effective_from")
    return versions.withColumns(
        {
            "effective_to": effective_to,
            "is_current": isnotnull("effective_from") & effective_to.isNull(),
        }
    )


def build_version_lookup(
    versions: DataFrame, *columns: str, uncut: DataFrame | None = None
) -> SpanLookup:
    """Build a point-in-time lookup of `columns` from the versions in effect at 00:00 on a given day.

    If `versions` is not materialized, pass its untruncated source as `uncut` to avoid running the
    truncation just to count rows.
    """
    outline = (
        None if uncut is None else uncut.withColumn("is_open", isnull("effective_to"))
    )
    return _build_span_lookup(
        versions.select("customer_id", "effective_from", "effective_to", *columns),
        outline,
    )


def with_highest_risk(
    orders: DataFrame, versions: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Add the highest `risk_score` in effect on the order date, or null if none. Returns one row per order."""
    lookup = _build_span_lookup(
        _build_risk_timeline(versions),
        outline=versions.withColumn("is_open", lit(False)),
    )
    return lookup.join(orders, "order_date", "left", row_id=["order_id"], hot=hot)


def _build_span_lookup(intervals: DataFrame, outline: DataFrame | None) -> SpanLookup:
    return SpanLookup(
        to_day_spans(intervals, "effective_from", "effective_to"),
        "customer_id",
        outline,
    )


def _build_risk_timeline(versions: DataFrame) -> DataFrame:
    """Build non-overlapping intervals of the highest score in effect, so each order matches at most one.

    After overlaps are truncated, only open-ended versions extend past the next start. Each version's
    score is therefore compared with the running maximum over open-ended versions, and that maximum
    alone fills any gap before the next version.
    """
    dated_versions = versions.filter("effective_from IS NOT NULL")
    ordering = version_order(dated_versions)
    with_running_max = ordering.running_max(
        ordering.with_next(dated_versions, next_start="effective_from"),
        open_score=when(isnull("effective_to"), col("risk_score")),
    )
    active_interval = "effective_from, least(effective_to, next_start), greatest(risk_score, open_score)"
    gap_interval = "nvl2(effective_to, greatest(effective_from, effective_to), NULL), next_start, open_score"
    stack_expr = f"stack(2, {active_interval}, {gap_interval}) AS (effective_from, effective_to, risk_score)"
    return with_running_max.selectExpr("customer_id", stack_expr).filter(
        "risk_score IS NOT NULL"
    )


def is_high_risk() -> Column:
    return col("risk_score") > HIGH_RISK_SCORE
