"""Clean raw FX quotes into one rate per currency and day, and convert amounts to USD.

After deduplication, a currency has at most one row per calendar day. Windows partitioned by
currency are therefore bounded in size, regardless of the number of raw quotes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, isnull, lit, when

from tallyhouse.functions.money import is_finite, to_dollars
from tallyhouse.operators.dedupe import keep_first
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.series import (
    fill_missing_dates,
    forward_backward_fill,
    trailing_values,
    twice_median,
)

BASE_CURRENCY = "USD"
# Number of quotes in the rolling median window, including the current quote.
MEDIAN_WINDOW_SIZE = 7
# A quote is a spike if its relative deviation from the rolling median exceeds this threshold.
SPIKE_DEVIATION = 0.5
# Fallback for orders whose currency has no rate on the order date.
DEFAULT_RATE = 1.0
IMPUTED_SOURCE = "IMPUTED"

DAY_KEY = ("rate_date", "quote_currency")


def _quote_issue() -> Column:
    has_null_key = (
        isnull("rate_date") | isnull("base_currency") | isnull("quote_currency")
    )
    return when(has_null_key, "NULL_KEY").when(
        col("base_currency") != BASE_CURRENCY, "OTHER_BASE"
    )


def unusable_quotes(raw: DataFrame) -> DataFrame:
    """Return quotes with a null key column or a non-USD base currency, tagged with their `issue`."""
    return raw.withColumn("issue", _quote_issue()).filter("issue IS NOT NULL")


def usable_quotes(raw: DataFrame) -> DataFrame:
    """Keep USD-based quotes with a date and a quote currency. NaN and infinite rates become null."""
    quotes = raw.filter(
        f"base_currency = '{BASE_CURRENCY}' AND rate_date IS NOT NULL AND quote_currency IS NOT NULL"
    )
    return quotes.withColumn("fx_rate", when(is_finite("fx_rate"), col("fx_rate")))


def quote_priority_order() -> list[Column]:
    """Return the sort order for a day's quotes: source name (so API_PRIMARY first), then earliest ingestion."""
    return [asc_nulls_last(name) for name in ("source", "ingested_at", "fx_rate")]


def preferred_quotes(quotes: DataFrame) -> DataFrame:
    """Keep the highest-priority quote per day and currency."""
    return keep_first(quotes, DAY_KEY, quote_priority_order())


def flag_spikes(daily_quotes: DataFrame) -> DataFrame:
    """Add `rolling_median` and `is_spike` to each quote. The window is measured in rows, not days."""
    window = Window.partitionBy("quote_currency").orderBy("rate_date")
    rate = col("fx_rate")
    median = col("rolling_median")
    is_spike = when(median == 0, rate != 0).otherwise(
        F.abs(rate - median) / median > SPIKE_DEVIATION
    )
    return (
        daily_quotes.withColumn(
            "_recent", trailing_values("fx_rate", window, MEDIAN_WINDOW_SIZE)
        )
        .withColumn("rolling_median", twice_median("_recent") / 2)
        .withColumn("is_spike", coalesce(is_spike, lit(False)))
        .drop("_recent")
    )


def detect_spikes(daily_quotes: DataFrame) -> DataFrame:
    """Return the spikes in a `preferred_quotes` result, with their `rolling_median` and `issue`."""
    return (
        flag_spikes(daily_quotes)
        .filter("is_spike")
        .drop("is_spike")
        .withColumn("issue", lit("FX_SPIKE"))
    )


def build_daily_rates(raw: DataFrame) -> DataFrame:
    """Build a rate for every currency and day in the quoted date range, imputing gaps and spikes.

    `rate_kind` records the origin of each rate: QUOTED, SPIKE_REPLACED or GAP_FILLED. Rates stay
    null for a currency with no valid quotes.
    """
    quotes = usable_quotes(raw)
    daily_series = fill_missing_dates(
        flag_spikes(preferred_quotes(quotes)),
        ["quote_currency"],
        "rate_date",
        calendar=quotes,
    )
    valid_rate = when(~col("is_spike"), col("fx_rate"))
    rate_kind = (
        when(col("is_spike"), "SPIKE_REPLACED")
        .when(isnull("fx_rate"), "GAP_FILLED")
        .otherwise("QUOTED")
    )
    return daily_series.select(
        "rate_date",
        lit(BASE_CURRENCY).alias("base_currency"),
        "quote_currency",
        forward_backward_fill(valid_rate, ["quote_currency"], "rate_date").alias(
            "fx_rate"
        ),
        coalesce("source", lit(IMPUTED_SOURCE)).alias("source"),
        "ingested_at",
        rate_kind.alias("rate_kind"),
    )


def with_rate(
    df: DataFrame,
    rates: DataFrame,
    date_column: str,
    rate_column: str,
    row_id: Sequence[str],
) -> DataFrame:
    """Add `rate_column`, the rate for the row's `currency` and `date_column`, or null if there is none."""
    lookup = rates.selectExpr(
        f"rate_date AS {date_column}",
        "quote_currency AS currency",
        f"fx_rate AS {rate_column}",
    )
    return lookup_join(df, lookup, [date_column, "currency"], "left", row_id)


def with_rate_kind(order_days: DataFrame, rates: DataFrame) -> DataFrame:
    """Look up `rate_kind` by order date and currency, using BASE for USD and DEFAULTED if there is no rate."""
    lookup = rates.filter("fx_rate IS NOT NULL").selectExpr(
        "rate_date AS order_date", "quote_currency AS currency", "rate_kind"
    )
    rate_kind = coalesce(
        when(col("currency") == BASE_CURRENCY, "BASE"), "rate_kind", lit("DEFAULTED")
    )
    return order_days.join(lookup, ["order_date", "currency"], "left").withColumn(
        "rate_kind", rate_kind
    )


def convert_to_usd(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Add `fx_rate` and `amount_usd` to each order, falling back to `DEFAULT_RATE` if there is no rate."""
    joined = with_rate(orders, rates, "order_date", "fx_rate", row_id=["order_id"])
    with_defaults = joined.withColumn("fx_rate", coalesce("fx_rate", lit(DEFAULT_RATE)))
    return with_defaults.withColumn("amount_usd", to_dollars("amount", "fx_rate"))
