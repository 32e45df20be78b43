"""Forecast daily USD revenue from its weekly seasonality and recent level.

All estimates use medians, because outliers such as mistyped amounts and sale days dwarf a typical day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    expr,
    greatest,
    isnotnull,
    lit,
    median,
    try_divide,
    when,
)

from tallyhouse.functions.money import sum_dollars, to_dollars
from tallyhouse.plans.books import open_tables
from tallyhouse.rules import rates
from tallyhouse.storage.scratch import materialize

# Lookback windows, in weeks, for the seasonality, the level and the same-weekday median.
RHYTHM_WEEKS = 52
LEVEL_WEEKS = 4
SAME_WEEKDAY_WEEKS = 8


def daily_revenue(orders: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """Sum USD revenue by order date, excluding foreign-currency orders that have no exchange rate."""
    orders_with_rates = rates.with_rate(
        orders, daily_rates, "order_date", "fx_rate", row_id=["order_id"]
    )
    convertible = orders_with_rates.filter(
        isnotnull("fx_rate") | (col("currency") == rates.BASE_CURRENCY)
    )
    by_date = convertible.fillna(rates.DEFAULT_RATE, ["fx_rate"]).groupBy(
        col("order_date").alias("report_date")
    )
    return by_date.agg(sum_dollars(to_dollars("amount", "fx_rate")).alias("actual_usd"))


def forecast(revenue: DataFrame, first_day: date, horizon_days: int) -> DataFrame:
    """Return actual and forecast revenue for `horizon_days` days from `first_day`, fitting on earlier data only.

    The forecast averages two estimates. The first scales the recent level by the weekday's seasonal
    index and responds quickly to trends. The second is the recent median for that weekday.
    """
    calendar = revenue.sparkSession.range(
        -7 * RHYTHM_WEEKS, horizon_days, numPartitions=1
    ).select(
        date_add(lit(first_day), col("id").cast("int")).alias("report_date"),
        expr("floor(id / 7) AS week"),
        expr("pmod(id, 7) AS weekday"),
    )
    series = materialize(
        calendar.join(revenue, "report_date", "left").fillna(0, ["actual_usd"]),
        "series",
    )

    seasonal_ratio = try_divide(
        "actual_usd", avg("actual_usd").over(Window.partitionBy("week"))
    )
    history = series.filter("week < 0").withColumn("share", seasonal_ratio)
    weekday_stats = history.groupBy("weekday").agg(
        median("share").alias("usual_share"),
        median(when(col("week") >= -SAME_WEEKDAY_WEEKS, col("actual_usd"))).alias(
            "recent"
        ),
    )
    recent_days = series.filter(col("week").between(-LEVEL_WEEKS, -1)).join(
        weekday_stats, "weekday"
    )
    level = recent_days.agg(median(try_divide("actual_usd", "usual_share"))).scalar()
    blended_forecast = (
        coalesce(level * col("usual_share"), "recent") + col("recent")
    ) / 2
    horizon_df = series.filter("week >= 0").join(weekday_stats, "weekday")
    forecast_usd = F.round(greatest(blended_forecast, lit(0.0)), 2).alias(
        "forecast_usd"
    )
    return horizon_df.select("report_date", "actual_usd", forecast_usd)


def forecast_daily_revenue(
    spark: SparkSession,
    source_dir: str,
    first_day: date = date(2025, 12, 4),
    days: int = 28,
) -> DataFrame:
    """Forecast daily USD revenue (four weeks by default) from its history and return it alongside the actuals."""
    tables = open_tables(spark, source_dir)
    return forecast(daily_revenue(tables.orders, tables.rates), first_day, days)
