"""Single-pass estimates from mergeable sketches. Shuffling sketches instead of rows makes them robust to skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from tallyhouse import catalog
from tallyhouse.catalog import MONEY
from tallyhouse.functions.dates import month_key
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.plans.books import open_tables
from tallyhouse.sources.extracts import Extracts

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 500
EXACT_IN_DOUBLE = 10**12
# This many counters keep the frequency error below 0.03% of the total row count.
FREQUENCY_COUNTERS = 10_000


def active_customers(orders: DataFrame, trailing_days: int = 30) -> DataFrame:
    """Estimate distinct customers for each order date and its trailing window by merging daily HLL sketches."""
    daily_sketches = orders.groupBy("order_date").agg(
        count("*").alias("order_rows"),
        hll_sketch_agg(xxhash64("customer_id"), HLL_REGISTER_BITS).alias("sketch"),
    )
    exploded = daily_sketches.withColumn(
        "age", explode(sequence(lit(0), lit(trailing_days - 1)))
    )
    is_same_day = col("age") == 0
    windows = exploded.groupBy(date_add("order_date", "age").alias("order_date")).agg(
        F.max(when(is_same_day, col("order_rows"))).alias("order_rows"),
        F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias("day_customers"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias(
            f"customers_{trailing_days}d"
        ),
    )
    return windows.filter("order_rows IS NOT NULL")


def approx_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the number of distinct customers with orders on each day and over the trailing 30 days."""
    return active_customers(open_tables(spark, source_dir).usable_orders)


def estimate_amount_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile order amounts per currency and month."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    group_keys = ["currency", "order_month"]
    amounts = orders.filter("amount IS NOT NULL").withColumns(
        {"order_month": month_key("order_date"), "found": col("amount").cast("double")}
    )
    aggregated = amounts.groupBy(*group_keys).agg(
        count("*").alias("row_count"),
        percentile_approx("found", list(quantiles.values()), QUANTILE_ACCURACY).alias(
            "estimates"
        ),
    )
    estimates = aggregated.select(
        *group_keys, "row_count", posexplode("estimates").alias("index", "found")
    )
    # The sketch uses doubles, which lose cent precision on large amounts, so look up the original decimals.
    large_amounts = amounts.filter(
        ~col("amount").between(-EXACT_IN_DOUBLE, EXACT_IN_DOUBLE)
    )
    originals = large_amounts.groupBy(*group_keys, "found").agg(
        F.min("amount").alias("original")
    )
    decimal_amount = coalesce("original", col("found").try_cast(MONEY))
    aggregates = (
        F.max(when(col("index") == index, decimal_amount)).alias(name)
        for index, name in enumerate(quantiles)
    )
    return (
        null_safe_join(estimates, originals, [*group_keys, "found"], "left")
        .groupBy(*group_keys, "row_count")
        .agg(*aggregates)
    )


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of the cleaned order amounts per currency and month."""
    return estimate_amount_quantiles(open_tables(spark, source_dir).usable_orders)


def find_heavy_hitters(
    df: DataFrame, column: str, min_share: float = 0.005
) -> DataFrame:
    """Return every value found in at least `min_share` of a column's non-null rows, and none below half that share."""
    threshold = 0.75 * min_share
    top_k = df.filter(isnotnull(column)).agg(
        expr(
            f"approx_top_k(`{column}`, {int(1 / threshold) + 1}, {FREQUENCY_COUNTERS})"
        ).alias("top"),
        count("*").alias("total_rows"),
    )
    candidates = top_k.select(
        inline("top").alias("key_value", "estimated_rows"), "total_rows"
    )
    return candidates.filter(col("estimated_rows") >= threshold * col("total_rows"))


def approx_heavy_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report customer and order ids that account for roughly 0.5% of rows or more and would skew a join."""
    extracts = Extracts(spark, source_dir)
    hot_customer_keys, hot_order_keys = (
        find_heavy_hitters(extracts.read(spec), key).select(
            lit(f"{spec.name}.{key}").alias("key_name"), "*"
        )
        for spec, key in (
            (catalog.RAW_ORDERS, "customer_id"),
            (catalog.RAW_PAYMENTS, "order_id"),
        )
    )
    return hot_customer_keys.union(hot_order_keys)
