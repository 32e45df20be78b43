"""Anomaly detection for well-formed but suspicious rows, and order sampling for manual audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, datediff, least, lit, xxhash64

from tallyhouse.functions.dates import month_key
from tallyhouse.operators.dedupe import top_per_key
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.ordered import GroupOrder
from tallyhouse.operators.series import trailing_values, twice_median
from tallyhouse.plans.books import open_tables
from tallyhouse.rules import payments
from tallyhouse.storage.scratch import materialize_if_needed


def detect_amount_spikes(
    orders: DataFrame, factor: int = 10, window_size: int = 7
) -> DataFrame:
    """Return the orders above `factor` times the rolling median amount for their customer and currency."""
    columns = ["order_id", "customer_id", "currency", "order_date", "amount"]
    positive_orders = materialize_if_needed(
        orders.filter("amount > 0").select(*columns, "arrival_no"), "orders"
    )
    ordering = GroupOrder.of(
        positive_orders, ["customer_id", "currency"], ["order_date", "arrival_no"]
    )
    with_recent_amounts = ordering.look_back(
        positive_orders,
        window_size - 1,
        lambda window: {"recent": trailing_values("amount", window, window_size)},
    )
    spikes = with_recent_amounts.filter(
        col("amount") * 2 > twice_median("recent") * factor
    )
    return spikes.select(
        *columns, (twice_median("recent").cast("double") / 2).alias("rolling_median")
    )


def order_amount_spikes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report loaded orders over ten times their customer's rolling median as likely data entry errors."""
    return detect_amount_spikes(open_tables(spark, source_dir).orders)


def find_duplicate_payments(
    typed_payments: DataFrame, within_days: int = 3
) -> DataFrame:
    """Return payments made at most `within_days` days after one with the same order, method and amount."""
    match_keys = ["order_id", "payment_method", "paid_amount"]
    df = materialize_if_needed(
        payments.filter_complete_payments(typed_payments).select(
            *match_keys, "payment_date", "arrival_no"
        ),
        "payments",
    )
    paired = GroupOrder.of(
        df, match_keys, ["payment_date", "arrival_no"]
    ).with_previous(df, previous_arrival_no="arrival_no", previous_date="payment_date")
    days_apart = datediff("payment_date", "previous_date")
    return paired.filter(days_apart <= within_days).select(
        "arrival_no",
        "order_id",
        "payment_date",
        "paid_amount",
        "previous_arrival_no",
        days_apart.alias("days_apart"),
    )


def duplicate_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report likely duplicate payments, including those that reference unknown orders."""
    return find_duplicate_payments(
        payments.drop_null_order_ids(open_tables(spark, source_dir).payment_sheet)
    )


def stratified_sample(
    orders: DataFrame, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a simple random sample of orders from each month and currency, with sampling weights.

    The orders with the lowest id hashes are selected, so the sample is deterministic for a given
    input and seed, regardless of row order.
    """
    stratum_keys = ["order_month", "currency"]
    population = orders.select(
        "order_id", month_key("order_date").alias("order_month"), "currency", "amount"
    )
    population = materialize_if_needed(population, "orders")
    sample = top_per_key(
        population,
        stratum_keys,
        [xxhash64("order_id", lit(seed)), "order_id"],
        per_stratum,
        "draw",
    )
    stratum_sizes = population.groupBy(*stratum_keys).agg(
        count("*").alias("stratum_size")
    )
    weight = col("stratum_size") / least("stratum_size", lit(per_stratum))
    return null_safe_join(
        sample.drop("draw"), stratum_sizes, stratum_keys, "inner"
    ).withColumn("weight", weight)


def audit_sample_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Draw a reproducible sample of up to 20 loaded orders per month and currency for manual verification."""
    return stratified_sample(open_tables(spark, source_dir).orders)
