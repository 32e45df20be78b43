"""Warehouse data quality controls: control totals per layer and daily order anomaly counts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from tallyhouse import catalog
from tallyhouse.functions.money import sum_money
from tallyhouse.plans.books import open_tables
from tallyhouse.rules import profiles, rates, star

# Anomaly flags for a loaded order and for the FX rate used to convert it.
ORDER_FLAGS = {
    "no_amount": "amount IS NULL",
    "not_positive": "amount <= 0",
    "overpaid": "amount > 0 AND paid_amount > amount",
    "no_risk_score": "risk_score IS NULL",
}
RATE_FLAGS = {
    "rate_defaulted": "DEFAULTED",
    "rate_gap_filled": "GAP_FILLED",
    "rate_spike_replaced": "SPIKE_REPLACED",
}


def compute_control_totals(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count and total amount per currency, with a pair of columns for each layer."""

    def aggregate_layer(layer: str, df: DataFrame) -> DataFrame:
        per_currency = df.groupBy("currency").agg(
            count("*").alias("rows"), F.sum("amount").alias("amount")
        )
        return per_currency.withColumn("layer", lit(layer))

    aggregates = []
    for layer in layers:
        is_layer = col("layer") == layer
        aggregates.append(
            F.sum(when(is_layer, col("rows")).otherwise(0)).alias(f"{layer}_rows")
        )
        aggregates.append(
            sum_money(when(is_layer, col("amount"))).alias(f"{layer}_amount")
        )
    return (
        reduce(DataFrame.union, (aggregate_layer(*layer) for layer in layers.items()))
        .groupBy("currency")
        .agg(*aggregates)
    )


def reconcile_order_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile order row counts and amounts per currency from the raw extract to the fact table.

    Cleaning and loading only drop rows. The fact only adds rows, when an order matches several profile versions.
    """
    tables = open_tables(spark, source_dir)
    raw_orders = tables.extracts.read(catalog.RAW_ORDERS)
    return compute_control_totals(
        {
            "raw": raw_orders,
            "cleaned": tables.usable_orders,
            "loaded": tables.orders,
            "fact": tables.fact,
        }
    )


def count_anomaly_flags(
    orders_with_payments: DataFrame, versions: DataFrame, daily_rates: DataFrame
) -> DataFrame:
    """Count orders per day, in total and for each anomaly flag. An order can have several flags."""
    per_currency = profiles.with_highest_risk(orders_with_payments, versions).groupBy(
        "order_date", "currency"
    )
    per_currency = per_currency.agg(
        count("*").alias("order_count"),
        *(
            count_if(expr(condition)).alias(flag)
            for flag, condition in ORDER_FLAGS.items()
        ),
    )
    rate_flag_counts = (
        F.sum(when(col("rate_kind") == kind, col("order_count")).otherwise(0)).alias(
            flag
        )
        for flag, kind in RATE_FLAGS.items()
    )
    per_day = rates.with_rate_kind(per_currency, daily_rates).groupBy(
        col("order_date").alias("report_date")
    )
    return per_day.agg(
        *(F.sum(name).alias(name) for name in ("order_count", *ORDER_FLAGS)),
        *rate_flag_counts,
    )


def daily_anomaly_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each day in the mart, count the orders with an amount, payment, risk score or FX rate anomaly."""
    tables = open_tables(spark, source_dir)
    return count_anomaly_flags(
        star.with_payment_totals(tables.orders, tables.payment_totals),
        tables.raw_versions,
        tables.rates,
    )
