"""Customer value (RFM) and signup cohort retention reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, expr, lit

from tallyhouse.functions.dates import month_key, month_number, month_start
from tallyhouse.functions.money import sum_dollars
from tallyhouse.operators.parsing import add_pushdown_barrier
from tallyhouse.plans.books import open_tables
from tallyhouse.rules import customers, star

# Default reference date for computing recency.
AS_OF = date(2026, 1, 1)


def compute_rfm_metrics(
    orders_usd: DataFrame, as_of: date, **extra_aggregates: Column
) -> DataFrame:
    """Compute recency, frequency, revenue and any extra aggregates for each customer with orders."""
    return orders_usd.groupBy("customer_id").agg(
        count("*").alias("order_count"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        datediff(lit(as_of), F.max("order_date")).alias("recency_days"),
        sum_dollars("amount_usd").alias("revenue_usd"),
        *(aggregate.alias(name) for name, aggregate in extra_aggregates.items()),
    )


def summarize_customer_value(
    customer_ids: DataFrame,
    orders_usd: DataFrame,
    payment_totals: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return RFM metrics and the number of orders not paid in full for all customers, even those without orders."""
    orders = star.with_payment_totals(orders_usd, payment_totals)
    summary = compute_rfm_metrics(
        orders, as_of, unpaid_orders=count_if(col("unpaid_amount") > 0)
    )
    return customer_ids.join(summary, "customer_id", "left").fillna(
        0, ["order_count", "revenue_usd", "unpaid_orders"]
    )


def customer_value_summary(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report each customer's recency, frequency, USD revenue and number of unpaid orders."""
    tables = open_tables(spark, source_dir)
    return summarize_customer_value(
        tables.customer_ids, tables.orders_in_dollars, tables.payment_totals, as_of
    )


def compute_cohort_retention(
    customer_records: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute the share of each monthly signup cohort that places an order, by months since signup."""
    cohorts = customers.normalize_customers(customer_records).select(
        "customer_id", month_number("signup_date").alias("cohort")
    )
    cohorts = add_pushdown_barrier(cohorts, "cohort").filter("cohort IS NOT NULL")
    cohort_sizes = cohorts.groupBy("cohort").agg(count("*").alias("cohort_size"))
    # Deduplicate to one row per customer and month so that high-volume customers do not skew the join.
    active_months = orders.select(
        "customer_id", month_number("order_date").alias("month")
    ).distinct()
    active_counts = (
        active_months.join(cohorts, "customer_id")
        .filter("month >= cohort")
        .groupBy("cohort", "month")
        .count()
    )
    return active_counts.join(cohort_sizes, "cohort").select(
        month_key(month_start("cohort")).alias("cohort_month"),
        expr("month - cohort").alias("month_offset"),
        "cohort_size",
        col("count").alias("active_customers"),
        expr("count / cohort_size").alias("retention"),
    )


def signup_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report monthly active customers and retention for each signup cohort."""
    tables = open_tables(spark, source_dir)
    return compute_cohort_retention(tables.customers, tables.orders)
