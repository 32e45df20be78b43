"""Accounts receivable reports, per order and over time. Amounts are exact and in the order's currency."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, expr, lit, when

from tallyhouse.catalog import MONEY_TOTAL
from tallyhouse.functions.money import sum_money
from tallyhouse.operators.joins import HotKeys
from tallyhouse.operators.series import fill_missing_dates
from tallyhouse.plans.books import open_tables
from tallyhouse.rules import payments, profiles, star
from tallyhouse.storage.scratch import materialize, materialize_if_needed

# Maps each aging report column to its SQL predicate on the order's age in days.
AGING_BUCKETS = {
    "days_0_30": "age <= 30",
    "days_31_60": "age BETWEEN 31 AND 60",
    "days_61_90": "age BETWEEN 61 AND 90",
    "days_over_90": "age > 90",
}


def compute_order_exposure(
    orders: DataFrame,
    payment_totals: DataFrame,
    versions: DataFrame,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Compute paid, unpaid and high-risk unpaid amounts per order, using the highest risk score as of its date."""
    header_columns = ["order_id", "customer_id", "currency", "amount"]
    with_payments = star.with_payment_totals(
        orders.select(*header_columns, "order_date"), payment_totals
    )
    scored = profiles.with_highest_risk(with_payments, versions, hot)
    return star.with_high_risk_unpaid(
        scored.select(*header_columns, "paid_amount", "unpaid_amount", "risk_score")
    )


def order_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the paid, unpaid and high-risk unpaid amounts for every loaded order."""
    tables = open_tables(spark, source_dir)
    return compute_order_exposure(
        tables.orders, tables.payment_totals, tables.raw_versions, tables.hot_customers
    )


def compute_receivables_aging(
    orders: DataFrame, parsed_payments: DataFrame, as_of_date: date
) -> DataFrame:
    """Sum the open balances at `as_of_date` into aging buckets, per customer and currency.

    Undated payments are ignored, and an overpayment on one order does not offset another.
    """
    payment_totals = payments.aggregate_by_order(
        payments.filter_complete_payments(parsed_payments).filter(
            col("payment_date") <= lit(as_of_date)
        )
    )
    open_orders = star.with_payment_totals(
        orders.filter(col("order_date") <= lit(as_of_date)), payment_totals
    ).filter("unpaid_amount > 0")
    with_age = open_orders.withColumn("age", datediff(lit(as_of_date), "order_date"))
    return with_age.groupBy("customer_id", "currency").agg(
        count("*").alias("open_orders"),
        *(
            sum_money(when(expr(predicate), col("unpaid_amount"))).alias(bucket)
            for bucket, predicate in AGING_BUCKETS.items()
        ),
        sum_money("unpaid_amount").alias("total_open"),
    )


def receivables_aging(
    spark: SparkSession, source_dir: str, as_of_date: date = date(2025, 12, 31)
) -> DataFrame:
    """Report each customer's open balances at `as_of_date`, in 30-day aging buckets."""
    tables = open_tables(spark, source_dir)
    return compute_receivables_aging(tables.orders, tables.payments, as_of_date)


def compute_daily_receivables(
    orders: DataFrame, parsed_payments: DataFrame
) -> DataFrame:
    """Compute billed, received and outstanding amounts per currency and day, including days with no activity."""
    billable = orders.filter("currency IS NOT NULL AND amount IS NOT NULL")
    billable = materialize_if_needed(
        billable.select("order_id", "currency", "order_date", "amount"), "orders"
    )
    received = payments.join_orders(
        payments.filter_complete_payments(parsed_payments), billable, "currency"
    )
    movements = billable.selectExpr(
        "currency", "order_date AS report_date", "amount AS billed"
    ).unionByName(
        received.selectExpr(
            "currency", "payment_date AS report_date", "paid_amount AS received"
        ),
        allowMissingColumns=True,
    )
    daily_totals = movements.groupBy("currency", "report_date").agg(
        F.sum("billed").alias("billed"), F.sum("received").alias("received")
    )
    gap_filled = fill_missing_dates(
        materialize(daily_totals, "movements"), ["currency"], "report_date"
    )
    gap_filled = gap_filled.withColumns(
        {
            name: coalesce(name, lit(0)).cast(MONEY_TOTAL)
            for name in ("billed", "received")
        }
    )
    outstanding = _running_total(
        col("billed") - col("received"), "currency", "report_date"
    )
    return gap_filled.withColumn("outstanding", outstanding.cast(MONEY_TOTAL))


def daily_open_receivables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report billed and received amounts and the outstanding balance per currency and calendar day."""
    tables = open_tables(spark, source_dir)
    return compute_daily_receivables(tables.orders, tables.payments)


def find_settlement_dates(orders: DataFrame, parsed_payments: DataFrame) -> DataFrame:
    """For each order with a positive amount, find the first date its end-of-day cumulative payments covered it.

    A later refund does not undo a settlement.
    """
    complete_payments = payments.filter_complete_payments(parsed_payments)
    daily_totals = complete_payments.groupBy("order_id", "payment_date").agg(
        F.sum("paid_amount").alias("paid")
    )
    cumulative = daily_totals.withColumn(
        "paid_so_far", _running_total(col("paid"), "order_id", "payment_date")
    )
    joined = (
        orders.filter("amount > 0")
        .select("order_id", "order_date", "amount")
        .join(cumulative, "order_id", "left")
    )
    settlement_dates = joined.groupBy("order_id", "order_date").agg(
        F.min("payment_date").alias("first_payment_date"),
        F.min(when(expr("paid_so_far >= amount"), col("payment_date"))).alias(
            "settled_date"
        ),
    )
    return settlement_dates.withColumn(
        "days_to_settle", datediff("settled_date", "order_date")
    )


def days_to_settle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the date each loaded order was first paid in full and the number of days it took."""
    tables = open_tables(spark, source_dir)
    return find_settlement_dates(tables.orders, tables.payments)


def _running_total(value: Column, partition_key: str, date_column: str) -> Column:
    """Return the cumulative sum per key. Expects one row per key and day, which bounds the window partition size."""
    return F.sum(value).over(
        Window.partitionBy(partition_key)
        .orderBy(date_column)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
