"""Customer account ledgers: orders and payments per customer and currency, in date order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from tallyhouse.catalog import MONEY, MONEY_TOTAL
from tallyhouse.operators.ordered import GroupOrder
from tallyhouse.plans.books import open_tables
from tallyhouse.rules import payments
from tallyhouse.storage.scratch import materialize_if_needed

ACCOUNT_KEY = ("customer_id", "currency")
# Within a day, orders precede payments because ORDER sorts before PAYMENT.
ENTRY_SORT_COLUMNS = ("entry_date", "entry_type", "arrival_no")


def entries(orders: DataFrame, typed_payments: DataFrame) -> DataFrame:
    """Build ledger entries from the orders and payments that have a date and an amount.

    Payment amounts are negated. Both sides are materialized if needed, so the result is cheap to reuse.
    """
    orders = materialize_if_needed(
        orders.select("arrival_no", "order_id", *ACCOUNT_KEY, "order_date", "amount"),
        "orders",
    )
    debits = orders.filter("amount IS NOT NULL").selectExpr(
        "'ORDER' AS entry_type",
        "arrival_no",
        *ACCOUNT_KEY,
        "order_date AS entry_date",
        "order_id",
        "amount",
    )
    credits = payments.join_orders(
        payments.filter_complete_payments(typed_payments), orders, *ACCOUNT_KEY
    ).selectExpr(
        "'PAYMENT'",
        "arrival_no",
        *ACCOUNT_KEY,
        "payment_date",
        "order_id",
        "-paid_amount",
    )
    return debits.union(materialize_if_needed(credits.toDF(*debits.columns), "credits"))


def with_running_balance(account_entries: DataFrame) -> DataFrame:
    """Add each account's running `balance`."""
    with_balance = GroupOrder.of(
        account_entries, ACCOUNT_KEY, ENTRY_SORT_COLUMNS
    ).running_sum(account_entries, balance="amount")
    return with_balance.withColumn("balance", col("balance").cast(MONEY_TOTAL))


def customer_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's orders and payments per currency, with a running balance."""
    tables = open_tables(spark, source_dir)
    return with_running_balance(entries(tables.orders, tables.payments))


def allocate_payments_fifo(account_entries: DataFrame) -> DataFrame:
    """Allocate payment amounts to orders, settling the oldest debt first (FIFO).

    Separate running totals of an account's debits and credits map each entry to a cumulative amount
    interval. A payment is allocated to the orders whose intervals overlap its own. Every overlap begins
    at the start of an interval, so one sweep-line pass finds them all without joining payments to orders.
    """
    is_debit = col("entry_type") == "ORDER"
    allocatable = account_entries.withColumn(
        "size", when(is_debit, col("amount")).otherwise(-col("amount"))
    )
    allocatable = allocatable.filter("size > 0")
    running_totals = GroupOrder.of(
        allocatable, ACCOUNT_KEY, ENTRY_SORT_COLUMNS
    ).running_sum(
        allocatable,
        debts=when(is_debit, col("size")),
        credits=when(~is_debit, col("size")),
    )
    end = when(is_debit, col("debts")).otherwise(col("credits"))
    interval_ends = running_totals.select(
        *ACCOUNT_KEY, "entry_type", "arrival_no", "order_id", "size", end.alias("end")
    )
    intervals = materialize_if_needed(interval_ends, "stretches").withColumn(
        "start", col("end") - col("size")
    )

    def build_end_marker(condition: Column, id_column: str) -> Column:
        return when(condition, struct("end", id_column))

    latest_intervals = GroupOrder.of(
        intervals, ACCOUNT_KEY, ["start", "entry_type"]
    ).running_max(
        intervals,
        debt=build_end_marker(is_debit, "order_id"),
        credit=build_end_marker(~is_debit, "arrival_no"),
    )
    return latest_intervals.filter(
        "debt.end > start AND credit.end > start"
    ).selectExpr(
        "credit.arrival_no AS payment_arrival_no",
        "debt.order_id",
        *ACCOUNT_KEY,
        f"CAST(least(debt.end, credit.end) - start AS {MONEY}) AS allocated",
    )


def allocate_payments_oldest_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply each customer's payments to their oldest open orders, regardless of the order referenced."""
    tables = open_tables(spark, source_dir)
    return allocate_payments_fifo(entries(tables.orders, tables.payments))
