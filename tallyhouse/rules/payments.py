"""Payment parsing, matching to orders, and aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when

from tallyhouse.catalog import MONEY_TOTAL
from tallyhouse.functions.dates import PAYMENT_DATE_FORMATS, parse_date
from tallyhouse.functions.money import parse_amount
from tallyhouse.operators.constraints import find_missing_parents
from tallyhouse.operators.dedupe import keep_first
from tallyhouse.operators.joins import lookup_join, anti_join
from tallyhouse.operators.parsing import add_pushdown_barrier
from tallyhouse.operators.sizing import has_only_small_inputs
from tallyhouse.storage.scratch import materialize

# Possible outcomes of matching a payment to an order.
PLACED = "PLACED"
CATCH_ALL = "CATCH_ALL"
UNKNOWN_ORDER = "UNKNOWN_ORDER"
NO_ORDER_ID = "NO_ORDER_ID"
# An order is a catch-all if it was paid several times its amount, in too many payments to be accidental.
CATCH_ALL_TIMES_PAID, CATCH_ALL_PAYMENTS = 3, 10


def payment_date() -> Column:
    """Parse the raw `payment_date` string. Dates with slashes are always day-first."""
    return parse_date("payment_date", PAYMENT_DATE_FORMATS)


def paid_amount() -> Column:
    """Parse the raw `paid_amount` string as a monetary amount."""
    return parse_amount("paid_amount")


def drop_null_order_ids(raw: DataFrame) -> DataFrame:
    """Keep rows with an `order_id`, known or not. The payment sheet has no primary key, so duplicates are retained."""
    return raw.filter("order_id IS NOT NULL")


def deduplicate_payments(payments: DataFrame) -> DataFrame:
    """Keep the first row per `payment_id` by arrival order. Rows with a null id are never treated as duplicates."""
    keyed = payments.withColumn("_own", when(isnull("payment_id"), col("arrival_no")))
    return keep_first(keyed, ["payment_id", "_own"], ["arrival_no"]).drop("_own")


def parse_payments(payments: DataFrame) -> DataFrame:
    """Parse the date and amount, keeping all rows. Unparseable values become null."""
    return payments.withColumns(
        {"payment_date": payment_date(), "paid_amount": paid_amount()}
    )


def filter_complete_payments(payments: DataFrame) -> DataFrame:
    """Keep parsed payments that have both a date and an amount."""
    parsed = add_pushdown_barrier(payments, "payment_date", "paid_amount")
    return parsed.filter("payment_date IS NOT NULL AND paid_amount IS NOT NULL")


def join_orders(
    payments: DataFrame, orders: DataFrame, *order_columns: str
) -> DataFrame:
    """Keep payments that have a match in `orders`, adding any `order_columns` from the matched order."""
    how = "inner" if order_columns else "left_semi"
    return lookup_join(
        payments,
        orders.select("order_id", *order_columns),
        ["order_id"],
        how,
        row_id=["arrival_no"],
    )


def filter_by_stored_orders(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Filter like `join_orders`, comparing ids to avoid shuffling full rows. `payments` should be cheap to rescan."""
    if has_only_small_inputs(payments):
        return join_orders(payments, orders)
    unknown_ids = materialize(
        find_missing_parents(payments, orders, "order_id").select("order_id"),
        "unknown-orders",
    )
    return anti_join(drop_null_order_ids(payments), unknown_ids, "order_id")


def aggregate_by_order(payments: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the total paid (null if all amounts are null), latest date, count and any `extra_aggs` per order."""
    return payments.groupBy("order_id").agg(
        F.sum("paid_amount").alias("total_paid_amount"),
        F.max("payment_date").alias("last_payment_date"),
        count("*").alias("payment_count"),
        *extra_aggs,
    )


def aggregate_for_orders(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute payment totals for the given orders. Aggregating first reduces the join input to one row per key."""
    return aggregate_by_order(payments).join(
        orders.select("order_id"), "order_id", "left_semi"
    )


def merge_totals(existing_totals: DataFrame, new_totals: DataFrame) -> DataFrame:
    """Merge two `aggregate_by_order` results. `parts` counts how many of the inputs contain each order."""
    combined = existing_totals.select(*new_totals.columns).unionByName(new_totals)
    return combined.groupBy("order_id").agg(
        F.sum("total_paid_amount").cast(MONEY_TOTAL).alias("total_paid_amount"),
        F.max("last_payment_date").alias("last_payment_date"),
        F.sum("payment_count").alias("payment_count"),
        count("*").alias("parts"),
    )


def order_standing(raw_orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Derive `is_catch_all` from parsed payments for every `order_id` in the extract, loaded or not."""
    amounts = (
        drop_null_order_ids(raw_orders)
        .groupBy("order_id")
        .agg(F.max(F.abs("amount")).alias("amount"))
    )
    predicate = f"payment_count >= {CATCH_ALL_PAYMENTS} AND total_paid_amount > {CATCH_ALL_TIMES_PAID} * amount"
    with_payments = amounts.join(aggregate_by_order(payments), "order_id", "left")
    return with_payments.selectExpr(
        "order_id", f"({predicate}) IS true AS is_catch_all"
    )


def exclude_catch_all_orders(
    orders: DataFrame, catch_all_flags: DataFrame
) -> DataFrame:
    """Keep the loaded orders that `order_standing` does not flag as catch-alls.

    The id alone identifies each row, so sampling for hot keys does not recompute the deduplication.
    """
    regular_order_ids = catch_all_flags.filter("NOT is_catch_all").select("order_id")
    return lookup_join(
        orders, regular_order_ids, ["order_id"], "left_semi", row_id=["order_id"]
    )


def with_placement(payments: DataFrame, catch_all_flags: DataFrame) -> DataFrame:
    """Add `placement`, the outcome of matching each payment's `order_id` against the `order_standing` result."""
    placement = when(isnull("order_id"), NO_ORDER_ID).when(
        isnull("is_catch_all"), UNKNOWN_ORDER
    )
    placement = placement.when(col("is_catch_all"), CATCH_ALL).otherwise(PLACED)
    joined = lookup_join(
        payments, catch_all_flags, ["order_id"], "left", row_id=["arrival_no"]
    )
    return joined.withColumn("placement", placement).drop("is_catch_all")
