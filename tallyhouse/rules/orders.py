"""Validation and deduplication of raw orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, isnull, when

from tallyhouse.functions.dates import ORDER_DATE_FORMATS, parse_date
from tallyhouse.operators.constraints import find_missing_parents
from tallyhouse.operators.dedupe import keep_first, find_duplicate_keys
from tallyhouse.operators.joins import HotKeys, split_by_bloom_filter
from tallyhouse.operators.parsing import add_pushdown_barrier
from tallyhouse.operators.sizing import fits_broadcast, has_only_small_inputs
from tallyhouse.rules.customers import flag_known_customers, filter_known_customers
from tallyhouse.storage.scratch import materialize

# Maps each required order column to the issue code reported when it is null.
REQUIRED_COLUMN_ISSUES = {
    "order_id": "NO_ORDER_ID",
    "customer_id": "NO_CUSTOMER_ID",
    "order_date": "BAD_DATE",
}
UNKNOWN_CUSTOMER = "UNKNOWN_CUSTOMER"


def order_date() -> Column:
    """Parse the raw `order_date` string. Ambiguous dates are parsed month-first."""
    return parse_date("order_date", ORDER_DATE_FORMATS)


def parse_order_dates(raw: DataFrame) -> DataFrame:
    """Parse `order_date`, keeping all rows. Unparseable values become null."""
    return add_pushdown_barrier(
        raw.withColumn("order_date", order_date()), "order_date"
    )


def defect() -> Column:
    """Return the issue code for a parsed row's first null required column, or null if the row is usable."""
    return coalesce(
        *(
            when(isnull(column), issue)
            for column, issue in REQUIRED_COLUMN_ISSUES.items()
        )
    )


def filter_usable_orders(raw: DataFrame) -> DataFrame:
    """Keep rows with an order id, a customer id and a parseable date. Duplicates are retained."""
    return parse_order_dates(raw).filter(
        " AND ".join(f"{column} IS NOT NULL" for column in REQUIRED_COLUMN_ISSUES)
    )


def first_arrivals(orders: DataFrame) -> DataFrame:
    """Deduplicate on `order_id`, keeping the first row by arrival order."""
    return keep_first(orders, ["order_id"], ["arrival_no"])


def select_loadable_orders(
    usable_orders: DataFrame, customer_ids: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Keep each order's earliest-arriving row if its customer is known. Never fall back to a later duplicate."""
    if fits_broadcast(customer_ids.select("customer_id")):
        return filter_known_customers(
            first_arrivals(usable_orders), customer_ids, row_id=["order_id"]
        )
    # Shuffle by customer first, so a downstream join to payments can reuse the partitioning by order id.
    flagged = flag_known_customers(
        usable_orders, customer_ids, row_id=["arrival_no"], hot=hot
    )
    return first_arrivals(flagged).filter("is_known").select(*usable_orders.columns)


def select_loadable_orders_with_items(
    usable_orders: DataFrame, customer_ids: DataFrame
) -> DataFrame:
    """Apply `select_loadable_orders` to full-width rows, returning a result that is cheap to rescan.

    Expects a table or the output of `materialize_if_needed`. Duplicate orders and those with an unknown
    customer are found from the ids alone. Only their rows are shuffled and materialized; the rest
    are read directly from the input.
    """
    if has_only_small_inputs(usable_orders):
        return materialize(
            select_loadable_orders(usable_orders, customer_ids), "orders"
        )
    orphan_candidates, _ = split_by_bloom_filter(
        usable_orders,
        find_missing_parents(usable_orders, customer_ids, "customer_id"),
        "customer_id",
    )
    suspect_ids = (
        find_duplicate_keys(usable_orders, ["order_id"])
        .select("order_id")
        .union(orphan_candidates.select("order_id"))
    )
    suspect_orders, clean_orders = split_by_bloom_filter(
        usable_orders, materialize(suspect_ids, "doubtful-orders"), "order_id"
    )
    return clean_orders.unionByName(
        materialize(
            select_loadable_orders(suspect_orders, customer_ids), "orders", compact=True
        )
    )
