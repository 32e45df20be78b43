"""Lineage reports for the rows the pipeline silently drops and the FX rates it imputes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, when

from tallyhouse import catalog
from tallyhouse.functions.dates import month_key
from tallyhouse.functions.money import sum_money
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.books import open_tables
from tallyhouse.rules import customers, orders, rates
from tallyhouse.storage.scratch import materialize_if_needed

LOADED = "LOADED"


def classify_order_rows(raw_orders: DataFrame, customer_ids: DataFrame) -> DataFrame:
    """Label each raw order row with the first rule that drops it, or LOADED.

    For a DUPLICATE, `first_arrival_no` identifies the row retained by deduplication.
    """
    df = orders.parse_order_dates(raw_orders).select(
        "arrival_no", "order_id", "customer_id", orders.defect().alias("defect")
    )
    df = materialize_if_needed(df, "order-rows")
    # Only duplicated order ids need a lookup, which keeps the lookup table small.
    by_order = df.filter("defect IS NULL").groupBy("order_id")
    duplicates = by_order.agg(
        F.min("arrival_no").alias("first_no"), count("*").alias("copies")
    ).filter("copies > 1")
    df = lookup_join(
        df,
        materialize_if_needed(duplicates, "repeated"),
        ["order_id"],
        "left",
        row_id=["arrival_no"],
    )
    df = customers.flag_known_customers(df, customer_ids, row_id=["arrival_no"])
    is_duplicate = expr("defect IS NULL AND first_no < arrival_no")
    valid_row_outcome = (
        when(is_duplicate, "DUPLICATE")
        .when(col("is_known"), LOADED)
        .otherwise(orders.UNKNOWN_CUSTOMER)
    )
    return df.select(
        "arrival_no",
        "order_id",
        coalesce("defect", valid_row_outcome).alias("outcome"),
        when(is_duplicate, col("first_no")).alias("first_arrival_no"),
    )


def order_row_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report whether each raw order row was loaded or, if not, which rule dropped it."""
    tables = open_tables(spark, source_dir)
    return classify_order_rows(
        tables.extracts.read(catalog.RAW_ORDERS), tables.customer_ids
    )


def payment_row_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label each raw payment row as LOADED, or as dropped for NO_ORDER_ID, UNKNOWN_ORDER or DROPPED_ORDER.

    DROPPED_ORDER means the payment references an order that is in the extract but was not loaded.
    """
    tables = open_tables(spark, source_dir)
    raw_order_ids = tables.extracts.read(catalog.RAW_ORDERS).selectExpr(
        "order_id", "false AS is_loaded"
    )
    all_order_ids = raw_order_ids.union(
        tables.orders.selectExpr("order_id", "true AS is_loaded")
    )
    load_statuses = all_order_ids.groupBy("order_id").agg(
        F.max("is_loaded").alias("is_loaded")
    )
    raw_payments = tables.extracts.read(catalog.RAW_PAYMENTS).select(
        "arrival_no", "order_id"
    )
    outcome = (
        when(isnull("order_id"), "NO_ORDER_ID")
        .when(isnull("is_loaded"), "UNKNOWN_ORDER")
        .when(col("is_loaded"), LOADED)
        .otherwise("DROPPED_ORDER")
    )
    joined = lookup_join(
        raw_payments, load_statuses, ["order_id"], "left", row_id=["arrival_no"]
    )
    return joined.select("arrival_no", "order_id", outcome.alias("outcome"))


def compute_rate_coverage(
    loaded_orders: DataFrame, daily_rates: DataFrame
) -> DataFrame:
    """Aggregate order counts and amounts by month, currency and the kind of FX rate applied."""
    per_day = loaded_orders.groupBy("order_date", "currency").agg(
        count("*").alias("orders"), F.sum("amount").alias("amount")
    )
    return (
        rates.with_rate_kind(per_day, daily_rates)
        .groupBy(month_key("order_date").alias("order_month"), "currency", "rate_kind")
        .agg(
            F.sum("orders").alias("order_count"),
            sum_money("amount").alias("amount_total"),
        )
    )


def fx_rate_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the orders converted at a quoted rate, an imputed rate or the implicit default of 1."""
    tables = open_tables(spark, source_dir)
    return compute_rate_coverage(tables.orders, tables.rates)
