"""Product sales reports built from the nested order items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    lit,
    posexplode,
    posexplode_outer,
    size,
)

from tallyhouse import catalog
from tallyhouse.functions.dates import month_key
from tallyhouse.functions.money import is_finite
from tallyhouse.operators.itemsets import find_frequent_itemsets
from tallyhouse.plans.books import open_tables
from tallyhouse.storage.tables import Lake


def order_lines(orders: DataFrame) -> DataFrame:
    """Explode each order's items into lines numbered from 1, including null elements."""
    lines = orders.select(
        "order_id", "order_date", "currency", posexplode("items").alias("index", "item")
    )
    numbered_lines = lines.selectExpr(
        "order_id", "index + 1 AS line_no", "order_date", "currency", "item.*"
    )
    return numbered_lines.withColumn("line_total", col("qty") * col("unit_price"))


def order_items(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the nested items of the loaded orders and write them to the order lines table."""
    return Lake(spark, output_dir).store(
        catalog.ORDER_LINES, order_lines(open_tables(spark, source_dir).orders)
    )


def aggregate_monthly_sales(orders_usd: DataFrame) -> DataFrame:
    """Aggregate units, orders, customers and USD revenue per month and SKU, skipping incomplete items.

    An order is counted on its first line for each SKU, so only customers need a distinct count.
    A second distinct aggregate would make Spark triple the rows before the shuffle.
    """
    complete_items = F.filter(
        "items",
        lambda item: item.sku.isNotNull()
        & item.qty.isNotNull()
        & is_finite(item.unit_price),
    )
    orders = orders_usd.select(
        month_key("order_date").alias("order_month"),
        "customer_id",
        "fx_rate",
        complete_items.alias("items"),
    )
    with_skus = orders.withColumn("skus", col("items.sku"))
    lines = with_skus.select("*", posexplode_outer("items").alias("index", "item"))
    line_total_usd = expr("try_divide(item.qty * item.unit_price, fx_rate)")
    return (
        lines.filter("index IS NOT NULL")
        .groupBy("order_month", col("item.sku").alias("sku"))
        .agg(
            F.sum("item.qty").alias("units"),
            count_if(expr("array_position(skus, item.sku) = index + 1")).alias(
                "order_count"
            ),
            count_distinct("customer_id").alias("customer_count"),
            coalesce(F.sum(line_total_usd), lit(0.0)).alias("revenue_usd"),
        )
    )


def sku_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report units, orders, customers and USD revenue per SKU and month."""
    return aggregate_monthly_sales(open_tables(spark, source_dir).orders_in_dollars)


def ordered_together(
    orders: DataFrame,
    inverse_support: int = 1000,
    min_baskets: int = 5,
    max_size: int = 4,
) -> DataFrame:
    """Find sets of 2 to `max_size` SKUs in at least `min_baskets` baskets, with support >= 1 / `inverse_support`."""
    baskets = orders.select(array_distinct(array_compact("items.sku")).alias("basket"))
    itemsets = find_frequent_itemsets(
        baskets, "basket", inverse_support, min_baskets, max_size
    )
    return itemsets.select(
        array_join("itemset", "+").alias("sku_set"),
        size("itemset").alias("set_size"),
        "basket_count",
        "support",
    )


def frequent_sku_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the sets of two to four SKUs that appear in at least 0.1% of baskets, with exact counts."""
    return ordered_together(open_tables(spark, source_dir).orders)
