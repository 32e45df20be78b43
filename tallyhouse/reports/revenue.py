"""Reports on USD revenue by segment, country and customer, and on FX gains and losses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    count,
    count_if,
    desc,
    expr,
    grouping_id,
    isnull,
    lag,
    row_number,
    try_divide,
    when,
)

from tallyhouse import catalog
from tallyhouse.functions.dates import month_key
from tallyhouse.functions.money import cents, sum_dollars, to_dollars
from tallyhouse.operators.dedupe import top_per_key
from tallyhouse.plans.books import open_tables
from tallyhouse.rules import customers, payments, rates
from tallyhouse.storage.scratch import materialize_if_needed


def rank_segments_by_revenue(fact: DataFrame) -> DataFrame:
    """Rank segments by USD revenue within each day, breaking ties by segment name."""
    per_segment = fact.filter("segment IS NOT NULL").groupBy("order_date", "segment")
    per_segment = per_segment.agg(
        count("*").alias("row_count"), sum_dollars("amount_usd").alias("revenue_usd")
    )
    rank_window = Window.partitionBy("order_date").orderBy(
        desc("revenue_usd"), "segment"
    )
    return per_segment.withColumn("revenue_rank", row_number().over(rank_window))


def daily_segment_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank segments by daily USD revenue, using the customer's segment as of the order date."""
    return rank_segments_by_revenue(open_tables(spark, source_dir).fact)


def rollup(fact: DataFrame, standardized_customers: DataFrame) -> DataFrame:
    """Roll up revenue from month, country and segment (level 3) to the grand total (level 0).

    The fact table is pre-aggregated by customer, month and segment to remove skew. Flagging each
    customer's first row, per month and overall, then makes the distinct customer counts additive,
    so only the few finest-grain aggregates are expanded into the four rollup levels.
    """
    per_customer = fact.groupBy("customer_id", "order_month", "segment").agg(
        count("*").alias("fact_rows"), sum_dollars("amount_usd").alias("dollars")
    )
    previous_month = lag("order_month").over(
        Window.partitionBy("customer_id").orderBy("order_month")
    )
    countries = standardized_customers.select("customer_id", "country_iso2")
    with_country = per_customer.withColumn("month_before", previous_month).join(
        countries, "customer_id", "left"
    )

    group_columns = ["order_month", "country_iso2", "segment"]
    finest_grain = with_country.groupBy(*group_columns).agg(
        F.sum("fact_rows").alias("fact_rows"),
        count("*").alias("in_segment"),
        count_if(expr("month_before IS DISTINCT FROM order_month")).alias(
            "first_in_month"
        ),
        count_if(isnull("month_before")).alias("first_of_all"),
        sum_dollars("dollars").alias("dollars"),
    )
    # A zero-count placeholder row ensures the grand total is emitted even when there are no orders.
    placeholder = fact.sparkSession.sql("SELECT 0L AS fact_rows, 0L AS first_of_all")
    level = len(group_columns) - bit_count(grouping_id())
    distinct_customers = when(level == 3, F.sum("in_segment")).when(
        level > 0, F.sum("first_in_month")
    )
    totals = (
        finest_grain.unionByName(placeholder, allowMissingColumns=True)
        .rollup(*group_columns)
        .agg(
            level.alias("level"),
            F.sum("fact_rows").alias("row_count"),
            distinct_customers.otherwise(F.sum("first_of_all")).alias("customer_count"),
            sum_dollars("dollars").alias("revenue_usd"),
        )
    )
    without_placeholder = totals.filter("level = 0 OR row_count > 0")
    return without_placeholder.select(
        "level", *group_columns, "row_count", "customer_count", "revenue_usd"
    )


def revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report USD revenue and distinct customer counts by month, country and segment, with all subtotals."""
    tables = open_tables(spark, source_dir)
    return rollup(
        tables.fact,
        customers.standardize_with_country_code(
            tables.customers, tables.extracts.read(catalog.COUNTRY_ALIASES)
        ),
    )


def get_top_customers(
    orders_usd: DataFrame, customer_records: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each month's `top_n` customers by revenue, with their share of the monthly total."""
    per_customer = orders_usd.groupBy(
        month_key("order_date").alias("order_month"), "customer_id"
    ).agg(
        count("*").alias("order_count"), sum_dollars("amount_usd").alias("revenue_usd")
    )
    per_customer = materialize_if_needed(per_customer, "customer-months")
    monthly_totals = per_customer.groupBy("order_month").agg(
        sum_dollars("revenue_usd").alias("month_usd")
    )
    top_customers = top_per_key(
        per_customer,
        ["order_month"],
        [desc("revenue_usd"), "customer_id"],
        top_n,
        "revenue_rank",
    )
    enriched = top_customers.join(monthly_totals, "order_month").join(
        customer_records.select("customer_id", "name"), "customer_id"
    )
    share = try_divide("revenue_usd", "month_usd").alias("revenue_share")
    return enriched.select(
        "order_month",
        "revenue_rank",
        "customer_id",
        "name",
        "order_count",
        "revenue_usd",
        share,
    )


def top_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each month's top ten customers by USD revenue, with their share of the monthly total."""
    tables = open_tables(spark, source_dir)
    return get_top_customers(tables.orders_in_dollars, tables.customers)


def compute_fx_gain_loss(
    orders: DataFrame, parsed_payments: DataFrame, daily_rates: DataFrame
) -> DataFrame:
    """Compare the USD value of payments at order-date and payment-date rates, per currency and month.

    A payment is included only if both dates have a positive rate; the default rate is not applied.
    """
    valid_rates = daily_rates.filter("fx_rate > 0")
    orders_with_rate = rates.with_rate(
        orders, valid_rates, "order_date", "order_rate", row_id=["order_id"]
    )
    joined = payments.join_orders(
        payments.filter_complete_payments(parsed_payments),
        orders_with_rate.filter("order_rate IS NOT NULL"),
        "currency",
        "order_rate",
    )
    joined = rates.with_rate(
        joined, valid_rates, "payment_date", "payment_rate", row_id=["arrival_no"]
    )

    def sum_usd_at(rate_column: str) -> Column:
        return sum_dollars(to_dollars("paid_amount", rate_column)).alias(
            f"usd_at_{rate_column}"
        )

    with_both_rates = joined.filter("payment_rate IS NOT NULL")
    per_month = with_both_rates.groupBy(
        "currency", month_key("payment_date").alias("payment_month")
    )
    totals = per_month.agg(
        count("*").alias("payment_count"),
        sum_usd_at("order_rate"),
        sum_usd_at("payment_rate"),
    )
    return totals.withColumn(
        "gain_usd", (cents("usd_at_payment_rate") - cents("usd_at_order_rate")) / 100
    )


def fx_gain_loss(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the USD gain or loss from exchange rate changes between order and payment dates."""
    tables = open_tables(spark, source_dir)
    return compute_fx_gain_loss(tables.orders, tables.payments, tables.rates)
