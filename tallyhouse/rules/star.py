"""The tables of the star schema: order fact, daily mart and customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, struct, when

from tallyhouse.catalog import CUSTOMER_FIELDS, MONEY_TOTAL, ORDER_FACT, ORDER_HEADER
from tallyhouse.functions.dates import month_key
from tallyhouse.functions.money import sum_dollars, sum_money
from tallyhouse.operators.intervals import SpanLookup
from tallyhouse.operators.joins import HotKeys, lookup_join
from tallyhouse.rules.profiles import build_version_lookup, is_high_risk
from tallyhouse.rules.rates import convert_to_usd

PROFILE_COLUMNS = ("segment", "kyc_status", "risk_score")
NO_SEGMENT = "N/A"


def profile_lookup(versions: DataFrame, uncut: DataFrame | None = None) -> SpanLookup:
    """Build the point-in-time profile lookup used by `order_fact`; see `build_version_lookup`."""
    return build_version_lookup(versions, *PROFILE_COLUMNS, uncut=uncut)


def enrich_orders(
    orders: DataFrame,
    profiles: SpanLookup,
    rates: DataFrame,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Enrich each order with its USD amount and the profile version in effect on the order date.

    An order with no matching version gets null profile columns. An order that matches several,
    because an earlier version was left open-ended, produces one row per match.
    """
    return convert_to_usd(
        profiles.join(orders, "order_date", "left", row_id=["order_id"], hot=hot), rates
    )


def order_fact(
    orders: DataFrame,
    profiles: SpanLookup,
    rates: DataFrame,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Apply `enrich_orders`, add `order_month` and select the fact table columns."""
    enriched = enrich_orders(orders.select(*ORDER_HEADER), profiles, rates, hot)
    return enriched.withColumn("order_month", month_key("order_date")).select(
        *ORDER_FACT.columns
    )


def with_payment_totals(orders: DataFrame, payment_totals: DataFrame) -> DataFrame:
    """Add `payment_count`, `paid_amount` and `unpaid_amount`, which is floored at 0."""
    joined = orders.join(
        payment_totals.select("order_id", "total_paid_amount", "payment_count"),
        "order_id",
        "left",
    )
    paid = coalesce("total_paid_amount", lit(0)).cast(MONEY_TOTAL)
    unpaid = (
        when(col("amount") < paid, 0).otherwise(col("amount") - paid).cast(MONEY_TOTAL)
    )
    return joined.withColumns(
        {
            "paid_amount": paid,
            "unpaid_amount": unpaid,
            "payment_count": coalesce("payment_count", lit(0)),
        }
    ).drop("total_paid_amount")


def with_high_risk_unpaid(orders: DataFrame) -> DataFrame:
    """Add `high_risk_unpaid`: the `unpaid_amount` if the risk score is high, else 0."""
    high_risk_unpaid = when(is_high_risk(), col("unpaid_amount")).otherwise(0)
    return orders.withColumn("high_risk_unpaid", high_risk_unpaid.cast(MONEY_TOTAL))


def segment_totals(fact_with_payments: DataFrame) -> DataFrame:
    """Aggregate the mart's measures by day and segment, from fact rows enriched by `with_payment_totals`.

    The measures are additive, so they can be maintained incrementally by applying deltas.
    """
    with_exposure = with_high_risk_unpaid(fact_with_payments)
    return with_exposure.groupBy(col("order_date").alias("report_date"), "segment").agg(
        count("*").alias("row_count"),
        F.sum("payment_count").alias("payment_count"),
        sum_money("amount").alias("total_revenue_raw"),
        sum_dollars("amount_usd").alias("total_revenue_usd"),
        sum_money("paid_amount").alias("paid_exposure"),
        sum_money("unpaid_amount").alias("unpaid_exposure"),
        sum_money("high_risk_unpaid").alias("high_risk_unpaid_amounts"),
    )


def preaggregate_mart_totals(fact: DataFrame, payment_totals: DataFrame) -> DataFrame:
    """Pre-aggregate a stored fact table for `aggregate_daily_totals`, shuffling fewer columns.

    The daily totals match those computed from `segment_totals`. USD revenue by segment does not
    depend on payments, so it is aggregated separately and excluded from the join.
    """
    pruned_fact = fact.select(
        "order_id",
        "order_date",
        "amount",
        when(is_high_risk(), fact.risk_score).alias("risk_score"),
    )
    # Avoid a broadcast: the totals have one row per order and take far more memory than their file size suggests.
    with_payments = with_payment_totals(pruned_fact, payment_totals.hint("merge"))
    null_columns = {
        "segment": lit(None).cast("string"),
        "amount_usd": lit(None).cast("double"),
    }
    by_segment = fact.groupBy(col("order_date").alias("report_date"), "segment")
    revenue = by_segment.agg(sum_dollars("amount_usd").alias("total_revenue_usd"))
    return segment_totals(with_payments.withColumns(null_columns)).unionByName(
        revenue, allowMissingColumns=True
    )


def daily_metrics(per_segment: DataFrame) -> DataFrame:
    """Build the daily mart from stored `segment_totals`. The result is empty if there are no payments at all."""
    return aggregate_daily_totals(per_segment).filter(
        per_segment.filter("payment_count > 0").exists()
    )


def aggregate_daily_totals(per_segment: DataFrame) -> DataFrame:
    """Aggregate a `segment_totals` result into one mart row per day.

    Only `total_revenue_usd` is converted; the other measures sum unconverted amounts across currencies.
    """
    sort_key = when(isnotnull("segment"), struct(-col("total_revenue_usd"), "segment"))
    return per_segment.groupBy("report_date").agg(
        sum_money("total_revenue_raw").alias("total_revenue_raw"),
        sum_dollars("total_revenue_usd").alias("total_revenue_usd"),
        sum_money("paid_exposure").alias("paid_exposure"),
        sum_money("unpaid_exposure").alias("unpaid_exposure"),
        sum_money("high_risk_unpaid_amounts").alias("high_risk_unpaid_amounts"),
        coalesce(F.min(sort_key)["segment"], lit(NO_SEGMENT)).alias(
            "top_segment_by_revenue"
        ),
    )


def build_customer_dimension(customers: DataFrame, versions: DataFrame) -> DataFrame:
    """Return one row per customer and current version, with null profile columns for customers that have none.

    The two cases are joined separately because an outer join cannot split a skewed key (a customer
    with very many current versions) across tasks.
    """
    customers = customers.select(*CUSTOMER_FIELDS)
    current = versions.filter("is_current").select(
        "profile_id", "customer_id", *PROFILE_COLUMNS
    )
    with_profile = lookup_join(
        current, customers, ["customer_id"], "inner", row_id=["profile_id"]
    )
    without_profile = customers.join(
        current.select("customer_id").distinct(), "customer_id", "left_anti"
    )
    return with_profile.drop("profile_id").unionByName(
        without_profile, allowMissingColumns=True
    )
