"""Propose order matches for payments with a missing, unknown or catch-all order id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    regexp_replace,
    struct,
    upper,
    when,
)

from tallyhouse.catalog import MONEY
from tallyhouse.functions.text import strip
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import GroupOrder
from tallyhouse.plans.books import open_tables
from tallyhouse.rules import payments, star
from tallyhouse.storage.scratch import materialize

# Daily payment likelihood, keyed by each lag bucket's start in days after the order. The last bucket is open-ended.
LIKELIHOOD_FROM_LAG = {
    -7: 1 / 200,
    0: 1 / 4,
    4: 1 / 7,
    11: 1 / 20,
    31: 1 / 60,
    91: 1 / 2000,
}
# Likelihoods that a payment precedes the first bucket, and that it belongs to none of the orders with its amount.
EARLIER_LIKELIHOOD = 1 / 4000
NO_ORDER_LIKELIHOOD = 1 / 1000

PAYMENT_COLUMNS = ("arrival_no", "order_id", "payment_date", "paid_amount")


def propose_matches(
    orders: DataFrame, raw_orders: DataFrame, typed_payments: DataFrame
) -> DataFrame:
    """Return each payment with a missing, unknown or catch-all order id, along with its most likely order.

    Payments that reference any other order in `raw_orders` are not rematched, even if it was not loaded.
    `method` is REPAIRED_ID if the id matches an order after trimming, uppercasing and replacing a leading
    zero with the letter O. Otherwise it is OPEN_AMOUNT if the payment equals the outstanding balance
    of one of the loaded `orders`, of any date. The most likely order is proposed, and `candidates`
    counts those close enough in time to be likelier than no match. `confidence` decreases with the time
    gap, competing orders, and other payments matched to the same balance, whose confidences sum to at most 1.
    """
    order_lookup = materialize(
        payments.order_standing(raw_orders, typed_payments), "order-standing"
    )
    valid_ids = order_lookup.filter("NOT is_catch_all")
    classified = payments.with_placement(typed_payments, order_lookup).select(
        *PAYMENT_COLUMNS, "placement"
    )
    orphans = materialize(
        _with_repaired_id(
            classified.filter(col("placement") != payments.PLACED), valid_ids
        ),
        "orphans",
    )

    repaired = orphans.withColumn("order_id", col("repaired_id")).select(
        *PAYMENT_COLUMNS
    )
    totals = payments.aggregate_by_order(
        payments.drop_null_order_ids(
            typed_payments.select(*PAYMENT_COLUMNS).union(repaired)
        )
    )
    balances = star.with_payment_totals(
        payments.exclude_catch_all_orders(orders, order_lookup), totals
    ).filter("unpaid_amount > 0")
    open_orders = balances.select(
        "order_id", "order_date", col("unpaid_amount").try_cast(MONEY).alias("amount")
    )
    unmatched = payments.filter_complete_payments(orphans.filter("repaired_id IS NULL"))
    matches = materialize(
        _find_best_matches(unmatched, materialize(open_orders, "open-orders")), "claims"
    )
    return orphans.join(_split_confidence(matches), "arrival_no", "left").selectExpr(
        *PAYMENT_COLUMNS,
        "placement AS reason",
        "coalesce(repaired_id, claimed_id) AS proposed_order_id",
        "nvl2(repaired_id, 'REPAIRED_ID', nvl2(claimed_id, 'OPEN_AMOUNT', NULL)) AS method",
        "nvl2(repaired_id, 1, coalesce(candidates, 0)) AS candidates",
        "nvl2(repaired_id, 1D, confidence) AS confidence",
    )


def _with_repaired_id(orphans: DataFrame, valid_ids: DataFrame) -> DataFrame:
    normalized = orphans.withColumn(
        "tidy_id", regexp_replace(upper(strip("order_id")), "^0", "O")
    )
    id_lookup = valid_ids.selectExpr("order_id AS tidy_id", "order_id AS repaired_id")
    return lookup_join(normalized, id_lookup, ["tidy_id"], "left", ["arrival_no"])


def _find_best_matches(orphans: DataFrame, open_orders: DataFrame) -> DataFrame:
    """Return `claimed_id`, `candidates` and `confidence` for each payment that equals an outstanding balance."""
    lags = list(LIKELIHOOD_FROM_LAG)
    likelihoods = [EARLIER_LIKELIHOOD, *LIKELIHOOD_FROM_LAG.values()]

    def get_at_lag(lag: int, column: str) -> Column:
        return F.max(when(col("lag") == lag, col(column)))

    # Number of orders at least as old as each lag boundary, from all orders down to zero.
    cumulative_counts = [
        get_at_lag(0, "older") + get_at_lag(0, "newer"),
        *(get_at_lag(lag, "older") for lag in lags),
        lit(0),
    ]
    buckets = [
        (cumulative_counts[index] - cumulative_counts[index + 1], likelihood)
        for index, likelihood in enumerate(likelihoods)
    ]
    max_likelihood = greatest(
        *(when(count > 0, likelihood) for count, likelihood in buckets)
    )
    max_past_likelihood = greatest(
        *(
            when(count > 0, likelihood)
            for count, likelihood in buckets[lags.index(0) + 1 :]
        )
    )
    matches = (
        _find_candidates_by_lag(orphans, open_orders)
        .groupBy("arrival_no")
        .agg(
            when(max_likelihood == max_past_likelihood, get_at_lag(0, "latest"))
            .otherwise(get_at_lag(0, "next"))["order_id"]
            .alias("claimed_id"),
            sum(
                count
                for count, likelihood in buckets
                if likelihood > NO_ORDER_LIKELIHOOD
            ).alias("candidates"),
            (
                max_likelihood
                / sum(
                    (count * likelihood for count, likelihood in buckets),
                    NO_ORDER_LIKELIHOOD,
                )
            ).alias("confidence"),
        )
    )
    return matches.filter("claimed_id IS NOT NULL")


def _find_candidates_by_lag(orphans: DataFrame, open_orders: DataFrame) -> DataFrame:
    """For each payment and `lag`, count `older` and `newer` orders of that amount and find the `latest` and `next`.

    Orders and payments are unioned into one timeline per amount instead of being joined, because
    a common price has many of both and the join would explode.
    """
    probes = orphans.withColumn(
        "lag", explode(lit(list(LIKELIHOOD_FROM_LAG)))
    ).selectExpr(
        "paid_amount AS amount",
        "unix_date(payment_date) - lag AS day",
        "arrival_no",
        "lag",
    )
    orders = open_orders.selectExpr(
        "amount", "unix_date(order_date) AS day", "order_id"
    )
    timeline = orders.unionByName(probes, allowMissingColumns=True)
    is_order = isnotnull("order_id")

    def build_sort_key(sign: int) -> Column:
        return when(is_order, struct((sign * col("day")).alias("day"), "order_id"))

    # Nulls sort first, so orders on the same day as a probe count as older in both sort directions.
    ascending = GroupOrder.of(timeline, ["amount"], ["day", "arrival_no", "order_id"])
    descending = GroupOrder.of(timeline, ["amount"], ["-day", "order_id", "arrival_no"])
    older_stats = ascending.running_max(
        ascending.running_sum(timeline, older=is_order.cast("int")),
        latest=build_sort_key(1),
    )
    newer_stats = descending.running_max(
        descending.running_sum(timeline, newer=is_order.cast("int")),
        next=build_sort_key(-1),
    )
    return older_stats.unionByName(newer_stats, allowMissingColumns=True).filter(
        ~is_order
    )


def _split_confidence(matches: DataFrame) -> DataFrame:
    """Scale confidences to sum to at most 1 per order, since a balance is only paid once."""
    confidence_totals = matches.groupBy("claimed_id").agg(
        F.sum("confidence").alias("claimed")
    )
    joined = lookup_join(
        matches, confidence_totals, ["claimed_id"], "inner", ["arrival_no"]
    )
    return joined.withColumn("confidence", expr("confidence / greatest(claimed, 1)"))


def match_orphan_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Propose the most likely order for each payment with a missing, mistyped or catch-all order id."""
    tables = open_tables(spark, source_dir)
    return propose_matches(tables.orders, tables.order_amounts, tables.payment_sheet)
