"""Payment anomaly detection using a histogram-based outlier score (HBOS).

Based on Goldstein and Dengel, "Histogram-based Outlier Score" (2012). The method is unsupervised,
fits in a single aggregation, and identifies the feature that contributes most to each score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, ln, struct, when

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import GroupOrder
from tallyhouse.plans.books import SourceTables, open_tables
from tallyhouse.rules import payments, profiles, star
from tallyhouse.storage.scratch import materialize, materialize_if_needed

# Number of hash bins for free text, which keeps histogram size independent of data volume.
TEXT_BINS = 1024
# Bin for missing or unparseable values.
UNKNOWN_BIN = -999
RISK_BAND = "if(risk_score BETWEEN 0 AND 100, risk_score DIV 26, NULL)"


def _magnitude_bin(value_expr: str) -> str:
    """Return SQL for a signed log2 bin, so that a few bins cover any range of values."""
    return f"signum({value_expr}) * floor(log2(1 + abs({value_expr})))"


def _text_bin(text_expr: str) -> str:
    return f"pmod(hash(lower(trim({text_expr}))), {TEXT_BINS})"


def _peers_if_order_known(peer_group_expr: str) -> str:
    """Put payments with no loaded order in a separate peer group, so a feature they all lack scores zero."""
    return f"nvl2(order_date, {peer_group_expr}, -1)"


# Maps each payment feature to its (peer group, bin) SQL expressions.
FEATURES = {
    "share_of_order": (
        _peers_if_order_known("0"),
        _magnitude_bin("try_divide(double(paid_amount), double(amount)) * 4"),
    ),
    "amount": (
        _peers_if_order_known("0"),
        _magnitude_bin("nvl2(order_date, NULL, double(paid_amount) / 100)"),
    ),
    "days_to_pay": (
        _peers_if_order_known(RISK_BAND),
        _magnitude_bin("datediff(payment_date, order_date) / 7"),
    ),
    "days_to_land": (
        "0",
        _magnitude_bin("datediff(date(ingested_at), payment_date) / 2"),
    ),
    "instalments": (_peers_if_order_known("0"), _magnitude_bin("payment_count")),
    "method": ("0", _text_bin("payment_method")),
}
BINS = {
    f"{feature}_{suffix}": expr
    for feature, exprs in FEATURES.items()
    for suffix, expr in zip(("peers", "bin"), exprs)
}
PAYMENT_COLUMNS = ("arrival_no", "order_id", "payment_date", "paid_amount", "placement")
# A payment with this score is about 8,000 times rarer than the most typical payment.
QUARANTINE_SCORE = 9.0


def enrich_payments(tables: SourceTables) -> DataFrame:
    """Add `placement` and order attributes to every payment. Attributes of catch-all orders are omitted."""
    typed_payments = tables.payment_sheet
    order_lookup = materialize(
        payments.order_standing(tables.order_amounts, typed_payments), "order-standing"
    )
    regular_orders = payments.exclude_catch_all_orders(tables.orders, order_lookup)
    orders_with_payments = star.with_payment_totals(
        regular_orders, payments.aggregate_by_order(typed_payments)
    ).filter("payment_count > 0")
    order_attributes = profiles.with_highest_risk(
        orders_with_payments, tables.raw_versions
    )
    order_attributes = order_attributes.select(
        "order_id", "order_date", "amount", "payment_count", "risk_score"
    )
    # Both sides have one row per order. Join them first so the payments are shuffled only once.
    return payments.with_placement(
        typed_payments, order_lookup.join(order_attributes, "order_id", "left")
    )


def rank_anomalies(df: DataFrame, min_score: float = QUARANTINE_SCORE) -> DataFrame:
    """Return each payment with its `anomaly_score`, top contributing feature (`main_trait`) and `anomaly_rank`.

    Payments with identical bins form a group. Only the groups are scored and sorted, so payments
    in a group share a rank. Payments scoring at least `min_score` are flagged for `quarantine`.
    """
    bin_exprs = (
        f"coalesce(int({expr}), {UNKNOWN_BIN}) AS {name}" for name, expr in BINS.items()
    )
    binned = materialize(
        df.selectExpr(*PAYMENT_COLUMNS, *bin_exprs), "binned", compact=True
    )
    bin_groups = materialize(binned.groupBy(*BINS).count(), "kinds")
    scored = materialize_if_needed(
        _score_bin_groups(bin_groups).withColumn("everyone", lit(0)), "scores"
    )
    cumulative_counts = GroupOrder.of(
        scored, ["everyone"], ["-anomaly_score", *BINS]
    ).running_sum(scored, so_far="count")
    ranked_groups = cumulative_counts.selectExpr(
        *BINS,
        "anomaly_score",
        "main_trait",
        "so_far - count + 1 AS anomaly_rank",
        f"anomaly_score >= {min_score} AS quarantine",
    )
    return lookup_join(
        binned,
        materialize(ranked_groups, "verdicts"),
        list(BINS),
        "inner",
        ["arrival_no"],
    ).drop(*BINS)


def _score_bin_groups(bin_groups: DataFrame) -> DataFrame:
    """Score each group as the sum over features of ln(largest bin count in the peer group / own bin count)."""
    stack_args = ", ".join(
        f"'{feature}', {feature}_peers, {feature}_bin" for feature in FEATURES
    )
    unpivoted = bin_groups.selectExpr(
        "*", f"stack({len(FEATURES)}, {stack_args}) AS (trait, peers, bin)"
    )
    bin_keys = ["trait", "peers", "bin"]
    histograms = unpivoted.groupBy(*bin_keys).agg(F.sum("count").alias("size"))
    max_bin_count = F.max("size").over(Window.partitionBy("trait", "peers"))
    # Decimal sums do not depend on summation order, which keeps the ranks deterministic.
    bin_scores = histograms.select(
        *bin_keys,
        ln(max_bin_count / col("size")).cast("decimal(8,6)").alias("surprise"),
    )
    top_feature = F.max(when(col("surprise") > 0, struct("surprise", "trait")))
    return (
        lookup_join(unpivoted, bin_scores, bin_keys, "inner", row_id=list(BINS))
        .groupBy(*bin_groups.columns)
        .agg(
            F.sum("surprise").cast("double").alias("anomaly_score"),
            top_feature["trait"].alias("main_trait"),
        )
    )


def score_payment_anomalies(
    spark: SparkSession, source_dir: str, min_score: float = QUARANTINE_SCORE
) -> DataFrame:
    """Fit the outlier model and rank all payments by descending anomaly score."""
    return rank_anomalies(enrich_payments(open_tables(spark, source_dir)), min_score)
