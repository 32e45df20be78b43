"""Logistic regression model for the probability that an order is never paid."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, exp, from_json, lit

from tallyhouse.plans.books import open_tables
from tallyhouse.rules import profiles, star
from tallyhouse.storage.scratch import materialize

# The status is free text, so it is hashed into a fixed number of buckets.
STATUS_BUCKETS = 256
# Model features. A risk score outside 0 to 100 is a data entry error and is treated as unknown.
FEATURES = {
    "risk": "if(risk_score BETWEEN 0 AND 100, risk_score, 50) / 100",
    "risk_unknown": "double(NOT coalesce(risk_score BETWEEN 0 AND 100, false))",
    "status_slot": f"pmod(hash(lower(trim(status))), {STATUS_BUCKETS})",
}


def label_orders(
    orders: DataFrame, payment_totals: DataFrame, profile_versions: DataFrame
) -> DataFrame:
    """Return orders with a positive amount, adding the risk score and an `unpaid` label (no payments at all)."""
    billed_orders = orders.filter("amount > 0").select(
        "order_id", "customer_id", "order_date", "amount", "status"
    )
    labelled_orders = star.with_payment_totals(
        billed_orders, payment_totals
    ).selectExpr(
        "order_id", "customer_id", "order_date", "status", "payment_count = 0 AS unpaid"
    )
    return profiles.with_highest_risk(labelled_orders, profile_versions).drop(
        "customer_id"
    )


def predict_unpaid_probabilities(
    labelled_orders: DataFrame, first_test_day: date
) -> DataFrame:
    """Train on orders before `first_test_day` and predict `unpaid_probability` for orders on or after it."""
    features_df = materialize(labelled_orders, "labelled").withColumns(
        {name: F.expr(expr) for name, expr in FEATURES.items()}
    )
    is_test = col("order_date") >= lit(first_test_day)
    intercept, (risk_weight, unknown_weight, *status_weights) = _fit(
        features_df.filter(~is_test)
    )
    log_odds = (
        lit(intercept)
        + col("risk") * risk_weight
        + col("risk_unknown") * unknown_weight
        + from_json(lit(str(status_weights)), "array<double>")[col("status_slot")]
    )
    probability = 1 / (1 + exp(-log_odds))
    return features_df.filter(is_test).select(
        "order_id", "unpaid", "risk_score", probability.alias("unpaid_probability")
    )


def _fit(train_df: DataFrame) -> tuple[float, list[float]]:
    """Fit the logistic regression and return its intercept and coefficients.

    Orders with identical features and label are aggregated into one weighted row. This gives the same
    model while bounding the rows per iteration by the number of risk score and status bucket pairs.
    """
    feature_counts = train_df.groupBy(
        *FEATURES, col("unpaid").cast("double").alias("label")
    ).count()
    # One pseudo-observation per class keeps the fit defined when the training set is empty or has one class.
    prior = train_df.sparkSession.range(2, numPartitions=1).selectExpr(
        "0.5D", "1D", "NULL", "double(id)", "1L"
    )
    one_hot = F.expr(
        f"transform(sequence(0, {STATUS_BUCKETS - 1}), slot -> double(slot <=> status_slot))"
    )
    weighted_df = materialize(feature_counts.union(prior), "cells").coalesce(1)
    weighted_df = weighted_df.withColumn(
        "features", array_to_vector(concat(array("risk", "risk_unknown"), one_hot))
    )
    model = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-5).fit(
        weighted_df
    )
    return model.intercept, model.coefficients.toArray().tolist()


def predict_unpaid_orders(
    spark: SparkSession, source_dir: str, first_test_day: date = date(2025, 7, 1)
) -> DataFrame:
    """Train the non-payment model and return predictions for the test period alongside the actual labels."""
    tables = open_tables(spark, source_dir)
    labelled_orders = label_orders(
        tables.orders, tables.payment_totals, tables.raw_versions
    )
    return predict_unpaid_probabilities(labelled_orders, first_test_day)
