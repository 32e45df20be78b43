"""Tests for model accuracy on holdout data and detection of injected cases."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from tallyhouse import catalog
from tallyhouse.catalog import MONEY
from tallyhouse.models.anomalies import QUARANTINE_SCORE, score_payment_anomalies
from tallyhouse.models.defaults import predict_unpaid_probabilities
from tallyhouse.models.forecast import forecast
from tallyhouse.models.orphans import propose_matches
from tallyhouse.models.segmentation import assign_clusters
from tests.support.compare import collect_column, collect_as_map, collect_rows
from tests.support.tables import create_df, read_extract, write_extracts


def area_under_curve(scores: pd.Series, is_positive: pd.Series) -> float:
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_labels_of_scored_orders_do_not_leak_into_predictions(spark):
    def predict(holdout_unpaid):
        train_rows = [(i, date(2025, 1, 1), "open", i, i > 70) for i in range(100)]
        holdout_rows = [
            (-score, date(2025, 8, 1), "open", score, holdout_unpaid)
            for score in (10, 90)
        ]
        columns = {
            "order_date": "date",
            "status": "string",
            "risk_score": "int",
            "unpaid": "boolean",
        }
        scored_df = predict_unpaid_probabilities(
            create_df(spark, train_rows + holdout_rows, order_id="int", **columns),
            date(2025, 7, 1),
        )
        return collect_as_map(scored_df, "risk_score", "unpaid_probability")

    probabilities = predict(True)
    assert probabilities == pytest.approx(predict(False))
    assert probabilities[10] < 0.5 < probabilities[90]


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark,
):
    monday = date(2025, 12, 1)
    history = {
        monday - timedelta(days_ago): 100.0 * (-days_ago % 7 + 1)
        for days_ago in range(1, 365)
    }
    revenue = history | {monday - timedelta(3): 1e9, monday: 1e9}
    result = forecast(
        create_df(spark, revenue.items(), report_date="date", actual_usd="double"),
        monday,
        7,
    )
    assert collect_column(result.orderBy("report_date"), "forecast_usd") == [
        100,
        200,
        300,
        400,
        500,
        600,
        700,
    ]


def test_orphan_payments_are_matched_by_repaired_id_or_amount(spark):
    order_date = date(2025, 3, 1)
    payment_date = date(2025, 3, 10)
    orders = [
        ("O1", order_date, 5),
        ("O2", order_date, 102),
        ("O3", order_date, 33),
        ("O4", order_date + timedelta(1), 33),
        ("O5", order_date - timedelta(200), 77),
        ("O6", payment_date + timedelta(1), 78),
        ("O7", order_date, 25 * 33),
    ]
    order_refs = [
        ("O2", 40),
        (" o2", 1),
        ("02", 1),
        ("O999", 33),
        (None, 77),
        (None, 78),
        (None, 79),
        *[("O1", 60)] * 25,
    ]
    order_refs += [("O7", 33)] * 25 + [("not loaded", 33)]
    payments = [
        (i, order_id, payment_date, amount)
        for i, (order_id, amount) in enumerate(order_refs)
    ]
    result = propose_matches(
        create_df(spark, orders, order_id="string", order_date="date", amount=MONEY),
        create_df(
            spark,
            [*orders, ("not loaded", None, 33)],
            order_id="string",
            order_date="date",
            amount=MONEY,
        ),
        create_df(
            spark,
            payments,
            arrival_no="bigint",
            order_id="string",
            payment_date="date",
            paid_amount=MONEY,
        ),
    )
    assert result.orderBy("arrival_no").select(
        "reason", "proposed_order_id", "method", "candidates"
    ).collect() == [
        ("UNKNOWN_ORDER", "O2", "REPAIRED_ID", 1),
        ("UNKNOWN_ORDER", "O2", "REPAIRED_ID", 1),
        ("UNKNOWN_ORDER", "O4", "OPEN_AMOUNT", 2),
        ("NO_ORDER_ID", "O5", "OPEN_AMOUNT", 0),
        ("NO_ORDER_ID", "O6", "OPEN_AMOUNT", 1),
        ("NO_ORDER_ID", None, None, 0),
        *[("CATCH_ALL", "O2", "OPEN_AMOUNT", 1)] * 25,
    ]
    confidence = collect_column(result.orderBy("arrival_no"), "confidence")
    assert confidence == pytest.approx(
        [1, 1, 0.5, 1 / 3, 5 / 6, None, *[1 / 25] * 25], abs=0.002
    )


@pytest.mark.parametrize(("different", "used"), [(200, 5), (2, 3), (0, 1)])
def test_outlier_does_not_collapse_other_customers_into_one_cluster(
    spark, different, used
):
    rows = [(f"C{i}", 1, 100 + i / 100, 7) for i in range(different)] + [
        ("whale", 1, 1e9, 7)
    ]
    columns = {
        "customer_id": "string",
        "order_count": "bigint",
        "revenue_usd": "double",
        "recency_days": "int",
    }
    assert (
        len(
            set(
                collect_column(
                    assign_clusters(create_df(spark, rows, **columns)), "cluster"
                )
            )
        )
        == used
    )


def test_injected_anomalies_rank_first_and_report_main_trait(spark, tmp_path):
    order = {"customer_id": "C1", "order_date": "2025-03-01", "amount": Decimal(50)}
    normal_payment = {
        "payment_date": "2025-03-03",
        "payment_method": "card",
        "paid_amount": "50",
    }
    anomalies = {
        7: ("share_of_order", {"paid_amount": "5000"}),
        8: (
            "days_to_pay",
            {"payment_date": "2024-01-03", "ingested_at": datetime(2024, 1, 4)},
        ),
        9: ("method", {"payment_method": "barter"}),
    }
    rows = [
        {"arrival_no": i, "order_id": f"O{i}", "ingested_at": datetime(2025, 3, 4)}
        for i in range(500)
    ]
    tables = {
        catalog.RAW_CUSTOMERS: [{"arrival_no": 1, "customer_id": "C1"}],
        catalog.RAW_ORDERS: [row | order for row in rows],
        catalog.RAW_PAYMENTS: [
            row | normal_payment | anomalies.get(i, (None, {}))[1]
            for i, row in enumerate(rows)
        ],
    }
    catch_all_fields = {
        "order_id": "O1",
        "paid_amount": "900",
        "ingested_at": datetime(2025, 3, 4),
    }
    tables[catalog.RAW_PAYMENTS] += [
        normal_payment | catch_all_fields | {"arrival_no": i} for i in range(500, 530)
    ]
    # A feature value that occurs in only one of 500 payments scores ln(499).
    scored_df = score_payment_anomalies(
        spark, write_extracts(tmp_path, tables), min_score=6
    )
    quarantined_df = scored_df.where("quarantine")
    assert dict(scored_df.groupBy("placement").count().collect()) == {
        "PLACED": 499,
        "CATCH_ALL": 31,
    }
    assert collect_as_map(quarantined_df, "arrival_no", "main_trait") == {
        i: trait for i, (trait, _) in anomalies.items()
    }
    assert sorted(collect_column(quarantined_df, "anomaly_rank")) == [1, 2, 3]


def test_payments_are_ranked_by_score_and_quarantined_at_or_above_threshold(
    spark, medium_extracts
):
    scored_pdf = pd.DataFrame(
        collect_rows(score_payment_anomalies(spark, medium_extracts))
    ).sort_values("anomaly_rank")
    raw_payments = read_extract(medium_extracts, catalog.RAW_PAYMENTS)
    assert set(scored_pdf.arrival_no) == {
        payment["arrival_no"] for payment in raw_payments
    }
    assert (scored_pdf.anomaly_rank == scored_pdf.anomaly_rank.rank(method="min")).all()
    assert (
        scored_pdf.anomaly_score.is_monotonic_decreasing
        and scored_pdf.quarantine.is_monotonic_decreasing
    )
    assert (
        scored_pdf.quarantine == (scored_pdf.anomaly_score >= QUARANTINE_SCORE)
    ).all() and 0 < scored_pdf.quarantine.mean() < 0.05
    assert (scored_pdf.placement[:100] == "CATCH_ALL").mean() < 0.1
