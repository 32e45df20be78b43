"""Tests for business rules, using small inputs and hand-calculated expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse import catalog
from tallyhouse.catalog import MONEY, TIMESTAMP
from tallyhouse.rules import customers, orders, payments, profiles, rates, star
from tests.support.compare import collect_column, collect_as_map, collect_rows
from tests.support.tables import create_df


def day(number: int) -> date:
    return date(2025, 1, number)


def midnight(number: int | None) -> datetime | None:
    return number and datetime(2025, 1, number)


def make_quotes(spark, *rows):
    """Build USD exchange rate quotes from (day, currency, rate[, source]) tuples."""
    return create_df(
        spark,
        [(day(number), "USD", *rest) for number, *rest in rows],
        **catalog.RATE_FIELDS
    )


def make_profile_history(spark, *rows):
    """Build one customer's profile history from (start day, end day, risk score) tuples."""
    versions = [
        (i, "C1", midnight(start), midnight(end), score)
        for i, (start, end, score) in enumerate(rows)
    ]
    columns = {
        "effective_from": TIMESTAMP,
        "effective_to": TIMESTAMP,
        "risk_score": "int",
    }
    return create_df(
        spark, versions, profile_id="bigint", customer_id="string", **columns
    )


def test_customer_deduplication_keeps_first_row_even_if_later_row_is_more_complete(
    spark,
):
    rows = [
        (1,),
        (2, None, "no id"),
        (3, None, "no id again"),
        (5, "C1", "full", "a@example.com"),
        (4, "C1"),
    ]
    deduplicated_df = customers.deduplicate_customers(
        create_df(spark, rows, **catalog.RAW_CUSTOMERS.columns)
    )
    assert sorted(collect_column(deduplicated_df, "arrival_no")) == [2, 4]


def test_orders_are_deduplicated_after_validation_and_before_customer_check(spark):
    rows = [(1, "O1", "C1", "junk"), (2, "O1", "C1", "03/04/2025")]
    rows += [(3, "O2", "C9", "2025-01-01"), (4, "O2", "C1", "2025-01-01")]
    valid_df = orders.filter_usable_orders(
        create_df(spark, rows, **catalog.RAW_ORDERS.columns)
    )
    loadable_df = orders.select_loadable_orders(
        valid_df, create_df(spark, [("C1",)], customer_id="string")
    )
    assert collect_as_map(loadable_df, "arrival_no", "order_date") == {
        2: date(2025, 3, 4)
    }


def test_payment_aggregation_uses_parsed_amounts_and_dates(spark):
    rows = [
        (1, "O1", "23/11/2025", None, "1,500.75"),
        (2, "O1", "2025-12-01", None, "27.34"),
    ]
    rows += [(3, "O2", "?", None, "?")]
    totals_df = payments.aggregate_by_order(
        payments.parse_payments(create_df(spark, rows, **catalog.RAW_PAYMENTS.columns))
    )
    assert sorted(totals_df.collect()) == [
        ("O1", Decimal("1528.09"), date(2025, 12, 1), 2),
        ("O2", None, None, 1),
    ]


@pytest.mark.parametrize(
    ("rate", "is_spike"),
    [(1.5, False), (1.51, True), (0.5, False), (0.49, True), (None, False)],
)
def test_rate_is_spike_when_more_than_50_percent_from_median(spark, rate, is_spike):
    spikes_df = rates.detect_spikes(
        make_quotes(spark, (1, "EUR", 1.0), (2, "EUR", 1.0), (20, "EUR", rate))
    )
    assert collect_as_map(spikes_df, "rate_date", "rolling_median") == (
        {day(20): 1.0} if is_spike else {}
    )


def test_daily_rates_prefer_primary_source_and_impute_spikes_and_gaps(spark):
    quotes_df = make_quotes(
        spark,
        (2, "EUR", 0.7, "API_SECONDARY"),
        (2, "EUR", 0.9, "API_PRIMARY"),
        (3, "EUR", 9.0, "MANUAL"),
        (5, "EUR", 0.92, "MANUAL"),
        (1, "XTS", float("nan"), "MANUAL"),
    )
    sorted_df = rates.build_daily_rates(quotes_df).orderBy(
        "quote_currency", "rate_date"
    )
    daily_rates = sorted_df.select("fx_rate", "source", "rate_kind").collect()
    assert daily_rates[:5] == [
        (0.9, "IMPUTED", "GAP_FILLED"),
        (0.9, "API_PRIMARY", "QUOTED"),
        (0.9, "MANUAL", "SPIKE_REPLACED"),
        (0.9, "IMPUTED", "GAP_FILLED"),
        (0.92, "MANUAL", "QUOTED"),
    ]
    assert [row.fx_rate for row in daily_rates[5:]] == [None] * 5


def test_version_is_truncated_only_if_it_ends_after_next_start(spark):
    versions_df = profiles.with_next_start(
        make_profile_history(
            spark, (1, 9, 0), (5, 7, 0), (7, None, 0), (10, 20, 0), (None, 2, 0)
        )
    )
    assert collect_column(profiles.find_overlaps(versions_df), "profile_id") == [0]
    end_times = collect_as_map(
        profiles.truncate_overlaps(versions_df), "profile_id", "effective_to"
    )
    assert end_times == dict(enumerate(map(midnight, [5, 7, None, 20, 2])))


def test_highest_risk_includes_open_ended_versions(spark):
    versions_df = make_profile_history(
        spark, (2, None, 50), (3, 4, 90), (5, 9, 10), (6, 1, 99), (7, None, 60)
    )
    daily_orders = [(i, "C1", day(i)) for i in range(1, 9)]
    orders_df = create_df(
        spark, daily_orders, order_id="int", customer_id="string", order_date="date"
    )
    scores = collect_as_map(
        profiles.with_highest_risk(orders_df, versions_df), "order_id", "risk_score"
    )
    assert scores == {1: None, 2: 50, 3: 90, 4: 50, 5: 50, 6: 50, 7: 60, 8: 60}


def mart(spark, fact_rows, payment_totals):
    columns = {
        "order_date": "date",
        "amount": MONEY,
        "amount_usd": "double",
        "segment": "string",
        "risk_score": "int",
    }
    fact_df = create_df(spark, fact_rows, order_id="string", **columns)
    totals_df = create_df(
        spark,
        payment_totals,
        order_id="string",
        total_paid_amount=MONEY,
        payment_count="bigint",
    )
    return star.daily_metrics(
        star.segment_totals(star.with_payment_totals(fact_df, totals_df))
    )


def test_mart_clips_overpayments_and_counts_only_scores_above_80_as_high_risk(spark):
    fact_rows = [
        ("overpaid", day(1), 100, 50.0, "B", 99),
        ("part paid", day(1), 100, 50.0, "A", 81),
        ("unpaid", day(1), 7, 500.0, None, 80),
        ("no amount", day(2), None, None, None, 99),
    ]
    assert sorted(
        mart(spark, fact_rows, [("overpaid", 120, 1), ("part paid", 30, 2)]).collect()
    ) == [
        (day(1), 207, 600.0, 150, 77, 70, "A"),
        (day(2), 0, 0.0, 0, 0, 0, "N/A"),
    ]


def test_mart_is_empty_without_matching_payments(spark):
    assert (
        collect_rows(
            mart(spark, [("O1", day(1), 100, 100.0)], [("unknown order", 5, 1)])
        )
        == []
    )
