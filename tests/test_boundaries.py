"""Test job boundary conditions on small synthetic inputs against hand-computed results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tallyhouse import catalog
from tallyhouse.jobs import discover_jobs
from tests.support.tables import write_extracts

YEAR_END = date(2025, 12, 31)
MAY_1 = date(2025, 5, 1)
ORDER_FIELDS = ("order_id", "customer_id", "order_date", "amount", "items")


@pytest.fixture
def rows_of_job(spark, tmp_path):
    """Return a function that appends rows to this test's extracts and runs a job. The first column is numbered from 1."""

    def build_extract(spec, rows, fields=None):
        sequence_column, *data_columns = spec.columns
        return {
            spec: [
                {sequence_column: row_no, **dict(zip(fields or data_columns, row))}
                for row_no, row in enumerate(rows, 1)
            ]
        }

    def run_job(name, orders=(), payments=(), customers=(("C1",),), versions=()):
        tables = {catalog.RAW_RATES: [], catalog.COUNTRY_ALIASES: []}
        tables |= build_extract(
            catalog.RAW_ORDERS, orders, ORDER_FIELDS
        ) | build_extract(catalog.RAW_PAYMENTS, payments)
        tables |= build_extract(catalog.RAW_CUSTOMERS, customers) | build_extract(
            catalog.RAW_PROFILES, versions
        )
        rows = discover_jobs()[name](spark, write_extracts(tmp_path, tables)).collect()
        assert len(rows) == len(set(rows))
        return set(rows)

    return run_job


def test_aging_bucket_upper_bound_is_inclusive(rows_of_job):
    amounts_by_age = {
        -1: 500,
        0: 1,
        30: 2,
        31: 4,
        60: 8,
        61: 16,
        90: 32,
        91: 64,
        200: 5,
    }
    orders = [
        (f"O{age}", "C1", str(YEAR_END - timedelta(age)), Decimal(amount))
        for age, amount in amounts_by_age.items()
    ]
    payments = [("O91", day, "card", "4") for day in ("2025-12-31", "2026-01-01", None)]
    payments += [("O200", "2025-12-01", "card", "50")]
    assert rows_of_job("receivables_aging", orders, payments) == {
        ("C1", None, 7, 3, 12, 48, 60, 123)
    }


def test_flags_duplicate_payment_within_three_days_of_previous(rows_of_job):
    payment_details = [
        (1, None, "1,200.5"),
        (4, None, "1200.50"),
        (8, None, "1200.5"),
        (8, None, "1200.5"),
    ]
    payment_details += [(8, "card", "1200.5")]
    payments = [
        ("O9", f"2025-05-0{day}", method, amount)
        for day, method, amount in payment_details
    ]
    payments += [(None, "2025-05-01", None, "1")] * 2
    assert rows_of_job("duplicate_payments", payments=payments) == {
        (2, "O9", date(2025, 5, 4), 1200.5, 1, 3),
        (4, "O9", date(2025, 5, 8), 1200.5, 3, 0),
    }


def test_first_matching_rule_determines_order_row_outcome(rows_of_job):
    order_date = str(MAY_1)
    orders = [(None,), ("O1", None), ("O1", "C1", "2025-02-29")]
    orders += [
        ("O1", "c1", order_date),
        ("O1", "C1", order_date),
        ("O2", "C1", order_date),
    ]
    assert rows_of_job("order_row_outcomes", orders) == {
        (1, None, "NO_ORDER_ID", None),
        (2, "O1", "NO_CUSTOMER_ID", None),
        (3, "O1", "BAD_DATE", None),
        (4, "O1", "UNKNOWN_CUSTOMER", None),
        (5, "O1", "DUPLICATE", 4),
        (6, "O2", "LOADED", None),
    }


def test_spike_must_exceed_ten_times_median(rows_of_job):
    amounts = ["10", "10", "0", "10", "100", "100.01"]
    orders = [
        (f"O{order_no}", "C1", str(MAY_1), Decimal(amount))
        for order_no, amount in enumerate(amounts)
    ]
    assert rows_of_job("order_amount_spikes", orders) == {
        ("O5", "C1", None, MAY_1, Decimal("100.01"), 10)
    }


def test_null_item_is_listed_but_excluded_from_revenue_and_total_checks(rows_of_job):
    item = {"sku": "A", "qty": 2, "unit_price": 0.125}
    baskets = [
        ("0.26", [item]),
        ("0.25", [item]),
        ("9", [item, None, item]),
        ("9", []),
        ("9", None),
    ]
    orders = [
        (f"O{order_no}", "C1", str(MAY_1), Decimal(amount), items)
        for order_no, (amount, items) in enumerate(baskets, 1)
    ]
    mismatch = (2, "O2", Decimal("0.25"), 1, Decimal("0.26"), Decimal("-0.01"))
    assert rows_of_job("order_total_mismatches", orders) == {mismatch}
    assert rows_of_job("sku_monthly_revenue", customers=()) == {
        ("2025_05", "A", 8, 3, 1, 1)
    }
    complete_items = {
        (*line, MAY_1, None, "A", 2, 0.125, 0.25)
        for line in [("O1", 1), ("O2", 1), ("O3", 1), ("O3", 3)]
    }
    assert rows_of_job("order_items", customers=()) == complete_items | {
        ("O3", 2, MAY_1, None, None, None, None, None)
    }


def test_cohort_uses_calendar_months_and_includes_customers_without_orders(rows_of_job):
    signup_dates = {"C1": "2024-12-31", "C2": "01-Dec-2024", "C3": "never"}
    customers = [
        (customer_id, None, None, None, day)
        for customer_id, day in signup_dates.items()
    ]
    order_dates = ["2024-11-30", "2024-12-01", "2025-01-01", "2025-01-31"]
    orders = [
        (f"{customer_id} {day}", customer_id, day)
        for day in order_dates
        for customer_id in ("C1", "C3")
    ]
    expected = {("2024_12", 0, 2, 1, 0.5), ("2024_12", 1, 2, 1, 0.5)}
    assert (
        rows_of_job("signup_cohort_retention", orders, customers=customers) == expected
    )


def test_primary_and_foreign_key_checks_ignore_null_keys(rows_of_job):
    customers = [("C1",), ("C1",), (None, "Ada"), (None, "Ada")]
    orders = [
        ("O1", "C1 ", None, None, []),
        ("O1", "C1 ", None, None, None),
        (None, None),
        (None, "C1"),
    ]
    expected_duplicates = {("raw_customers", "C1", 2, 1), ("raw_orders", "O1", 2, 2)}
    assert (
        rows_of_job(
            "check_primary_keys", orders, [("O1",), ("o1",), (None,)], customers
        )
        == expected_duplicates
    )
    assert rows_of_job("check_foreign_keys", customers=()) == {
        ("raw_orders", "C1 ", 2),
        ("raw_payments", "o1", 1),
    }
