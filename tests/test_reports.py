"""Tests comparing reports with hand-calculated results on a small synthetic shop dataset.

The dataset covers two orders on the same day, an order with a null amount, one with a null currency, a
prepayment, a refund, an unparseable date, a profile version starting at midnight and a tie in the audit log.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tallyhouse import catalog
from tallyhouse.jobs import discover_jobs
from tests.support.tables import write_extracts

JAN_29, JAN_30, JAN_31, FEB_1 = (
    date(2025, 1, 29) + timedelta(days) for days in range(4)
)
START, TEN_LATER, THIRTY_LATER = (
    datetime(2025, 3, 1, second=second) for second in (0, 10, 30)
)

SHOP_TABLES = {
    catalog.RAW_CUSTOMERS: [(1, "C1", "Ada", None, " De"), (2, "C2")],
    catalog.COUNTRY_ALIASES: [("de", "DE")],
    catalog.RAW_ORDERS: [
        (1, "O1", "C1", "2025-01-30", Decimal(100), "EUR"),
        (2, "O2", "C1", "30/01/2025", Decimal(50), "EUR"),
        (3, "O3", "C1", "02/01/2025", None, "EUR"),
        (4, "O4", "C2", "2025-02-01", Decimal(30), None),
    ],
    catalog.RAW_PAYMENTS: [
        (1, "O2", "2025-01-29", "card", "50"),
        (2, "O1", "2025-01-30", "card", "100"),
        (3, "O1", "01/02/2025", "card", "-20"),
        (4, "O3", "2025-02-01", "card", "10"),
        (5, "O4", "some day", "card", "30"),
    ],
    catalog.RAW_RATES: [
        (JAN_30, "USD", "EUR", 0.8, "API_PRIMARY"),
        (FEB_1, "USD", "EUR", 1.0, "API_PRIMARY"),
    ],
    catalog.RAW_PROFILES: [
        (
            1,
            "C1",
            "Retail",
            "VERIFIED",
            80,
            "DE",
            datetime(2024, 12, 15, 23),
            datetime(2025, 1, 10, 12),
        ),
        (
            2,
            "C1",
            "Retail",
            "VERIFIED",
            81,
            "DE",
            datetime(2025, 1, 10, 12),
            datetime(2025, 2, 1),
        ),
        (
            3,
            "C1",
            "VIP",
            "VERIFIED",
            None,
            "DE",
            datetime(2025, 2, 1),
            datetime(2025, 3, 1),
        ),
        (4, "C1", "Gold", "VERIFIED", 99, "DE"),
    ],
    catalog.JOB_LOGS: [
        (1, "a", "ingest_data", "SUCCESS", START, START),
        (2, "a", "clean_data", "FAILED", START, TEN_LATER),
        (3, "a", "clean_data", "FAILED", START, TEN_LATER),
        (4, "a", "clean_data", "SUCCESS", START, TEN_LATER),
        (5, "b", "ingest_data", "FAILED", START, START),
        (6, "b", "clean_data", "SUCCESS", START, THIRTY_LATER),
        (7, "manual_run", "clean_data", "FAILED", START, START),
    ],
}
EXPECTED = {
    "allocate_payments_oldest_first": [
        (1, "O1", "C1", "EUR", 50),
        (2, "O1", "C1", "EUR", 50),
        (2, "O2", "C1", "EUR", 50),
    ],
    "customer_statement": [
        ("PAYMENT", 1, "C1", "EUR", JAN_29, "O2", -50, -50),
        ("ORDER", 1, "C1", "EUR", JAN_30, "O1", 100, 50),
        ("ORDER", 2, "C1", "EUR", JAN_30, "O2", 50, 100),
        ("PAYMENT", 2, "C1", "EUR", JAN_30, "O1", -100, 0),
        ("PAYMENT", 3, "C1", "EUR", FEB_1, "O1", 20, 20),
        ("PAYMENT", 4, "C1", "EUR", FEB_1, "O3", -10, 10),
        ("ORDER", 4, "C2", None, FEB_1, "O4", 30, 30),
    ],
    "days_to_settle": [
        ("O1", JAN_30, JAN_30, JAN_30, 0),
        ("O2", JAN_30, JAN_29, JAN_29, -1),
        ("O4", FEB_1, None, None, None),
    ],
    "daily_open_receivables": [
        ("EUR", JAN_29, 0, 50, -50),
        ("EUR", JAN_30, 150, 100, 0),
        ("EUR", JAN_31, 0, 0, 0),
        ("EUR", FEB_1, 0, -20, 20),
    ],
    "fx_gain_loss": [
        ("EUR", "2025_01", 1, 125, 125, 0),
        ("EUR", "2025_02", 2, -15, -10, 5),
    ],
    "month_end_risk_snapshot": [
        (date(2025, 1, 1), "Retail", "VERIFIED", 1, 0, 80),
        (FEB_1, "VIP", "VERIFIED", 1, 0, None),
    ],
    "segment_migration": [("2025_02", "Retail", "VIP", 1, 1, 48)],
    "revenue_rollup": [
        (3, "2025_01", "DE", "Retail", 2, 1, 187.5),
        (3, "2025_02", "DE", "VIP", 1, 1, 0),
        (3, "2025_02", None, None, 1, 1, 30),
        (2, "2025_01", "DE", None, 2, 1, 187.5),
        (2, "2025_02", "DE", None, 1, 1, 0),
        (2, "2025_02", None, None, 1, 1, 30),
        (1, "2025_01", None, None, 2, 1, 187.5),
        (1, "2025_02", None, None, 2, 2, 30),
        (0, None, None, None, 4, 2, 217.5),
    ],
    "order_exposure": [
        ("O1", "C1", "EUR", 100, 80, 20, 81, 20),
        ("O2", "C1", "EUR", 50, 50, 0, 81, 0),
        ("O3", "C1", "EUR", None, 10, None, None, 0),
        ("O4", "C2", None, 30, 30, 0, None, 0),
    ],
    "daily_segment_revenue": [(JAN_30, "Retail", 2, 187.5, 1), (FEB_1, "VIP", 1, 0, 1)],
    "top_customers_by_month": [
        ("2025_01", 1, "C1", "Ada", 2, 187.5, 1),
        ("2025_02", 1, "C2", None, 1, 30, 1),
        ("2025_02", 2, "C1", "Ada", 1, 0, 0),
    ],
    "customer_value_summary": [
        ("C1", 3, JAN_30, FEB_1, 334, 187.5, 1),
        ("C2", 1, FEB_1, FEB_1, 334, 30, 0),
    ],
    "fx_rate_coverage": [
        ("2025_01", "EUR", "QUOTED", 2, 150),
        ("2025_02", "EUR", "QUOTED", 1, 0),
        ("2025_02", None, "DEFAULTED", 1, 30),
    ],
    "run_restart_points": [
        ("a", "load_oltp", "NOT_LOGGED", 2, TEN_LATER),
        ("b", "ingest_data", "FAILED", 1, THIRTY_LATER),
    ],
    "task_reliability": [
        ("2025_03", "ingest_data", 2, 1, 1, None),
        ("2025_03", "clean_data", 3, 1, 1, 15),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(spark, tmp_path, name):
    tables = {
        spec: [dict(zip(spec.columns, row)) for row in rows]
        for spec, rows in SHOP_TABLES.items()
    }
    rows = discover_jobs()[name](spark, write_extracts(tmp_path, tables)).collect()
    assert set(rows) == set(EXPECTED[name]) and len(rows) == len(EXPECTED[name])
