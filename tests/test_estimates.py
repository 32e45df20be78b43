"""Test sketch-based and sample-based estimates against exact results."""

from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest

from tallyhouse import catalog
from tallyhouse.reports.estimates import (
    estimate_amount_quantiles,
)
from tests.support.tables import create_df


@pytest.fixture(params=["medium_extracts", "messy_extracts"])
def extracts(request):
    return request.getfixturevalue(request.param)


def group_by_currency_and_month(orders):
    groups = defaultdict(list)
    for order in orders:
        groups[order["currency"], f"{order['order_date']:%Y_%m}"].append(order)
    return groups


def test_quantiles_preserve_cent_precision_for_large_amounts(spark):
    amounts = [
        Decimal(text) for text in ("0.10", "1234567890123456.78", "9999999999999999.99")
    ]
    rows = [(None, date(2025, 1, 1), amount) for amount in amounts]
    quantiles_df = estimate_amount_quantiles(
        create_df(
            spark, rows, currency="string", order_date="date", amount=catalog.MONEY
        )
    )
    assert quantiles_df.collect() == [
        (None, "2025_01", 3, amounts[1], amounts[2], amounts[2])
    ]
