"""Test date, money and text functions against Python reference results. Edge-case strings are synthetic."""

import random
import re
from contextlib import suppress
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest

from tallyhouse.catalog import MONEY, TIMESTAMP
from tallyhouse.functions import dates, money, text
from tests.support.compare import collect_as_map
from tests.support.tables import create_df

CENT = Decimal("0.01")


def evaluate_expression(spark, expression, values, data_type="string") -> dict:
    df = create_df(spark, [(value,) for value in values], value=data_type)
    return collect_as_map(df.withColumn("result", expression), "value", "result")


def parse_with_strptime(date_string: str, formats) -> date | None:
    for date_format in formats:
        if re.fullmatch(re.sub("[yMd]", "[0-9]", date_format), date_string):
            pattern = (
                date_format.replace("yyyy", "%Y")
                .replace("MM", "%m")
                .replace("dd", "%d")
            )
            with suppress(ValueError):
                return datetime.strptime(date_string, pattern).date()
    return None


@pytest.mark.parametrize(
    "formats", [dates.ORDER_DATE_FORMATS, dates.PAYMENT_DATE_FORMATS]
)
def test_parse_date_uses_first_format_yielding_valid_date(spark, formats):
    date_parts = ("00", "1", "02", "04", "12", "13", "29", "30", "31", "32", "1T")
    date_strings = {
        date_string
        for year, a, b, sep1, sep2 in product(
            ("0000", "1900", "2024", "2025", "25"), date_parts, date_parts, "-/", "-/"
        )
        for date_string in (f"{year}{sep1}{a}{sep2}{b}", f"{a}{sep1}{b}{sep2}{year}")
    }
    expected = {
        date_string: parse_with_strptime(date_string, formats)
        for date_string in date_strings
    }
    assert (
        evaluate_expression(spark, dates.parse_date("value", formats), date_strings)
        == expected
    )


def test_parse_date_requires_full_match_after_trimming_spaces(spark):
    expected = {
        "  2025-03-04 ": date(2025, 3, 4),
        "07-Mar-2023": date(2023, 3, 7),
        **dict.fromkeys(
            [
                "07-MAR-2023",
                "30-Feb-2023",
                "2025-03-04\n",
                "\t2025-03-04",
                "2025-03-04 10:00",
            ]
        ),
        **dict.fromkeys(["٢٠٢٥-03-04", "", None]),
    }
    assert (
        evaluate_expression(
            spark, dates.parse_date("value", dates.SIGNUP_DATE_FORMATS), expected
        )
        == expected
    )


@pytest.mark.parametrize(
    "date_format", ["yyyy-MM", "yyyy-dd-dd", "yy-MM-dd", "yyyy-MM-dd HH"]
)
def test_parse_date_rejects_unsupported_format(spark, date_format):
    with pytest.raises(ValueError, match="unsupported"):
        dates.parse_date("value", [date_format])


def test_ceil_to_date_rounds_up_except_at_midnight(spark):
    expected = {
        datetime(2025, 3, 9): date(2025, 3, 9),
        datetime(2025, 3, 9, microsecond=1): date(2025, 3, 10),
    }
    assert (
        evaluate_expression(spark, dates.ceil_to_date("value"), expected, TIMESTAMP)
        == expected
    )


def test_parse_amount_rounds_to_cents_and_returns_null_for_invalid_input(spark):
    valid_amounts = {
        " 2,005.9 ": "2005.9",
        "12": "12",
        "0.005": "0.01",
        "-0.005": "-0.01",
        "1,5,0": "150",
        "007.104": "7.1",
    }
    invalid_amounts = [
        "$40",
        "1e3",
        "+5",
        ".5",
        "5.",
        "1 000",
        "12\n",
        "-",
        "NaN",
        "9" * 17,
        "",
        None,
    ]
    expected = {
        raw_amount: Decimal(amount) for raw_amount, amount in valid_amounts.items()
    } | dict.fromkeys(invalid_amounts)
    assert evaluate_expression(spark, money.parse_amount("value"), expected) == expected


def test_to_dollars_matches_decimal_division_with_half_up_rounding(spark):
    rng = random.Random(1)
    rates = ("0.8", "0.4", "0.08", "0.92", "1", "2", "3.6725", "83.17", "15873.2")
    exponents = [3, 6, 10, 14, 17] * 200
    cases = [
        (Decimal(rng.randint(-(10**exponent), 10**exponent)) / 100, rate)
        for rate in rates
        for exponent in exponents
    ]
    cases.append((Decimal("200000000000.01"), "2"))
    df = create_df(
        spark,
        [(i, amount, float(rate)) for i, (amount, rate) in enumerate(cases)],
        no="int",
        amount=MONEY,
        rate="double",
    )
    converted = collect_as_map(
        df.withColumn("usd", money.to_dollars("amount", "rate")), "no", "usd"
    )
    assert converted == {
        i: float((amount / Decimal(rate)).quantize(CENT, ROUND_HALF_UP))
        for i, (amount, rate) in enumerate(cases)
    }


def test_to_dollars_returns_null_for_null_amount_or_zero_rate(spark):
    df = create_df(spark, [(None, 2.0), (Decimal(5), 0.0)], amount=MONEY, rate="double")
    assert [
        usd for (usd,) in df.select(money.to_dollars("amount", "rate")).collect()
    ] == [None, None]


def test_sum_dollars_is_exact_and_defaults_to_zero(spark):
    df = create_df(spark, [(0.1,)] * 1000 + [(0.07,), (None,)], usd="double")
    assert df.agg(money.sum_dollars("usd")).first()[0] == 100.07
    assert df.filter("usd IS NULL").agg(money.sum_dollars("usd")).first()[0] == 0


def test_normalize_name_only_removes_extra_whitespace(spark):
    expected = {
        " Ada \t\r\n MOSS ": "Ada MOSS",
        "no\u00a0break": "no\u00a0break",
        " \n": None,
        None: None,
    }
    assert (
        evaluate_expression(spark, text.normalize_name("value"), expected) == expected
    )


def test_normalize_email_requires_single_at_sign_between_nonempty_parts(spark):
    expected = {
        " ÉVA@Example.com\n": "éva@example.com",
        **dict.fromkeys(["a@b@c", "@b", "a@", "a b@c", "", None]),
    }
    assert (
        evaluate_expression(spark, text.normalize_email("value"), expected) == expected
    )
