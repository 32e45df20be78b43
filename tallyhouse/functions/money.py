"""Parsing, currency conversion and aggregation of monetary amounts, exact to the cent.

Amounts in an order's original currency are decimals. USD values are doubles rounded to whole cents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, replace, rint, trim, when

from tallyhouse.catalog import MONEY, MONEY_TOTAL

PLAIN_NUMBER = r"^-?[0-9]+(?:\.[0-9]+)?\z"

# Conservative upper bound on the relative error of double-precision division.
_DOUBLE_TOLERANCE = 1e-14
_RATE_DECIMAL_TYPE = "decimal(26,16)"


def parse_plain_number(text: Column) -> Column:
    """Parse digits with an optional minus sign and fractional part as `MONEY`; return null otherwise."""
    return when(text.rlike(PLAIN_NUMBER), text.try_cast(MONEY))


def parse_amount(col_name: str) -> Column:
    """Parse a user-entered amount such as ' 2,005.9', rounding half away from zero to the cent; null if invalid."""
    return parse_plain_number(replace(trim(col_name), lit(",")))


def to_dollars(amount_col: str, rate_col: str) -> Column:
    """Convert to USD at a rate quoted per dollar, rounding half away from zero to the cent.

    Returns null if the amount is null or the rate is 0. Double arithmetic is several times faster than
    decimal, so decimal is used only when the quotient is within floating-point error of a half cent.
    """
    cents_sql = f"try_divide(double(`{amount_col}`) * 100, `{rate_col}`)"
    decimal_rate = f"try_cast(abs(`{rate_col}`) AS {_RATE_DECIMAL_TYPE})"
    dividend = f"(abs(`{amount_col}`) * 200 + {decimal_rate})"
    divisor = f"({decimal_rate} * 2)"
    exact_dollars = f"signum({cents_sql}) * double(try_divide({dividend} - try_mod({dividend}, {divisor}), {divisor} * 100))"
    is_near_half = f"0.5D - abs({cents_sql} - rint({cents_sql})) <= abs({cents_sql}) * {_DOUBLE_TOLERANCE!r}D"
    # Adding zero normalizes -0.0 to 0.0.
    return expr(
        f"coalesce(if({is_near_half}, {exact_dollars}, NULL), rint({cents_sql}) / 100) + 0D"
    )


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def sum_dollars(dollars: Column | str) -> Column:
    """Return the sum of the non-null USD values, or 0 if there are none.

    Values are summed as whole cents, so the result is exact and order-independent as long as a
    double can represent the total to the cent.
    """
    return coalesce(F.sum(cents(dollars)), lit(0.0)) / 100


def cents(dollars: Column | str) -> Column:
    """Convert a USD value to a whole number of cents."""
    return rint((col(dollars) if isinstance(dollars, str) else dollars) * 100)


def is_finite(value: Column | str) -> Column:
    """Check that a double is neither NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")
