"""Parsing of user-entered dates, and date arithmetic that is independent of the session time zone."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    col,
    concat,
    date_add,
    expr,
    lit,
    lpad,
    month,
    when,
    year,
)

# Accepted date formats for each source, in priority order.
ORDER_DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "MM-dd-yyyy",
    "dd-MM-yyyy",
    "MM/dd/yyyy",
    "dd/MM/yyyy",
)
PAYMENT_DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy")
SIGNUP_DATE_FORMATS = (*ORDER_DATE_FORMATS, "dd-MMM-yyyy")

MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MMM": f"(?:{'|'.join(MONTH_NAMES)})",
    "MM": "(?:0[1-9]|1[0-2])",
    "dd": "(?:0[1-9]|[12][0-9]|3[01])",
}
_SUPPORTED_FORMAT = re.compile(
    r"(yyyy|MMM|MM|dd)([-/. ]?)(yyyy|MMM|MM|dd)([-/. ]?)(yyyy|MMM|MM|dd)"
)


def parse_date(col_name: str, formats: Sequence[str]) -> Column:
    """Parse a string with the first format that fully matches and yields a valid date, or return null.

    Leading and trailing spaces are ignored. A format consists of `yyyy`, `MM` or `MMM`, and `dd`,
    optionally separated by a dash, slash, dot or space. Unlike `try_to_date`, a non-matching format
    costs one regex check instead of a thrown and caught exception.
    """
    text_sql = f"trim(`{col_name}`)"
    return expr(
        f"coalesce({', '.join(_build_parse_sql(text_sql, date_format) for date_format in formats)})"
    )


def _build_parse_sql(text_sql: str, date_format: str) -> str:
    """Build SQL that parses `text_sql` in a fixed-width format by rearranging its fields into ISO order."""
    format_match = _SUPPORTED_FORMAT.fullmatch(date_format)
    if format_match is None or {field[0] for field in format_match.groups()[::2]} != {
        "y",
        "M",
        "d",
    }:
        raise ValueError(f"unsupported date format: {date_format!r}")

    def extract_field(name: str) -> str:
        return f"substring({text_sql}, {date_format.index(name) + 1}, {len(name)})"

    pattern = "".join(
        _FIELD_PATTERNS.get(part, re.escape(part)) for part in format_match.groups()
    )
    month_sql = (
        f"string(find_in_set({extract_field('MMM')}, '{','.join(MONTH_NAMES)}'))"
        if "MMM" in date_format
        else extract_field("MM")
    )
    iso_sql = (
        text_sql
        if date_format == "yyyy-MM-dd"
        else f"concat_ws('-', {extract_field('yyyy')}, {month_sql}, {extract_field('dd')})"
    )
    return rf"CASE WHEN {text_sql} RLIKE r'^{pattern}\z' THEN try_cast({iso_sql} AS date) END"


def month_key(date_col: Column | str) -> Column:
    """Format a date or timestamp as `yyyy_MM`, the fact table's partition key format."""
    return concat(lpad(year(date_col), 4, "0"), lit("_"), lpad(month(date_col), 2, "0"))


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since year 0, so that differences are in calendar months."""
    return year(date_col) * 12 + month(date_col) - 1


def month_start(month_index: Column | str) -> Column:
    """Return the first day of the month for a `month_number` value."""
    return add_months(lit(date(1970, 1, 1)), _to_column(month_index) - 1970 * 12)


def ceil_to_date(timestamp: Column | str) -> Column:
    """Round a timestamp up to a date. A timestamp at exactly 00:00 keeps its own date."""
    day = _to_column(timestamp).cast("date")
    return when(day.cast("timestamp_ntz") == _to_column(timestamp), day).otherwise(
        date_add(day, 1)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the wall-clock seconds between two `timestamp_ntz` values, with microsecond precision."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18,6)")


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Build a `timestamp_ntz` literal; plain `lit` would interpret the value in the local time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
