"""Normalization of user-entered text. Whitespace means space, tab, CR and LF."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower, nullif, regexp_replace, when

WHITE_SPACE = " \t\r\n"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_name(text: Column | str) -> Column:
    """Trim and collapse internal whitespace to single spaces; return null if the result is empty."""
    return nullif(regexp_replace(strip(text), f"[{WHITE_SPACE}]+", " "), lit(""))


def normalize_email(text: Column | str) -> Column:
    """Trim and lowercase; return null unless the result has exactly one @, text on both sides and no whitespace."""
    address = lower(strip(text))
    return when(address.rlike(rf"^[^@{WHITE_SPACE}]+@[^@{WHITE_SPACE}]+\z"), address)
