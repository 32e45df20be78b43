"""Customer deduplication, id lookups and normalization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnotnull, lower

from tallyhouse.catalog import CUSTOMER_FIELDS
from tallyhouse.functions.dates import SIGNUP_DATE_FORMATS, parse_date
from tallyhouse.functions.text import strip, normalize_email, normalize_name
from tallyhouse.operators.dedupe import keep_first
from tallyhouse.operators.joins import HotKeys, lookup_join


def deduplicate_customers(raw: DataFrame) -> DataFrame:
    """Keep the first non-empty row per id by arrival order, unchanged. Null ids are treated as a single key."""
    non_empty = raw.filter(coalesce(*CUSTOMER_FIELDS).isNotNull())
    return keep_first(non_empty, ["customer_id"], ["arrival_no"])


def distinct_ids(customers: DataFrame) -> DataFrame:
    """Return the distinct non-null `customer_id` values."""
    return customers.select("customer_id").filter("customer_id IS NOT NULL").distinct()


def filter_known_customers(
    df: DataFrame, customer_ids: DataFrame, row_id: Sequence[str]
) -> DataFrame:
    """Keep rows whose `customer_id` is in `customer_ids`, which must not contain duplicates."""
    return lookup_join(
        df, customer_ids.select("customer_id"), ["customer_id"], "left_semi", row_id
    )


def flag_known_customers(
    df: DataFrame,
    customer_ids: DataFrame,
    row_id: Sequence[str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add `is_known`, true if the row's `customer_id` is in `customer_ids`."""
    known_ids = customer_ids.selectExpr("customer_id", "true AS is_known")
    flagged = lookup_join(df, known_ids, ["customer_id"], "left", row_id, hot=hot)
    return flagged.withColumn("is_known", isnotnull("is_known"))


def normalize_customers(customers: DataFrame) -> DataFrame:
    """Drop customers with a null id, and normalize name, email, country and signup date."""
    return customers.filter("customer_id IS NOT NULL").select(
        "customer_id",
        normalize_name("name").alias("name"),
        normalize_email("email").alias("email"),
        lower(strip("country")).alias("spelling"),
        parse_date("signup_date", SIGNUP_DATE_FORMATS).alias("signup_date"),
    )


def standardize_with_country_code(
    customers: DataFrame, country_aliases: DataFrame
) -> DataFrame:
    """Normalize customers and look up their ISO country code, which is null if no alias matches."""
    joined = lookup_join(
        normalize_customers(customers),
        country_aliases,
        ["spelling"],
        "left",
        row_id=["customer_id"],
    )
    return joined.select("customer_id", "name", "email", "country_iso2", "signup_date")
