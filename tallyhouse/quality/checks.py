"""Integrity checks on the raw extracts. Each reports every violation instead of stopping at the first."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tallyhouse import catalog
from tallyhouse.catalog import MONEY_TOTAL, TableSpec
from tallyhouse.operators.constraints import find_missing_parents
from tallyhouse.operators.parsing import add_pushdown_barrier
from tallyhouse.rules import orders, payments, profiles
from tallyhouse.sources.extracts import Extracts

NATURAL_KEYS = {
    catalog.RAW_CUSTOMERS: ("customer_id",),
    catalog.RAW_ORDERS: ("order_id",),
    catalog.RAW_RATES: ("rate_date", "base_currency", "quote_currency"),
}
# (child table, foreign key column, parent table)
FOREIGN_KEYS = (
    (catalog.RAW_ORDERS, "customer_id", catalog.RAW_CUSTOMERS),
    (catalog.RAW_PROFILES, "customer_id", catalog.RAW_CUSTOMERS),
    (catalog.RAW_PAYMENTS, "order_id", catalog.RAW_ORDERS),
)


def _with_table_name(spec: TableSpec, violations: DataFrame) -> DataFrame:
    return violations.select(lit(spec.name).alias("table_name"), "*")


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its row count and number of distinct payloads.

    Grouping by payload first spreads a hot key across partitions and collapses exact duplicates before the shuffle.
    """
    payloads = df.dropna(subset=list(key_columns)).drop(
        *catalog.ARRIVAL_FIELDS, *catalog.INGESTION_FIELDS
    )
    variants = payloads.groupBy(*payloads.columns).count()
    per_key = variants.groupBy(*key_columns).agg(
        F.sum("count").alias("row_count"), count("*").alias("variant_count")
    )
    key_value = concat_ws(
        "|", *(col(name).cast("string") for name in key_columns)
    ).alias("key_value")
    return per_key.filter("row_count > 1").select(
        key_value, "row_count", "variant_count"
    )


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report duplicate customer, order and rate keys, and whether their rows conflict."""
    extracts = Extracts(spark, source_dir)
    violations = (
        _with_table_name(spec, find_duplicate_keys(extracts.read(spec), key))
        for spec, key in NATURAL_KEYS.items()
    )
    return reduce(DataFrame.union, violations)


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report referenced customer and order ids that have no parent row, using the raw key values."""
    extracts = Extracts(spark, source_dir)
    violations = (
        _with_table_name(
            child,
            find_missing_parents(extracts.read(child), extracts.read(parent), key),
        )
        for child, key, parent in FOREIGN_KEYS
    )
    return reduce(DataFrame.union, violations).toDF(
        "table_name", "missing_key", "row_count"
    )


def find_invalid_cells(
    df: DataFrame, required_columns: Sequence[str], parsers: Mapping[str, Column]
) -> DataFrame:
    """Return the cells that are null in a required column, or are non-null but fail to parse."""

    def build_violation(name: str, issue: str, is_invalid: Column) -> Column:
        cell = struct(
            lit(name).alias("column_name"),
            lit(issue).alias("issue"),
            col(name).alias("raw_value"),
        )
        return when(is_invalid, cell)

    violations = [
        build_violation(name, "NULL", isnull(name)) for name in required_columns
    ]
    violations += [
        build_violation(name, "UNREADABLE", isnotnull(name) & parsed.isNull())
        for name, parsed in parsers.items()
    ]
    cells = df.select("arrival_no", explode(array(*violations)).alias("cell"))
    return cells.filter("cell IS NOT NULL").select("arrival_no", "cell.*")


def check_nulls_and_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report raw cells that are null in a required column or cannot be parsed as their declared type."""
    extracts = Extracts(spark, source_dir)
    expectations = {
        catalog.RAW_CUSTOMERS: (["customer_id"], {}),
        catalog.RAW_ORDERS: (
            list(orders.REQUIRED_COLUMN_ISSUES),
            {"order_date": orders.order_date()},
        ),
        catalog.RAW_PAYMENTS: (
            ["order_id"],
            {
                "payment_date": payments.payment_date(),
                "paid_amount": payments.paid_amount(),
            },
        ),
    }
    violations = (
        _with_table_name(spec, find_invalid_cells(extracts.read(spec), *rules))
        for spec, rules in expectations.items()
    )
    return reduce(DataFrame.union, violations)


def find_invalid_histories(versions: DataFrame) -> DataFrame:
    """Return the customers whose repaired SCD2 history is still invalid.

    Checks for missing start dates, open-ended versions with a successor, gaps, inverted intervals
    and a current version count other than one.
    """
    violation_conditions = {
        "undated_count": "effective_from IS NULL",
        "open_early_count": "effective_to IS NULL AND next_effective_from IS NOT NULL",
        "gap_count": "effective_to < next_effective_from",
        "inverted_count": "effective_to < effective_from",
    }
    counts = versions.groupBy("customer_id").agg(
        count("*").alias("version_count"),
        count_if("is_current").alias("current_count"),
        *(
            count_if(expr(condition)).alias(name)
            for name, condition in violation_conditions.items()
        ),
    )
    return counts.filter(
        f"current_count != 1 OR {' + '.join(violation_conditions)} > 0"
    )


def check_profile_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report customers whose history would still duplicate or miss orders after overlaps are truncated."""
    raw_versions = Extracts(spark, source_dir).read(catalog.RAW_PROFILES)
    return find_invalid_histories(
        profiles.truncate_overlaps(profiles.with_next_start(raw_versions))
    )


def order_total_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report raw order rows whose amount differs from their item total, with prices rounded to the cent.

    A row is skipped if any item lacks a quantity or a finite price, because its total is null.
    """
    line_total = f"item.qty * try_cast(item.unit_price AS {MONEY_TOTAL})"
    zero = f"CAST(0 AS {MONEY_TOTAL})"
    items_total = f"aggregate(items, {zero}, (total, item) -> try_cast(total + {line_total} AS {MONEY_TOTAL}))"
    orders_with_items = (
        Extracts(spark, source_dir).read(catalog.RAW_ORDERS).filter("size(items) > 0")
    )
    totals = orders_with_items.selectExpr(
        "arrival_no",
        "order_id",
        "amount",
        "size(items) AS item_count",
        f"{items_total} AS items_total",
    )
    mismatches = add_pushdown_barrier(totals, "items_total").filter(
        "amount != items_total"
    )
    return mismatches.withColumn(
        "difference", (col("amount") - col("items_total")).cast(MONEY_TOTAL)
    )
