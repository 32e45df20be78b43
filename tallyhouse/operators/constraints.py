"""Primary-key, not-null and foreign-key checks, which Parquet cannot enforce by itself."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from tallyhouse.catalog import TableSpec

Tables = Mapping[TableSpec, DataFrame]


class ConstraintViolation(Exception):
    """Raised when a stored table violates one of its declared constraints."""


def find_missing_parents(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the non-null `key` values missing from the parent, with their `row_count` in the child.

    Both sides are counted in one aggregation, so a hot key shuffles only one row per input partition.
    """
    all_keys = child.selectExpr(key, "true AS is_child").union(
        parent.selectExpr(key, "false AS is_child")
    )
    grouped = all_keys.filter(isnotnull(key)).groupBy(key)
    counts = grouped.agg(
        F.count("*").alias("row_count"), bool_and("is_child").alias("lacks_parent")
    )
    return counts.filter("lacks_parent").drop("lacks_parent")


def validate(tables: Tables, parents: Tables | None = None) -> None:
    """Check all constraints on `tables` and raise `ConstraintViolation` listing any that are violated.

    `parents` supplies referenced parent tables that are not themselves being validated.
    """
    all_tables = {**(parents or {}), **tables}
    violation_dfs = [df for spec in tables for df in _find_violations(spec, all_tables)]
    if (
        violations := reduce(DataFrame.union, violation_dfs)
        .groupBy("broken")
        .sum("times")
        .collect()
    ):
        raise ConstraintViolation(
            "; ".join(
                f"{constraint} ({count} times)"
                for constraint, count in sorted(violations)
            )
        )


def _find_violations(spec: TableSpec, tables: Tables) -> Iterator[DataFrame]:
    """Yield (`broken`, `times`) DataFrames; `times` sums to each constraint's invalid keys, nulls or missing parents."""

    def label_violations(violations: DataFrame, constraint: str) -> DataFrame:
        return violations.select(lit(f"{spec.name}: {constraint}"), lit(1))

    def check_not_null(name: str) -> Column:
        return when(isnull(name), f"{spec.name}: {name} is null")

    def explode_violations(*checks: Column) -> Column:
        return explode(array_compact(array(*checks))).alias("broken")

    df = tables[spec]
    # A single aggregation detects both duplicate and null keys.
    key_counts = df.groupBy(*spec.key).agg(F.count("*").alias("_rows"))
    is_key_complete = expr(" AND ".join(f"`{name}` IS NOT NULL" for name in spec.key))
    unique_check = when(
        is_key_complete & (col("_rows") > 1),
        f"{spec.name}: {', '.join(spec.key)} is not unique",
    )
    key_violations = explode_violations(
        unique_check,
        *(check_not_null(name) for name in spec.required if name in spec.key),
    )
    yield key_counts.select(
        key_violations, when(is_key_complete, 1).otherwise(col("_rows")).alias("times")
    )
    if non_key_cols := [name for name in spec.required if name not in spec.key]:
        # Parquet null-count statistics can answer this filter without scanning the columns.
        with_nulls = df.filter(
            " OR ".join(f"`{name}` IS NULL" for name in non_key_cols)
        )
        yield with_nulls.select(
            explode_violations(*map(check_not_null, non_key_cols)), lit(1)
        )
    for column, parent in spec.parents.items():
        yield label_violations(
            find_missing_parents(df, tables[parent], column),
            f"{column} is not in {parent.name}",
        )
