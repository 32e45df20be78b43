"""Erase customer PII (names, e-mails and profile history) from a lake, retaining orders and payments."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, explode, expr, lit, split

from tallyhouse import catalog
from tallyhouse.catalog import TableSpec
from tallyhouse.merges.fact import refresh_fact_and_mart
from tallyhouse.operators.constraints import ConstraintViolation
from tallyhouse.operators.joins import semi_join, anti_join
from tallyhouse.plans.publishing import export_for_review
from tallyhouse.plans.warehouse import report_repeats
from tallyhouse.rules.customers import distinct_ids
from tallyhouse.session import run_in_parallel
from tallyhouse.storage import filesystem
from tallyhouse.storage.scratch import materialize, scratch_scope
from tallyhouse.storage.tables import Lake, conform_to_schema

PII_COLUMNS = ("name", "email", "segment", "kyc_status", "risk_score")

# Tables where an erased customer's rows are retained, with the PII columns set to null.
CUSTOMER_TABLES = (
    catalog.RAW_CUSTOMERS,
    catalog.CUSTOMER_RECORDS,
    catalog.DELIVERED_CUSTOMERS,
    catalog.CLEANED_CUSTOMERS,
    catalog.CUSTOMERS,
    catalog.CUSTOMER_DIMENSION,
)
# Tables where an erased customer's rows are deleted.
HISTORY_TABLES = (
    catalog.RAW_PROFILES,
    catalog.DELIVERED_CHANGES,
    catalog.CLEANED_PROFILES,
    catalog.COUNTRY_MISMATCHES,
    catalog.PROFILE_OVERLAPS,
    catalog.ORPHAN_PROFILES,
    catalog.PROFILES,
)
# Tables where a malformed line is deleted if any of its fields is an erased customer's id.
REJECT_TABLES = (
    catalog.get_rejects_spec(catalog.RAW_CUSTOMERS),
    catalog.get_rejects_spec(catalog.RAW_PROFILES),
    catalog.REJECTED_CUSTOMER_LINES,
    catalog.DELIVERED_CUSTOMER_REJECTS,
)
REPORTED_TABLES = (
    catalog.RAW_CUSTOMERS,
    catalog.RAW_PROFILES,
    catalog.CLEANED_CUSTOMERS,
    catalog.CLEANED_PROFILES,
    catalog.COUNTRY_MISMATCHES,
    catalog.PROFILE_OVERLAPS,
    catalog.CUSTOMERS,
    catalog.PROFILES,
    catalog.CUSTOMER_DIMENSION,
    catalog.ORDER_FACT,
)
# Folders whose tables retain earlier batches, so PII cannot be erased from them.
LOGGED_FOLDERS = (
    "merged/customers",
    "merged/customer_profile",
    "streams/current_profiles",
    "streams/daily_metrics",
    "streams/high_risk_orders",
    "streams/order_fact",
)


def erase_customers(lake: Lake, requests: DataFrame) -> DataFrame:
    """Erase every `customer_id` in `requests` and return each dataset's total and PII row counts before and after.

    The lake ends up as if it had been built with no name, e-mail or profile for these customers.
    Unknown and duplicate ids are allowed, and the operation is idempotent. Source extracts are not
    modified, so the next daily run reloads any PII they still contain.
    """
    if logged_folders := [
        name
        for name in LOGGED_FOLDERS
        if filesystem.exists(lake.spark, f"{lake.root}/{name}")
    ]:
        raise ValueError(
            f"{', '.join(logged_folders)} would keep erased values in earlier batches; retire them first"
        )
    before = _count_dataset_rows(lake)
    with scratch_scope(lake.spark):
        customer_ids = materialize(distinct_ids(requests), "listed-customers")
        _erase_unparsed(lake, customer_ids)
        existing_specs = [
            spec for spec in (*CUSTOMER_TABLES, *HISTORY_TABLES) if lake.has(spec)
        ]
        tasks = [
            partial(_erase_table, lake, spec, customer_ids) for spec in existing_specs
        ]
        run_in_parallel(lake.spark, partial(_erase_fact, lake, customer_ids), *tasks)
        report_repeats(lake)
        if filesystem.exists(lake.spark, f"{lake.root}/review"):
            export_for_review(lake)
        if remaining_pii := _measure_tables(
            lake,
            [*existing_specs, catalog.ORDER_FACT],
            partial(_find_pii_rows, listed=customer_ids),
        ).take(1):
            raise ConstraintViolation(
                f"{remaining_pii[0].dataset} still holds personal values of a listed customer"
            )
    after = _count_dataset_rows(lake)
    rows = [
        (name, before[name][0], after[name][0], before[name][1], after[name][1])
        for name in before
    ]
    columns = [
        "dataset",
        "rows_before",
        "rows_after",
        "personal_before",
        "personal_after",
    ]
    return lake.spark.createDataFrame(pa.table(list(zip(*rows)), names=columns))


def _erase_table(lake: Lake, spec: TableSpec, listed: DataFrame) -> None:
    df = lake.read(spec)
    retained_df = anti_join(df, listed, "customer_id")
    if spec in CUSTOMER_TABLES:
        retained_df = retained_df.unionByName(
            _anonymize(semi_join(df, listed, "customer_id"), spec)
        )
    lake.replace(spec, materialize(retained_df, spec.name, compact=True))


def _erase_fact(lake: Lake, listed: DataFrame) -> None:
    affected_rows = semi_join(lake.read(catalog.ORDER_FACT), listed, "customer_id")
    fact_rows = materialize(_anonymize(affected_rows, catalog.ORDER_FACT), "fact-rows")
    refresh_fact_and_mart(lake, fact_rows.select("order_id"), fact_rows)


def _erase_unparsed(lake: Lake, listed: DataFrame) -> None:
    """Delete the listed customers' undeclared fields and rejected lines, since either may contain PII."""
    for source in (catalog.RAW_CUSTOMERS, catalog.RAW_PROFILES):
        if lake.has(spec := catalog.get_undeclared_fields_spec(source)):
            keys_to_delete = semi_join(lake.read(source), listed, "customer_id").select(
                col(source.ordinal).alias("row_no")
            )
            lake.replace(
                spec,
                materialize(
                    anti_join(lake.read(spec), keys_to_delete, "row_no"), spec.name
                ),
            )
    for spec in filter(lake.has, REJECT_TABLES):
        fields = lake.read(spec).select(
            "text", explode(split("text", '[,"]')).alias("customer_id")
        )
        keys_to_delete = (
            semi_join(fields, listed, "customer_id").select("text").distinct()
        )
        lake.replace(
            spec,
            materialize(anti_join(lake.read(spec), keys_to_delete, "text"), spec.name),
        )


def _anonymize(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Set the PII columns to null and deduplicate, collapsing rows that differed only by profile version."""
    return conform_to_schema(
        rows.withColumns(dict.fromkeys(PII_COLUMNS, lit(None))), spec
    ).distinct()


def _has_pii(rows: DataFrame) -> Column:
    return expr(
        " OR ".join(
            f"{name} IS NOT NULL" for name in PII_COLUMNS if name in rows.columns
        )
    )


def _find_pii_rows(rows: DataFrame, listed: DataFrame) -> DataFrame:
    return semi_join(rows.filter(_has_pii(rows)), listed, "customer_id").select(
        "customer_id"
    )


def _measure_tables(
    lake: Lake, specs: Sequence[TableSpec], measure_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return reduce(
        DataFrame.union,
        (
            measure_fn(lake.read(spec)).withColumn("dataset", lit(spec.name))
            for spec in specs
        ),
    )


def _count_dataset_rows(lake: Lake) -> dict[str, tuple[int, int]]:
    counts = _measure_tables(
        lake,
        REPORTED_TABLES,
        lambda rows: rows.agg(count("*"), count_if(_has_pii(rows))),
    )
    sql_names = {catalog.ORDER_FACT.name: catalog.ORDER_FACT_VIEW}
    return {
        sql_names.get(name, name): (row_count, pii_count)
        for row_count, pii_count, name in counts.collect()
    }
