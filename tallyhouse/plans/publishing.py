"""Publish lake tables to consumers as named SQL views and as CSV exports for review."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, count, expr, inline, lit, struct

from tallyhouse import catalog
from tallyhouse.catalog import TableSpec
from tallyhouse.plans.cleaning import run_cleaning
from tallyhouse.plans.loading import LOADED_FROM, run_loading
from tallyhouse.plans.warehouse import run_warehouse
from tallyhouse.session import run_in_parallel, session_settings
from tallyhouse.sources import staging
from tallyhouse.sources.extracts import Extracts
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.tables import Lake

SQL_NAMES = {
    catalog.ORDER_FACT_VIEW: catalog.ORDER_FACT,
    **{
        spec.name: spec
        for spec in (
            catalog.PAYMENT_TOTALS,
            catalog.CUSTOMER_DIMENSION,
            catalog.DAILY_METRICS,
        )
    },
    **{spec.name: spec for spec in LOADED_FROM},
}
REVIEW_FOLDERS = {
    catalog.CLEANED_CUSTOMERS: "review/cleaned/cleaned_customers",
    catalog.CLEANED_ORDERS: "review/cleaned/cleaned_orders",
    catalog.CLEANED_PAYMENTS: "review/cleaned/cleaned_payments",
    catalog.CLEANED_RATES: "review/cleaned/cleaned_fx_rates_daily",
    catalog.CLEANED_PROFILES: "review/cleaned/cleaned_customer_profile",
    catalog.RATE_SPIKES: "review/quarantine/fx_rate_anomalies",
    catalog.COUNTRY_MISMATCHES: "review/quarantine/customer_profile_country_mismatches",
    catalog.PROFILE_OVERLAPS: "review/quarantine/customer_profile_overlaps",
}

# Pre-aggregate the fact table by order, then by customer, before each join, so a hot customer is one row per month.
MONTHLY_OVERVIEW_SQL = """
WITH per_order AS (
    SELECT order_month, customer_id, order_id, count(*) AS fact_rows FROM curated_orders_enriched GROUP BY ALL
), per_customer AS (
    SELECT order_month, customer_id, sum(fact_rows) AS fact_rows, count(payment_count) AS paid_orders
    FROM per_order LEFT JOIN curated_payments_aggregated USING (order_id)
    GROUP BY ALL
), high_risk AS (
    SELECT DISTINCT customer_id, true AS is_high_risk FROM dim_customers WHERE risk_score > 80
), months AS (
    SELECT order_month, sum(fact_rows) AS fact_rows, sum(paid_orders) AS orders_with_payment,
           count(is_high_risk) AS high_risk_customers
    FROM per_customer LEFT JOIN high_risk USING (customer_id)
    GROUP BY ALL
), mart AS (
    SELECT date_format(report_date, 'yyyy_MM') AS order_month, count(*) AS days, sum(unpaid_exposure) AS unpaid
    FROM mart_daily_metrics
    GROUP BY ALL
)
SELECT months.*, coalesce(days, 0) AS mart_days, CAST(coalesce(unpaid, 0) AS DECIMAL(28, 2)) AS unpaid_exposure
FROM months LEFT JOIN mart USING (order_month)
"""


def query_lake(spark: SparkSession, location: str, sql: str) -> DataFrame:
    """Register the lake's current tables as temp views under their `SQL_NAMES` and run `sql`."""
    lake = Lake(spark, location)
    if not lake.has(catalog.DAILY_METRICS):
        raise FileNotFoundError(f"there is no warehouse at {lake.root}")
    for name, spec in SQL_NAMES.items():
        lake.read(spec).createOrReplaceTempView(name)
    return spark.sql(sql)


def query_warehouse_by_name(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    sql: str = MONTHLY_OVERVIEW_SQL,
) -> DataFrame:
    """Build the warehouse and query its tables by name from a new session, given only its location."""
    lake = Lake(spark, output_dir)
    run_cleaning(Extracts(spark, source_dir), lake)
    run_loading(lake)
    run_warehouse(lake)
    return query_lake(spark.newSession(), lake.root, sql)


def export_for_review(lake: Lake) -> None:
    """Overwrite the CSV export of every table in `REVIEW_FOLDERS`, even if the table is now empty."""

    def export_table(spec: TableSpec) -> None:
        staging.write_csv(lake.read(spec), spec, f"{lake.root}/{REVIEW_FOLDERS[spec]}")

    run_in_parallel(
        lake.spark, *(partial(export_table, spec) for spec in REVIEW_FOLDERS)
    )


def export_review_files(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the cleaned datasets and quarantine tables as CSV, then read them back and profile each column."""
    lake = Lake(spark, output_dir)
    run_cleaning(Extracts(spark, source_dir), lake)
    export_for_review(lake)
    exported_dfs = {
        spec: staging.read_csv(spark, spec, f"{lake.root}/{folder}")
        for spec, folder in REVIEW_FOLDERS.items()
    }
    column_profiles = reduce(
        DataFrame.union,
        (_profile_columns(df, spec) for spec, df in exported_dfs.items()),
    )
    # Nearly every value may be distinct, so scale shuffle partitions with the input to keep the load per task stable.
    input_partitions = max(df.rdd.getNumPartitions() for df in exported_dfs.values())
    shuffle_partitions = max(
        input_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": str(shuffle_partitions)}
    ):
        return materialize(column_profiles, "review-profile")


def _profile_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute exact statistics for each column from its value counts, in a single scan."""
    # Each row holds one distinct value of one column, with nulls in the other columns.
    value_counts = df.groupingSets(
        [[name] for name in spec.columns], *spec.columns
    ).count()

    def weighted_sum(value_expr: str) -> Column:
        return expr(f"coalesce(sum(count * {value_expr}), 0)")

    row_count = expr(f"coalesce(sum(count), 0) DIV {len(spec.columns)}")
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            row_count.alias("row_count"),
            (row_count - weighted_sum(f"int({name} IS NOT NULL)")).alias("null_count"),
            count(name).alias("distinct_count"),
            (
                weighted_sum(f"length({name})")
                if dtype == "string"
                else expr("bigint(NULL)")
            ).alias("text_length"),
        )
        for name, dtype in spec.columns.items()
    ]
    profile = value_counts.agg(array(*column_stats).alias("columns"))
    return profile.select(lit(spec.name).alias("dataset"), inline("columns"))
