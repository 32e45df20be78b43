"""The second stage: transform raw extracts into cleaned datasets and quarantine tables.

Every run overwrites every dataset, even with an empty result, so no stale data remains.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from tallyhouse import catalog
from tallyhouse.catalog import TableSpec
from tallyhouse.plans.books import SourceTables
from tallyhouse.rules import customers, orders, payments, profiles, rates
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.extracts import Extracts
from tallyhouse.storage.scratch import materialize, scratch_scope
from tallyhouse.storage.tables import Lake, RowCounts

# The datasets this stage reports on, each mapped to its usual lookup key.
DATASETS = {
    catalog.CLEANED_CUSTOMERS: "customer_id",
    catalog.CLEANED_ORDERS: "order_id",
    catalog.CLEANED_PAYMENTS: "order_id",
    catalog.CLEANED_RATES: "quote_currency",
    catalog.CLEANED_PROFILES: "customer_id",
    catalog.RATE_SPIKES: "quote_currency",
    catalog.COUNTRY_MISMATCHES: "customer_id",
    catalog.PROFILE_OVERLAPS: "customer_id",
}


def run_cleaning(source: Extracts | Lake, lake: Lake) -> int:
    """Clean all five sources in parallel and return the number of rows written to `DATASETS`."""

    def write_customers_and_profiles() -> RowCounts:
        counts = lake.replace_all(
            {
                catalog.CLEANED_CUSTOMERS: customers.deduplicate_customers(
                    source.read(catalog.RAW_CUSTOMERS)
                )
            }
        )
        return counts | _write_profiles(
            source.read(catalog.RAW_PROFILES),
            lake.read(catalog.CLEANED_CUSTOMERS),
            lake,
        )

    def write_orders_and_payments() -> RowCounts:
        return lake.replace_all(
            {
                catalog.CLEANED_ORDERS: orders.filter_usable_orders(
                    source.read(catalog.RAW_ORDERS)
                ),
                catalog.CLEANED_PAYMENTS: payments.drop_null_order_ids(
                    source.read(catalog.RAW_PAYMENTS)
                ),
            }
        )

    def write_exchange_rates() -> RowCounts:
        return _write_rates(source.read(catalog.RAW_RATES), lake)

    results = run_in_parallel(
        lake.spark,
        write_customers_and_profiles,
        write_orders_and_payments,
        write_exchange_rates,
    )
    return sum(
        row_count
        for counts in results
        for spec, row_count in counts.items()
        if spec in DATASETS
    )


def _detect_rate_spikes(raw_rates: DataFrame) -> DataFrame:
    return rates.detect_spikes(rates.preferred_quotes(rates.usable_quotes(raw_rates)))


def _write_rates(raw_rates: DataFrame, lake: Lake) -> RowCounts:
    return lake.replace_all(
        {
            catalog.CLEANED_RATES: rates.build_daily_rates(raw_rates),
            catalog.RATE_SPIKES: _detect_rate_spikes(raw_rates),
            catalog.INVALID_QUOTES: rates.unusable_quotes(raw_rates),
        }
    )


def _write_profiles(
    raw_profiles: DataFrame, cleaned_customers: DataFrame, lake: Lake
) -> RowCounts:
    """Enrich profiles once with the customer's country and next version's start, then write all three outputs."""
    with scratch_scope(lake.spark):
        enriched = profiles.join_customer_country(
            profiles.with_next_start(raw_profiles), cleaned_customers
        )
        enriched = materialize(enriched, "profiles", compact=True)
        reconciled = profiles.reconcile_country(enriched)
        return lake.replace_all(
            {
                catalog.COUNTRY_MISMATCHES: profiles.find_country_mismatches(enriched),
                catalog.PROFILE_OVERLAPS: profiles.find_overlaps(reconciled),
                catalog.CLEANED_PROFILES: profiles.truncate_overlaps(reconciled),
            }
        )


def clean_sources(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full cleaning stage and return the row count and distinct key count of each dataset."""
    lake = Lake(spark, output_dir)
    run_cleaning(Extracts(spark, source_dir), lake)

    def summarize_dataset(spec: TableSpec, key: str) -> DataFrame:
        key_counts = lake.read(spec).groupBy(key).count()
        return key_counts.agg(
            lit(spec.name).alias("dataset"),
            coalesce(F.sum("count"), lit(0)).alias("row_count"),
            count(key).alias("distinct_keys"),
        )

    return reduce(
        DataFrame.union,
        (summarize_dataset(spec, key) for spec, key in DATASETS.items()),
    )


def clean_customers(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop empty customer rows and deduplicate by id, keeping the first record received unchanged."""
    return Lake(spark, output_dir).store(
        catalog.CLEANED_CUSTOMERS, SourceTables(spark, source_dir).customers
    )


def clean_orders(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse mixed-format order dates and drop rows missing an order id, customer id or date."""
    return Lake(spark, output_dir).store(
        catalog.CLEANED_ORDERS, SourceTables(spark, source_dir).usable_orders
    )


def clean_payments(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop payments with a null order id. Dates and amounts remain strings until the loading stage."""
    raw_payments = Extracts(spark, source_dir).read(catalog.RAW_PAYMENTS)
    return Lake(spark, output_dir).store(
        catalog.CLEANED_PAYMENTS, payments.drop_null_order_ids(raw_payments)
    )


def clean_fx_rates(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one validated rate per currency and day, and quarantine spikes and unusable quotes."""
    lake = Lake(spark, output_dir)
    _write_rates(Extracts(spark, source_dir).read(catalog.RAW_RATES), lake)
    return lake.read(catalog.CLEANED_RATES)


def clean_customer_profiles(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile profile countries to the customer record and truncate overlaps; quarantine both kinds of issue."""
    tables = SourceTables(spark, source_dir)
    lake = Lake(spark, output_dir)
    _write_profiles(tables.raw_versions, tables.customers, lake)
    return lake.read(catalog.CLEANED_PROFILES)


def standardize_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standardize each customer's name, email, country code and signup date for matching."""
    tables = SourceTables(spark, source_dir)
    return customers.standardize_with_country_code(
        tables.customers, tables.extracts.read(catalog.COUNTRY_ALIASES)
    )


def quarantine_fx_spikes(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine quotes that deviate by more than 50% from the rolling median of the last seven quotes."""
    raw_rates = Extracts(spark, source_dir).read(catalog.RAW_RATES)
    return Lake(spark, output_dir).store(
        catalog.RATE_SPIKES, _detect_rate_spikes(raw_rates)
    )


def quarantine_unusable_quotes(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine quotes that are missing a date or currency, or are not quoted against USD."""
    raw_rates = Extracts(spark, source_dir).read(catalog.RAW_RATES)
    return Lake(spark, output_dir).store(
        catalog.INVALID_QUOTES, rates.unusable_quotes(raw_rates)
    )


def quarantine_country_mismatches(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine profile versions whose country does not match the customer record."""
    tables = SourceTables(spark, source_dir)
    enriched = profiles.join_customer_country(tables.raw_versions, tables.customers)
    return Lake(spark, output_dir).store(
        catalog.COUNTRY_MISMATCHES, profiles.find_country_mismatches(enriched)
    )


def quarantine_profile_overlaps(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine profile versions that end after the next one starts, keeping their original end date."""
    tables = SourceTables(spark, source_dir)
    overlapping = profiles.find_overlaps(profiles.with_next_start(tables.raw_versions))
    reconciled = profiles.reconcile_country(
        profiles.join_customer_country(overlapping, tables.customers)
    )
    return Lake(spark, output_dir).store(catalog.PROFILE_OVERLAPS, reconciled)
