"""Input tables for jobs, either derived from the extracts or read from an existing lake."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import catalog
from tallyhouse.catalog import TableSpec
from tallyhouse.operators.intervals import SpanLookup
from tallyhouse.operators.joins import HotKeys
from tallyhouse.rules import customers, orders, payments, profiles, rates, star
from tallyhouse.sources.extracts import Extracts
from tallyhouse.storage.tables import Lake


class SourceTables:
    """The tables the daily run would load from a directory of extracts, without writing them.

    Each table is a lazy plan, which Spark prunes to the columns that a job uses.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.extracts = Extracts(spark, source_dir)

    @cached_property
    def customers(self) -> DataFrame:
        return customers.deduplicate_customers(
            self.extracts.read(catalog.RAW_CUSTOMERS)
        )

    @cached_property
    def customer_ids(self) -> DataFrame:
        return customers.distinct_ids(self.extracts.read(catalog.RAW_CUSTOMERS))

    @cached_property
    def raw_orders(self) -> DataFrame:
        return self.extracts.read(catalog.RAW_ORDERS)

    @cached_property
    def usable_orders(self) -> DataFrame:
        """Orders with an order id, customer id and date, including duplicates and unknown customers."""
        return orders.filter_usable_orders(self.raw_orders)

    @cached_property
    def hot_customers(self) -> HotKeys:
        """Hot customer keys, estimated from two columns of the orders extract and shared by all joins on customer."""
        return HotKeys(self.raw_orders, ["customer_id"], ["arrival_no"])

    @cached_property
    def orders(self) -> DataFrame:
        return orders.select_loadable_orders(
            self.usable_orders, self.customer_ids, self.hot_customers
        )

    @cached_property
    def order_amounts(self) -> DataFrame:
        """The id and amount of every order row received, whether or not it was loaded."""
        return self.raw_orders.select("order_id", "amount")

    @cached_property
    def payment_sheet(self) -> DataFrame:
        """Every row of the payments extract, with its date and amount parsed."""
        return payments.parse_payments(self.extracts.read(catalog.RAW_PAYMENTS))

    @cached_property
    def payments(self) -> DataFrame:
        """Typed payments, to be joined to `orders`. Those of unknown orders drop out in that join."""
        return payments.drop_null_order_ids(self.payment_sheet)

    @cached_property
    def payment_totals(self) -> DataFrame:
        """`payments` aggregated by order, also to be joined to `orders`."""
        return payments.aggregate_by_order(self.payments)

    @cached_property
    def rates(self) -> DataFrame:
        return rates.build_daily_rates(self.extracts.read(catalog.RAW_RATES))

    @cached_property
    def raw_versions(self) -> DataFrame:
        return self.extracts.read(catalog.RAW_PROFILES)

    @cached_property
    def versions(self) -> DataFrame:
        """Profile versions with overlaps truncated, for jobs that do not need the country."""
        return profiles.truncate_overlaps(profiles.with_next_start(self.raw_versions))

    @cached_property
    def clean_versions(self) -> DataFrame:
        """`versions` with the country reconciled to the customer record."""
        return profiles.reconcile_country(
            profiles.join_customer_country(self.versions, self.customers)
        )

    @cached_property
    def profile_lookup(self) -> SpanLookup:
        return star.profile_lookup(self.versions, uncut=self.raw_versions)

    @cached_property
    def orders_in_dollars(self) -> DataFrame:
        return rates.convert_to_usd(self.orders, self.rates)

    @cached_property
    def fact(self) -> DataFrame:
        return star.order_fact(
            self.orders, self.profile_lookup, self.rates, self.hot_customers
        )


def _lake_table_property(spec: TableSpec) -> cached_property[DataFrame]:
    return cached_property(lambda tables: tables.lake.read(spec))


class LakeTables(SourceTables):
    """The same tables read from the output of a daily run, so jobs skip parsing and deduplication."""

    customers = _lake_table_property(catalog.CUSTOMERS)
    usable_orders = _lake_table_property(catalog.CLEANED_ORDERS)
    orders = _lake_table_property(catalog.ORDERS)
    payments = _lake_table_property(catalog.PAYMENTS)
    payment_totals = _lake_table_property(catalog.PAYMENT_TOTALS)
    versions = _lake_table_property(catalog.CLEANED_PROFILES)
    clean_versions = _lake_table_property(catalog.CLEANED_PROFILES)
    fact = _lake_table_property(catalog.ORDER_FACT)

    def __init__(self, lake: Lake):
        super().__init__(lake.spark, lake.root)
        self.lake = lake

    @cached_property
    def hot_customers(self) -> HotKeys:
        return HotKeys(self.orders, ["customer_id"], ["order_id"])

    @cached_property
    def order_amounts(self) -> DataFrame:
        """Raw and loaded order amounts, since orders from later batches are missing from the landed extract."""
        return super().order_amounts.union(self.orders.select("order_id", "amount"))


def open_tables(spark: SparkSession, location: str) -> SourceTables:
    """Return the tables at `location`, either a directory of extracts or a lake built by a daily run."""
    lake = Lake(spark, location)
    is_lake = lake.has(catalog.RAW_ORDERS) and lake.has(catalog.DAILY_METRICS)
    return LakeTables(lake) if is_lake else SourceTables(spark, location)
