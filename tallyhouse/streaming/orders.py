"""Streaming jobs for order files and raw orders: ingestion, loading, enrichment and alerting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tallyhouse import catalog
from tallyhouse.catalog import TableSpec
from tallyhouse.functions.money import sum_money
from tallyhouse.plans.books import SourceTables
from tallyhouse.rules import customers, orders, profiles, star
from tallyhouse.session import run_in_parallel
from tallyhouse.sources import deliveries
from tallyhouse.sources.extracts import Extracts
from tallyhouse.storage.scratch import materialize_if_needed, scratch_scope
from tallyhouse.storage.tables import Lake
from tallyhouse.streaming import tables
from tallyhouse.streaming.runner import AVAILABLE_NOW, Pace, run_stream
from tallyhouse.streaming.state import ChangeSet, upsert_by_priority
from tallyhouse.streaming.tables import stream_table

FAILED_KYC = "REJECTED"


def usable_order_stream(extracts: Extracts, trigger: Pace) -> DataFrame:
    """Stream the order rows that have an order id, a customer id and a parseable date, omitting line items."""
    raw_orders = extracts.stream(catalog.RAW_ORDERS, trigger.max_files_per_batch)
    return orders.filter_usable_orders(raw_orders).select(
        *tables.FIRST_ARRIVALS.columns
    )


class OrderLoader:
    """Deduplicates orders across micro-batches using the same rules as the daily load.

    First arrivals are also stored for unknown customers, so a later duplicate cannot replace them.
    """

    def __init__(self, sources: SourceTables, lake: Lake, job: str):
        self.first_arrivals = stream_table(lake, job, tables.FIRST_ARRIVALS)
        self.customer_ids = materialize_if_needed(sources.customer_ids, "customer-ids")

    def take(self, batch_df: DataFrame, batch_id: int) -> ChangeSet:
        """Upsert first arrivals, then return the orders to load and the superseded rows to retract first."""
        changes = upsert_by_priority(
            self.first_arrivals, batch_id, batch_df, ["arrival_no"]
        )
        return ChangeSet(
            customers.filter_known_customers(
                changes.added, self.customer_ids, ["order_id"]
            ),
            changes.displaced,
        )


class FactBuilder:
    """Incrementally updates a fact table from incoming orders."""

    def __init__(self, sources: SourceTables, lake: Lake, job: str, spec: TableSpec):
        self.table = stream_table(lake, job, spec)
        self.loader, self.profiles, self.rates = run_in_parallel(
            lake.spark,
            lambda: OrderLoader(sources, lake, job),
            lambda: sources.profile_lookup,
            lambda: materialize_if_needed(sources.rates, "rates"),
        )

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = self.loader.take(batch_df, batch_id)
        self.table.commit(
            batch_id,
            star.order_fact(changes.added, self.profiles, self.rates),
            replaces=changes.displaced,
        )


def stream_ingest_orders(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest each incoming order file exactly once and return the file ledger."""
    lake = Lake(spark, output_dir)
    job = "ingest_orders"
    accepted_table = stream_table(lake, job, catalog.ORDER_RECORDS)
    rejected_table = stream_table(lake, job, catalog.REJECTED_ORDER_RECORDS)
    ledger_table = stream_table(lake, job, tables.FILE_LEDGER)

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        records = deliveries.order_records(files_df)
        file_stats = records.groupBy("file_no", "layout").agg(
            count_if(deliveries.is_accepted()).alias("rows_landed"),
            count("issue").alias("rows_rejected"),
            sum_money("amount").alias("amount_total"),
        )
        run_in_parallel(
            spark,
            lambda: accepted_table.commit(
                batch_id, deliveries.filter_accepted(records)
            ),
            lambda: rejected_table.commit(
                batch_id, deliveries.filter_rejected(records)
            ),
        )
        ledger_table.commit(batch_id, file_stats)

    input_stream = Extracts(spark, source_dir).stream(
        catalog.ORDER_FILES, trigger.max_files_per_batch
    )
    run_stream(input_stream, lake, job, process_batch, trigger)
    return ledger_table.read()


def stream_load_orders(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Load each order's first arrival if its customer is known, dropping duplicates however late they arrive."""
    sources = SourceTables(spark, source_dir)
    lake = Lake(spark, output_dir)
    job = "load_orders"
    table = stream_table(lake, job, tables.ORDERS)
    with scratch_scope(spark):
        loader = OrderLoader(sources, lake, job)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            changes = loader.take(batch_df, batch_id)
            table.commit(batch_id, changes.added, replaces=changes.displaced)

        run_stream(
            usable_order_stream(sources.extracts, trigger),
            lake,
            job,
            process_batch,
            trigger,
        )
    return table.read()


def stream_order_fact(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Load orders into the month-partitioned fact table, with the profile and FX rate as of the order date."""
    sources = SourceTables(spark, source_dir)
    lake = Lake(spark, output_dir)
    job = "order_fact"
    with scratch_scope(spark):
        fact_builder = FactBuilder(sources, lake, job, tables.ORDER_FACT)
        run_stream(
            usable_order_stream(sources.extracts, trigger),
            lake,
            job,
            fact_builder.take,
            trigger,
        )
    return fact_builder.table.read()


def stream_high_risk_orders(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append an alert for each order row whose customer was high-risk or had failed KYC as of the order date.

    Only the most recently started profile version applies, so even open-ended versions are closed at the next start.
    """
    extracts = Extracts(spark, source_dir)
    lake = Lake(spark, output_dir)
    job = "high_risk_orders"
    alerts_table = stream_table(lake, job, tables.RISK_ALERTS)
    with scratch_scope(spark):
        versions = profiles.close_at_next_start(
            profiles.with_next_start(extracts.read(catalog.RAW_PROFILES))
        )
        risky_versions = versions.filter(
            profiles.is_high_risk() | (col("kyc_status") == FAILED_KYC)
        )
        lookup = profiles.build_version_lookup(
            materialize_if_needed(risky_versions, "risky"),
            "profile_id",
            "risk_score",
            "kyc_status",
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            alerts_table.commit(
                batch_id,
                lookup.join(batch_df, "order_date", "inner", row_id=["arrival_no"]),
            )

        run_stream(
            usable_order_stream(extracts, trigger).drop("currency", "status"),
            lake,
            job,
            process_batch,
            trigger,
        )
    return alerts_table.read()
