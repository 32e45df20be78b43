"""Incremental daily aggregates: each micro-batch adds its new rows and retracts the rows they replace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tallyhouse import catalog
from tallyhouse.functions.money import sum_dollars, sum_money
from tallyhouse.plans.books import SourceTables
from tallyhouse.rules import orders, payments, rates, star
from tallyhouse.session import run_in_parallel
from tallyhouse.storage.scratch import materialize, materialize_if_needed, scratch_scope
from tallyhouse.storage.tables import Lake
from tallyhouse.streaming import tables
from tallyhouse.streaming.orders import FactBuilder, usable_order_stream
from tallyhouse.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    run_stream,
    demultiplex_batch,
    multiplex_streams,
)
from tallyhouse.streaming.state import update_aggregates, upsert_by_priority
from tallyhouse.streaming.tables import stream_table


def _aggregate_revenue(orders_usd: DataFrame) -> DataFrame:
    return orders_usd.groupBy("order_date", "currency").agg(
        count("*").alias("order_count"),
        sum_money("amount").alias("revenue_raw"),
        sum_dollars("amount_usd").alias("revenue_usd"),
    )


def stream_daily_revenue(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain revenue by day and currency. Each order counts once, on its order date, even if it arrives late."""
    sources = SourceTables(spark, source_dir)
    lake = Lake(spark, output_dir)
    job = "daily_revenue"
    # Store each order's USD amount so that a retraction subtracts exactly what was added.
    arrivals_table = stream_table(lake, job, tables.CONVERTED_ARRIVALS)
    revenue_table = stream_table(lake, job, tables.DAILY_REVENUE)
    with scratch_scope(spark):
        daily_rates = materialize_if_needed(sources.rates, "rates")

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            changes = upsert_by_priority(
                arrivals_table,
                batch_id,
                rates.convert_to_usd(batch_df, daily_rates),
                ["arrival_no"],
            )
            retractions = (
                None
                if changes.displaced is None
                else _aggregate_revenue(changes.displaced)
            )
            update_aggregates(
                revenue_table,
                batch_id,
                "order_count",
                _aggregate_revenue(changes.added),
                retractions,
            )

        run_stream(
            usable_order_stream(sources.extracts, trigger),
            lake,
            job,
            process_batch,
            trigger,
        )
    return revenue_table.read()


class MartUpdater:
    """Incrementally updates the daily mart from orders and payments.

    Payment totals are stored for every order id, loaded or not, so a payment is retained until its
    order arrives. The orders affected by a batch are aggregated before and after it to get the delta.
    """

    def __init__(self, sources: SourceTables, lake: Lake, job: str):
        self.spark = lake.spark
        self.fact = FactBuilder(sources, lake, job, tables.MART_FACT)
        self.paid = stream_table(lake, job, catalog.PAYMENT_TOTALS)
        self.per_segment = stream_table(lake, job, tables.SEGMENT_TOTALS)
        self.mart = stream_table(lake, job, catalog.DAILY_METRICS)

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        run_in_parallel(
            self.spark,
            lambda: self.fact.take(
                orders.filter_usable_orders(demultiplex_batch(batch_df, "orders")),
                batch_id,
            ),
            lambda: self._add_payments(
                payments.parse_payments(demultiplex_batch(batch_df, "payments")),
                batch_id,
            ),
        )
        if self.per_segment.batches(before=batch_id):
            affected_ids = self.fact.loader.first_arrivals.added_by(batch_id).select(
                "order_id"
            )
            affected_ids = materialize(
                affected_ids.union(
                    self.paid.added_by(batch_id).select("order_id")
                ).distinct(),
                "touched",
            )
            new_totals = self._sums(affected_ids, before=batch_id + 1)
            old_totals = self._sums(affected_ids, before=batch_id)
        else:
            new_totals = self._sums(None, before=batch_id + 1)
            old_totals = None
        update_aggregates(
            self.per_segment, batch_id, "row_count", new_totals, old_totals
        )
        self.mart.commit_difference(
            batch_id, star.daily_metrics(self.per_segment.read())
        )

    def _add_payments(self, new_payments: DataFrame, batch_id: int) -> None:
        if not self.paid.batches(before=batch_id):
            self.paid.commit(batch_id, payments.aggregate_by_order(new_payments))
            return
        batch_totals = materialize(
            payments.aggregate_by_order(new_payments), "batch-totals"
        )
        existing_totals = materialize(
            self.paid.read(before=batch_id, keys=batch_totals), "stored"
        )
        self.paid.commit(
            batch_id,
            payments.merge_totals(existing_totals, batch_totals),
            replaces=existing_totals,
        )

    def _sums(self, order_ids: DataFrame | None, before: int) -> DataFrame:
        fact_df = self.fact.table.read(before, order_ids)
        payment_totals = self.paid.read(before, order_ids)
        return star.segment_totals(star.with_payment_totals(fact_df, payment_totals))


def stream_daily_metrics(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the daily revenue and exposure mart from the order and payment streams."""
    sources = SourceTables(spark, source_dir)
    lake = Lake(spark, output_dir)
    job = "daily_metrics"
    # Each batch is scanned once per source, so parse dates and amounts only after demultiplexing.
    raw_orders = sources.extracts.stream(
        catalog.RAW_ORDERS, trigger.max_files_per_batch
    )
    raw_payments = sources.extracts.stream(
        catalog.RAW_PAYMENTS, trigger.max_files_per_batch
    )
    input_stream = multiplex_streams(
        orders=raw_orders.select(*tables.FIRST_ARRIVALS.columns),
        payments=payments.drop_null_order_ids(raw_payments).select(
            "order_id", "payment_date", "paid_amount"
        ),
    )
    with scratch_scope(spark):
        updater = MartUpdater(sources, lake, job)
        run_stream(input_stream, lake, job, updater.take, trigger)
    return updater.mart.read()
