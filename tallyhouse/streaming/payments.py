"""Streaming jobs that aggregate payments by order and match them to incoming orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, sequence

from tallyhouse import catalog
from tallyhouse.functions.dates import seconds_between, timestamp_ntz_literal
from tallyhouse.operators.joins import many_to_many_join
from tallyhouse.rules import payments
from tallyhouse.session import run_in_parallel, session_settings
from tallyhouse.sources.extracts import Extracts
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.tables import Lake
from tallyhouse.streaming import tables
from tallyhouse.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    run_stream,
    demultiplex_batch,
    multiplex_streams,
)
from tallyhouse.streaming.tables import stream_table

# Match window: how long before or after a payment its order row may be ingested.
BEFORE = "INTERVAL 90 DAYS"
AFTER = "INTERVAL 7 DAYS"
# Width of the time bucket in the join key, which avoids comparing rows that are far apart in time.
PERIOD_DAYS = 49

# State for every order ever paid does not fit the heap; RocksDB keeps it on disk and checkpoints a changelog.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_payment_totals(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the payment total, latest payment date and payment count per order, including unknown orders.

    Spark keeps the running totals in its state store and emits those that a batch changed, so a batch
    never reads the target table.
    """
    lake = Lake(spark, output_dir)
    job = "payment_totals"
    table = stream_table(lake, job, catalog.PAYMENT_TOTALS)

    def process_batch(updated_totals: DataFrame, batch_id: int) -> None:
        # Even a replayed batch must be evaluated in full and exactly once, or Spark does not commit its state.
        if table.batches():
            updated_totals = materialize(updated_totals, "changed")
        table.commit(batch_id, updated_totals, replaces=updated_totals)

    raw_payments = Extracts(spark, source_dir).stream(
        catalog.RAW_PAYMENTS, trigger.max_files_per_batch
    )
    totals = payments.aggregate_by_order(
        payments.parse_payments(payments.drop_null_order_ids(raw_payments))
    )
    with session_settings(spark, ROCKSDB_STATE_CONFIG):
        run_stream(totals, lake, job, process_batch, trigger, output_mode="update")
    return table.read()


def _period(timestamp_expr: str) -> Column:
    return expr(f"floor(unix_date(date({timestamp_expr})) / {PERIOD_DAYS})")


def _join_payments_to_orders(
    payment_rows: DataFrame, order_rows: DataFrame, how: str
) -> DataFrame:
    payments_df = payment_rows.withColumnsRenamed(
        {"arrival_no": "payment_arrival_no", "ingested_at": "paid_at"}
    )
    orders_df = order_rows.withColumnsRenamed(
        {"arrival_no": "order_arrival_no", "ingested_at": "ordered_at"}
    )
    in_window = expr(f"ordered_at BETWEEN paid_at - {BEFORE} AND paid_at + {AFTER}")
    periods = sequence(
        _period(f"ordered_at - {AFTER}"), _period(f"ordered_at + {BEFORE}")
    )
    payments_df = payments_df.withColumn("period", _period("paid_at"))
    orders_df = orders_df.withColumn("period", explode(periods))
    join_keys = ["order_id", "period"]
    joined_df = many_to_many_join(
        payments_df,
        orders_df,
        join_keys,
        how,
        ["payment_arrival_no"],
        ["order_arrival_no"],
        in_window,
    )
    wait_hours = seconds_between("ordered_at", "paid_at").cast("double") / 3600
    return joined_df.withColumn("wait_hours", wait_hours).select(
        *tables.PAYMENT_MATCHES.columns
    )


def _filter_to_match_window(
    existing_df: DataFrame, new_df: DataFrame, before: str, after: str
) -> DataFrame:
    """Filter existing rows to the match window around the new rows. Parquet statistics let the scan skip the rest."""
    window_start, window_end = new_df.selectExpr(
        f"min(ingested_at) - {before}", f"max(ingested_at) + {after}"
    ).first()
    if window_start is None:
        return existing_df.limit(0)
    return existing_df.filter(
        col("ingested_at").between(
            timestamp_ntz_literal(window_start), timestamp_ntz_literal(window_end)
        )
    )


class PaymentMatcher:
    """Joins payments to order rows ingested within the match window, whichever side arrives first.

    Spark's stream-stream outer join would drop rows behind the watermark, never emit the last unmatched
    payments and send a hot order id to one task, so both sides are stored as tables instead. An unmatched
    payment is emitted immediately, and that row is retracted if its order arrives later.
    """

    def __init__(self, lake: Lake, job: str):
        self.spark = lake.spark
        self.orders = stream_table(lake, job, tables.SEEN_ORDERS)
        self.payments = stream_table(lake, job, tables.SEEN_PAYMENTS)
        self.matches = stream_table(lake, job, tables.PAYMENT_MATCHES)

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        run_in_parallel(
            self.spark,
            lambda: self.orders.commit(
                batch_id,
                demultiplex_batch(batch_df, "orders").filter("order_id IS NOT NULL"),
            ),
            lambda: self.payments.commit(
                batch_id, demultiplex_batch(batch_df, "payments")
            ),
        )
        new_orders = self.orders.added_by(batch_id)
        new_payments = self.payments.added_by(batch_id)
        if self.matches.batches(before=batch_id):
            candidate_orders = _filter_to_match_window(
                self.orders.read(), new_payments, BEFORE, AFTER
            )
            earlier_payments = _filter_to_match_window(
                self.payments.read(before=batch_id), new_orders, AFTER, BEFORE
            )
            late_matches = materialize(
                _join_payments_to_orders(earlier_payments, new_orders, "inner"),
                "late-pairs",
            )
            result_df = _join_payments_to_orders(
                new_payments, candidate_orders, "left"
            ).union(late_matches)
            self.matches.commit(
                batch_id,
                result_df,
                replaces=late_matches.withColumn("order_arrival_no", lit(None)),
            )
        else:
            self.matches.commit(
                batch_id, _join_payments_to_orders(new_payments, new_orders, "left")
            )


def stream_match_payments(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Match incoming payments to order rows within the match window, and report unmatched payments."""
    extracts = Extracts(spark, source_dir)
    lake = Lake(spark, output_dir)
    job = "match_payments"
    input_stream = multiplex_streams(
        orders=extracts.stream(catalog.RAW_ORDERS, trigger.max_files_per_batch).select(
            *tables.SEEN_ORDERS.columns
        ),
        payments=extracts.stream(
            catalog.RAW_PAYMENTS, trigger.max_files_per_batch
        ).select(*tables.SEEN_PAYMENTS.columns),
    )
    matcher = PaymentMatcher(lake, job)
    run_stream(input_stream, lake, job, matcher.take, trigger)
    return matcher.matches.read()
