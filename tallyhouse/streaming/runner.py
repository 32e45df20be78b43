"""Helpers for running streaming queries into tables that commit each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.storage.scratch import scratch_scope
from tallyhouse.storage.tables import Lake


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a streaming query. By default it processes all available files and then stops."""

    # Processing-time interval, such as "1 minute". If set, the query keeps running and polls for new files.
    interval: str | None = None
    max_files_per_batch: int | None = None


AVAILABLE_NOW = Pace()


def run_stream(
    stream_df: DataFrame,
    lake: Lake,
    job: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger: Pace,
    output_mode: str = "append",
) -> None:
    """Call `process_batch` with each micro-batch and its batch id, blocking until the query terminates.

    After a failure Spark replays the same rows with the same batch id. To be idempotent, `process_batch`
    must only commit under that id, and read its tables as of just before or just after that batch.
    """

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(lake.spark):
            process_batch(batch_df, batch_id)

    trigger_kwargs = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.foreachBatch(process_in_scratch_scope)
        .outputMode(output_mode)
        .trigger(**trigger_kwargs)
    )
    writer.option(
        "checkpointLocation", f"{lake.root}/checkpoints/{job}"
    ).start().awaitTermination()


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Tag and union streams so that they share a checkpoint. Use `demultiplex_batch` to separate them."""
    combined_df, *remaining_dfs = (
        df.withColumn("_side", lit(name)) for name, df in streams.items()
    )
    for other_df in remaining_dfs:
        combined_df = combined_df.unionByName(other_df, allowMissingColumns=True)
    return combined_df


def demultiplex_batch(batch_df: DataFrame, stream_name: str) -> DataFrame:
    return batch_df.filter(col("_side") == stream_name)
