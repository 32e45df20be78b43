"""Streaming jobs that maintain the lookup tables: exchange-rate spikes and customer profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, desc_nulls_last, isnotnull, lit

from tallyhouse import catalog
from tallyhouse.operators.dedupe import keep_first
from tallyhouse.rules import rates
from tallyhouse.sources.extracts import Extracts
from tallyhouse.storage.tables import Lake
from tallyhouse.streaming import tables
from tallyhouse.streaming.runner import AVAILABLE_NOW, Pace, run_stream
from tallyhouse.streaming.state import upsert_by_priority
from tallyhouse.streaming.tables import stream_table


def stream_fx_spikes(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the rate spikes table as quotes arrive late, out of order or from a higher-priority source.

    A new quote changes the medians for later quotes. There is only one preferred quote per currency
    and day, so spike detection is rerun on all of them, and changed results are inserted or deleted.
    """
    lake, job = Lake(spark, output_dir), "fx_spikes"
    preferred_quotes = stream_table(lake, job, tables.PREFERRED_QUOTES)
    spikes = stream_table(lake, job, tables.RATE_SPIKES)

    def process_batch(quotes: DataFrame, batch_id: int) -> None:
        upsert_by_priority(
            preferred_quotes, batch_id, quotes, rates.quote_priority_order()
        )
        spikes.commit_difference(batch_id, rates.detect_spikes(preferred_quotes.read()))

    quotes_stream = Extracts(spark, source_dir).stream(
        catalog.RAW_RATES, trigger.max_files_per_batch
    )
    run_stream(rates.usable_quotes(quotes_stream), lake, job, process_batch, trigger)
    return spikes.read()


def stream_current_profiles(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each customer's latest profile from change events that may be duplicated or out of order.

    The latest `effective_from` takes precedence, so a backdated change never overwrites newer state.
    On a tie, a change takes precedence over the initially loaded profile, and a higher `change_id`
    over a lower one.
    """
    extracts = Extracts(spark, source_dir)
    lake = Lake(spark, output_dir)
    job = "current_profiles"
    current_profiles = stream_table(lake, job, tables.CURRENT_PROFILES)
    effective_from_desc = desc("effective_from")
    has_effective_from = isnotnull("effective_from")

    def load_initial_profiles() -> DataFrame:
        profiles = (
            extracts.read(catalog.RAW_PROFILES)
            .filter(has_effective_from)
            .withColumn("change_id", lit(None))
        )
        return keep_first(
            profiles, ["customer_id"], [effective_from_desc, desc("profile_id")]
        )

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        upsert_by_priority(
            current_profiles,
            batch_id,
            changes,
            [effective_from_desc, desc_nulls_last("change_id")],
        )

    current_profiles.start_with(load_initial_profiles)
    changes_stream = extracts.stream(
        catalog.PROFILE_CHANGES, trigger.max_files_per_batch
    )
    run_stream(
        changes_stream.filter(has_effective_from), lake, job, process_batch, trigger
    )
    return current_profiles.read()
