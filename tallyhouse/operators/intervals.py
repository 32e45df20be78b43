"""Point-in-time joins that match dated rows to the SCD Type 2 versions in effect on their date."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    unix_date,
    when,
    xxhash64,
)

from tallyhouse.functions.dates import ceil_to_date
from tallyhouse.operators.joins import HotKeys, lookup_join, many_to_many_join
from tallyhouse.operators.sizing import (
    fits_broadcast,
    has_only_small_inputs,
    get_max_splits,
)
from tallyhouse.storage.scratch import materialize_if_needed

# Skew thresholds: a key is "busy" above this span count, and also "crowded" above this fraction of open-ended spans.
BUSY_SPANS, CROWDED_SHARE = 64, 1 / 8
# Period numbers wrap around, which bounds how often a span is replicated regardless of its length.
PERIOD_DAYS, PERIOD_CYCLE = 16, 32


def to_day_spans(versions: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Convert `[start_col, end_col)` timestamps to the dates `[first_day, end_day)` whose 00:00 they cover.

    A null end is open-ended, and a null start covers nothing. Versions that cover no midnight are
    dropped, so non-overlapping versions produce at most one span per key and day.
    """
    spans = versions.withColumns(
        {"first_day": ceil_to_date(start_col), "end_day": ceil_to_date(end_col)}
    )
    return spans.filter(
        "first_day IS NOT NULL AND (end_day IS NULL OR first_day < end_day)"
    ).drop(start_col, end_col)


class SpanLookup:
    """Reusable lookup over validity spans (see `to_day_spans`) for as-of joins.

    A typical key has only a few spans, and each row is compared with all of them. For a busy key
    (many spans), the date's period is added to the join key, so a row is only compared with nearby
    spans. That does not help for a crowded key, whose many open-ended spans match every later row,
    so its spans are distributed across several tasks instead. Keys with many rows are always salted.

    Busy keys are detected from `outline`, if provided: a DataFrame that is cheaper to scan than the
    spans, with roughly one row per span, containing the key and `is_open`. It never affects results.
    """

    def __init__(self, spans: DataFrame, key: str, outline: DataFrame | None = None):
        self.key = key
        self.spans = (
            spans if fits_broadcast(spans) else materialize_if_needed(spans, "spans")
        )
        self._outline = (
            self.spans.withColumn("is_open", isnull("end_day"))
            if outline is None
            else outline
        )

    def join(
        self,
        df: DataFrame,
        date_col: str,
        how: str,
        row_id: Sequence[str],
        hot: HotKeys | None = None,
    ) -> DataFrame:
        """Join each row to every span with the same key that covers its `date_col`. `how` is `inner` or `left`."""
        spans, join_keys = self.spans, [self.key]
        skewed_keys = [] if has_only_small_inputs(df) else self._busy_keys
        if key_hashes := [key.hash for key in skewed_keys if not key.is_crowded]:
            split_by_period = xxhash64(self.key).isin(key_hashes)
            df = df.withColumn(
                "_period",
                when(split_by_period, pmod(_period(date_col), PERIOD_CYCLE)).otherwise(
                    0
                ),
            )
            spans = _explode_by_period(spans, split_by_period)
            join_keys = [self.key, "_period"]
        range_condition = expr(
            f"first_day <= `{date_col}` AND (end_day IS NULL OR `{date_col}` < end_day)"
        )
        if any(key.is_crowded for key in skewed_keys):
            joined = many_to_many_join(
                df, spans, join_keys, how, row_id, spans.columns, range_condition
            )
        else:
            joined = lookup_join(
                df, spans, join_keys, how, row_id, range_condition, hot
            )
        return joined.drop("_period", "first_day", "end_day")

    @cached_property
    def _busy_keys(self) -> list[Row]:
        """The `hash` and `is_crowded` flag of the keys with the most spans."""
        key_stats = self._outline.groupBy(xxhash64(self.key).alias("hash")).agg(
            count("*").alias("spans"),
            (count_if("is_open") > count("*") * CROWDED_SHARE).alias("is_crowded"),
        )
        skewed_keys = key_stats.filter(col("spans") > BUSY_SPANS)
        return skewed_keys.orderBy(desc("spans")).take(
            get_max_splits(skewed_keys.sparkSession)
        )


def _period(date_col: str) -> Column:
    return floor(unix_date(date_col) / PERIOD_DAYS)


def _explode_by_period(spans: DataFrame, split_by_period: Column) -> DataFrame:
    """Replicate each span matching `split_by_period` into every period of the cycle that it touches."""
    first_period = _period("first_day")
    periods = sequence(
        first_period, least(_period("end_day"), first_period + PERIOD_CYCLE - 1)
    )
    exploded = spans.withColumn(
        "_period", explode(when(split_by_period, periods).otherwise(lit([0])))
    )
    return exploded.withColumn("_period", pmod("_period", PERIOD_CYCLE))
