"""Deduplication and aggregation state for the streaming jobs, stored as tables in the lake.

Spark's built-in streaming deduplication keeps the first row it sees, and its aggregations do not support
retractions. Here a higher-priority row may arrive at any time and must replace the existing one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.functions.money import sum_dollars
from tallyhouse.operators.dedupe import keep_first
from tallyhouse.storage.incremental import IncrementalTable
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.tables import conform_to_schema


@dataclass(frozen=True)
class ChangeSet:
    """The rows a batch added to a table, and the existing rows they replaced."""

    added: DataFrame
    displaced: DataFrame | None


def upsert_by_priority(
    table: IncrementalTable,
    batch_id: int,
    df: DataFrame,
    order_by: Sequence[Column | str],
) -> ChangeSet:
    """Upsert `df`, keeping the row that sorts first by `order_by` for each key. Ties keep the existing row.

    Only the keys in the batch are looked up, and only inserted or updated rows are written.
    """
    key_cols = list(table.spec.key)
    candidates_df = keep_first(conform_to_schema(df, table.spec), key_cols, order_by)
    if not table.batches(before=batch_id):
        table.commit(batch_id, candidates_df)
        return ChangeSet(table.added_by(batch_id), None)

    candidates_df = materialize(candidates_df, "candidates")
    existing_df = materialize(table.read(before=batch_id, keys=candidates_df), "stored")
    combined_df = existing_df.withColumn("_is_new", lit(False)).unionByName(
        candidates_df.withColumn("_is_new", lit(True))
    )
    added_df = materialize(
        keep_first(combined_df, key_cols, [*order_by, "_is_new"]).filter("_is_new"),
        "added",
    )
    replaced_df = existing_df.join(added_df, key_cols, "left_semi")
    table.commit(batch_id, added_df, replaces=replaced_df)
    return ChangeSet(table.added_by(batch_id), replaced_df)


def update_aggregates(
    table: IncrementalTable,
    batch_id: int,
    count_col: str,
    additions: DataFrame,
    retractions: DataFrame | None,
) -> None:
    """Apply additions and retractions to a small table of sums per key. Delete keys whose `count_col` drops to 0."""
    key_cols = table.spec.key
    sum_funcs: dict[str, Callable[[str], Column]] = {
        name: sum_dollars if dtype == "double" else F.sum
        for name, dtype in table.spec.columns.items()
        if name not in key_cols
    }
    if not table.batches(before=batch_id):
        table.commit(batch_id, additions)
        return
    partial_sums = table.read(before=batch_id).unionByName(additions)
    if retractions is not None:
        partial_sums = partial_sums.unionByName(
            retractions.withColumns({name: -col(name) for name in sum_funcs})
        )
    updated_totals = partial_sums.groupBy(*key_cols).agg(
        *(sum_func(name).alias(name) for name, sum_func in sum_funcs.items())
    )
    table.commit_difference(
        batch_id, materialize(updated_totals.filter(col(count_col) > 0), "sums")
    )
