"""Assign documents to shards that are balanced by bytes, tokens and row count simultaneously.

This is vector bin packing with the dot-product heuristic (Panigrahy et al., 2011). In descending
size order, each document group is assigned to the shard whose residual capacity has the highest
dot product with the group's demand vector, among the shards with enough free bytes.

For parallelism, groups are processed in a few size classes (waves). Each wave is hash-partitioned
into lanes, and each lane is packed against its share of the residual capacity. Only aggregate
loads are collected to the driver.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    crc32,
    floor,
    greatest,
    isnull,
    lit,
    log,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.corpus import document_key, text_or_empty, word_count
from tallyhouse.operators.dedupe import keep_first
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import numbered
from tallyhouse.storage.scratch import materialize

# Storage overhead per document in bytes, in addition to its text.
RECORD_OVERHEAD = 8

_LOAD_COLUMNS = ("size", "tokens", "rows")
# Maximum size ratio between groups in the same wave.
_WAVE_RATIO = 64
# Number of subgroups per average shard load when splitting an oversized group.
_PARTS_PER_SHARD = 256


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    group: Column | None = None,
    tokens: Column | None = None,
    split_oversized: bool = False,
    lane_groups: int = 20_000,
) -> DataFrame:
    """Assign each row a `shard` and a `slot`, numbered consecutively from 0 within the shard.

    The result also includes `document`, `size`, `tokens` and `text_crc32`.

    Rows with the same `group` (the text by default) share a shard. Duplicate rows also share a
    shard, but get separate slots. A group larger than the average shard load produces an oversized
    shard, and the remaining load is balanced across the others. With `split_oversized`, such groups
    are spread across shards to keep all of them balanced. `tokens` defaults to the word count, and
    nulls count as 0.
    """
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard, not {num_shards}")
    doc_sizes = docs.select(
        document_key().alias("document"),
        xxhash64(text_or_empty() if group is None else group).alias("group"),
        (octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD).alias("size"),
        coalesce(word_count(text_or_empty()) if tokens is None else tokens, lit(0))
        .cast("long")
        .alias("tokens"),
        lit(1).alias("rows"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    )
    doc_sizes = materialize(doc_sizes, "document-sizes")
    if split_oversized:
        doc_sizes = _split_oversized_groups(doc_sizes, num_shards)
    group_assignments, loads = _place_groups(doc_sizes, num_shards, lane_groups)
    assigned = lookup_join(
        doc_sizes, group_assignments, ["group"], "inner", row_id=["document"]
    ).drop("group", "rows")
    shard_offsets = lit((np.cumsum(loads[:, -1]) - loads[:, -1] + 1).tolist())
    indexed = numbered(assigned, ["shard", "document"], "slot")
    return indexed.withColumn("slot", col("slot") - shard_offsets[col("shard")])


def write_shards(docs: DataFrame, assignments: DataFrame, output_dir: str) -> None:
    """Write documents as Parquet to a new directory, partitioned by shard and sorted by slot.

    Existing `shard` and `slot` columns are overwritten. Rows with the same id and text are written
    as copies of one representative row.
    """
    keyed_docs = docs.select(
        document_key().alias("document"),
        struct("*").dropFields("shard", "slot").alias("row"),
    )
    deduplicated = keep_first(
        keyed_docs, ["document"], [col("row").dropFields("text").cast("string")]
    )
    assigned = lookup_join(
        assignments, deduplicated, ["document"], "inner", row_id=["shard", "slot"]
    )
    partitioned = assigned.select("row.*", "shard", "slot").repartitionByRange(
        "shard", "slot"
    )
    partitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_dir)


def place_by_dot_product(demands: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Greedily assign each row of `demands` to a shard, using the one with the most free bytes if none has enough."""
    residual = capacity.astype(float)
    assignments = np.empty(len(demands), np.int32)
    free_bytes = residual[:, 0]
    for index, demand in enumerate(demands):
        shard = np.where(
            free_bytes >= demand[0],
            np.maximum(residual, 0) @ demand,
            free_bytes - demand[0],
        ).argmax()
        residual[shard] -= demand
        assignments[index] = shard
    return assignments


def _split_oversized_groups(doc_sizes: DataFrame, num_shards: int) -> DataFrame:
    """Salt the key of each `group` that exceeds the average shard load in any dimension.

    Fewer than `num_shards` groups can be oversized per dimension, which bounds the broadcast size.
    """
    group_shares = (
        doc_sizes.groupBy("group")
        .agg(*_sums())
        .select(
            "group",
            (_dominant_share(_compute_totals(doc_sizes)) * num_shards).alias("shares"),
        )
    )
    oversized = materialize(group_shares.filter("shares > 1"), "oversized-groups")
    salt = pmod(xxhash64("document"), ceil(col("shares") * _PARTS_PER_SHARD))
    salted_group = when(isnull("shares"), col("group")).otherwise(
        xxhash64("group", salt)
    )
    return (
        doc_sizes.join(broadcast(oversized), "group", "left")
        .withColumn("group", salted_group)
        .select(*doc_sizes.columns)
    )


def _sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in _LOAD_COLUMNS]


def _compute_totals(doc_sizes: DataFrame) -> np.ndarray:
    return np.array([total or 1 for total in doc_sizes.agg(*_sums()).first()])


def _dominant_share(totals: np.ndarray) -> Column:
    """Return a group's largest fraction of the total across all load dimensions."""
    return greatest(
        *(col(name) / int(total) for name, total in zip(_LOAD_COLUMNS, totals))
    )


def _place_groups(
    doc_sizes: DataFrame, num_shards: int, lane_groups: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the `group` to `shard` assignments and the resulting load of each shard."""
    sums, totals = _sums(), _compute_totals(doc_sizes)
    groups = (
        doc_sizes.groupBy("group")
        .agg(*sums)
        .withColumn("wave", floor(-log(float(_WAVE_RATIO), _dominant_share(totals))))
    )
    groups = materialize(groups, "group-sizes")
    # Each lane needs enough groups for its share of a shard to exceed the wave's largest group.
    lane_groups = max(lane_groups, len(_LOAD_COLUMNS) * _WAVE_RATIO * num_shards)

    loads = np.zeros((num_shards, len(_LOAD_COLUMNS)), np.int64)
    assignments = [groups.select("group", lit(0).alias("shard")).filter(lit(False))]
    for wave, num_groups, *wave_demands in sorted(
        groups.groupBy("wave").agg(count("*"), *sums).collect()
    ):
        lane = pmod("group", lit(math.ceil(num_groups / lane_groups)))
        lanes = groups.filter(col("wave") == wave).select(
            "group", *_LOAD_COLUMNS, lane.alias("lane")
        )
        capacity_per_demand = _residual_capacity(loads, totals) / np.maximum(
            wave_demands, 1
        )
        assigned = materialize(
            _place_lanes(lanes, capacity_per_demand, totals), "placed-groups"
        )
        for shard, *load in assigned.groupBy("shard").agg(*sums).collect():
            loads[shard] += load
        assignments.append(assigned.select("group", "shard"))
    return reduce(DataFrame.union, assignments), loads


def _residual_capacity(loads: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return each shard's capacity below the target level, found by water-filling with the unassigned load."""
    shard_counts = np.arange(1, len(loads) + 1)[:, None]
    target_level = (
        (totals - loads.sum(axis=0) + np.sort(loads, axis=0).cumsum(axis=0))
        / shard_counts
    ).min(axis=0)
    return np.maximum(target_level - loads, 0)


def _place_lanes(
    lanes: DataFrame, capacity_per_demand: np.ndarray, totals: np.ndarray
) -> DataFrame:
    def pack_lane(lane: pa.Table) -> pa.Table:
        lane = lane.drop_columns("lane").sort_by(
            [("size", "descending"), ("group", "ascending")]
        )
        demands = (
            np.column_stack([lane[name].to_numpy() for name in _LOAD_COLUMNS]) / totals
        )
        return lane.append_column(
            "shard",
            pa.array(
                place_by_dot_product(demands, capacity_per_demand * demands.sum(axis=0))
            ),
        )

    return lanes.groupBy("lane").applyInArrow(
        pack_lane, "group long, size long, tokens long, rows long, shard int"
    )
