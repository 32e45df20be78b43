"""Weighted source mixing, into shards that each approximate a random sample of the mix.

Each source's documents are ordered by a sampling hash (`ticket`). That order repeats every epoch
until the source reaches its target, and the resulting stream is split into an exact quota of blocks.
A binary tree divides the quotas among the output shards, with a multivariate hypergeometric draw at
each node. Each shard then takes its range of every source's permuted blocks and shuffles them locally.

A row's blocks are derived from its hash and two small lookup tables, so the texts are read twice and shuffled once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    least,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from tallyhouse.llm.corpus import (
    SAMPLING_HASH_BITS,
    collect_at_most,
    document_key,
    ticket,
    text_or_empty,
    word_count,
)
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.sizing import estimate_size_bytes
from tallyhouse.storage.scratch import materialize

# These limits bound everything that is collected or broadcast: one row per source and one row per block.
MAX_SOURCES = 100_000
MAX_BLOCKS = 1 << 21

_BLOCKS_PER_SHARD = 128
_MIN_TASK_BYTES = 4 << 20
# The length of one epoch in a source's stream.
_EPOCH_SPAN = 1 << SAMPLING_HASH_BITS
# Number of leading bits of the cutoff hash that are resolved after each search step.
_PREFIX_BITS = (0, 10, 25, SAMPLING_HASH_BITS)

Source = str | None


@dataclass(frozen=True)
class MixResult:
    """The mixed `rows`, and a `sources` summary with the `source_size` and `target` of each `source`."""

    rows: DataFrame
    sources: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float],
    budget: float = 1.0,
    max_epochs: int = 2,
    shards: int = 64,
    seed: int = 0,
    size: Column | None = None,
    key: Column | None = None,
) -> MixResult:
    """Sample `budget` times the corpus size, allocated across `source` values by weight.

    Rows are sampled whole, at most `max_epochs` times, and each source is within half a document of
    its target. The output is ordered by `shard` and shuffled within each shard. The added `shard` and
    `epoch` columns overwrite any existing ones. The result is independent of input partitioning.

    `size` defaults to the word count, and `key`, which identifies a row, to id and text. Rows with
    the same key all count towards the size and are included or excluded together. Null is treated as
    a regular source. Sources with no weight or zero size produce no rows.
    """
    if not 1 <= shards <= MAX_BLOCKS:
        raise ValueError(f"there are from 1 to {MAX_BLOCKS} shards, not {shards}")
    spark = docs.sparkSession
    sampling_hash = ticket(lit(seed), document_key() if key is None else key).alias(
        "ticket"
    )
    size = coalesce(word_count(text_or_empty()) if size is None else size, lit(0))
    doc_hashes = materialize(
        docs.select("source", sampling_hash, size.alias("size")), "mix-tickets"
    )
    sizes = dict(
        collect_at_most(
            doc_hashes.groupBy("source").sum("size"), MAX_SOURCES, "sources"
        )
    )
    targets = compute_source_targets(sizes, weights, budget, max_epochs)

    names = _sort_sources(sizes)
    n_blocks = min(shards * _BLOCKS_PER_SHARD, MAX_BLOCKS)
    block_size = Fraction(sum(targets.values()) or 1, n_blocks)
    quotas = [math.ceil(targets[name] / block_size) for name in names]
    columns = {
        "source": pa.array(names, pa.string()),
        "source_no": pa.array(range(len(names)), pa.int64()),
        "source_size": pa.array([sizes[name] for name in names], pa.int64()),
        "target": pa.array([float(targets[name]) for name in names], pa.float64()),
        "quota": pa.array(quotas, pa.int64()),
    }
    sources = spark.createDataFrame(pa.table(columns))
    hashed_docs = docs.select(
        "source", sampling_hash, struct("*").dropFields("shard", "epoch").alias("row")
    )
    replicated = _replicate_by_epoch(
        hashed_docs, _compute_stream_ends(doc_hashes, sources)
    )
    sharded = replicated.join(
        broadcast(_assign_blocks_to_shards(spark, quotas, shards, seed)),
        ["source_no", "block"],
    )
    n_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        estimate_size_bytes(docs) // _MIN_TASK_BYTES + 1,
    )
    shuffled = _shuffle_within_shards(sharded, shards, n_partitions)
    return MixResult(
        shuffled.select("row.*", "shard", "epoch"),
        sources.select("source", "source_size", "target"),
    )


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float]
) -> dict[Source, float]:
    """Assign weights by cycling through `pattern`, with sources sorted by code point and null last."""
    source_rows = collect_at_most(
        docs.select("source").distinct(), MAX_SOURCES, "sources"
    )
    return dict(zip(_sort_sources([row.source for row in source_rows]), cycle(pattern)))


def compute_source_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_epochs: int,
) -> dict[Source, Fraction]:
    """Compute each source's exact share of the budget, capped at `max_epochs`. Any excess is redistributed by weight."""
    if budget < 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError("neither the budget nor a weight may be negative")
    active_weights = {
        name: Fraction(weights[name]) for name in sizes if weights.get(name)
    }
    remaining_budget = Fraction(budget) * sum(sizes.values())
    remaining_weight = sum(active_weights.values())
    targets = dict.fromkeys(sizes, Fraction(0))
    for name in sorted(
        active_weights, key=lambda name: sizes[name] / active_weights[name]
    ):
        targets[name] = min(
            Fraction(max_epochs * sizes[name]),
            remaining_budget * active_weights[name] / remaining_weight,
        )
        remaining_budget = remaining_budget - targets[name]
        remaining_weight = remaining_weight - active_weights[name]
    return targets


def compute_shard_quotas(
    quotas: Sequence[int], shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per source, the number of blocks assigned to earlier shards and the number assigned to this shard.

    Each node's draw is seeded by its position in the tree, so shards can traverse to their leaves
    independently and still get consistent results.
    """
    counts = np.array(quotas, np.int64)
    offsets = np.zeros_like(counts)
    total = int(counts.sum())
    low = 0
    high = shards
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        left_counts = rng.multivariate_hypergeometric(
            counts, total * middle // shards - total * low // shards
        )
        if shard < middle:
            counts, high = left_counts, middle
        else:
            offsets = offsets + left_counts
            counts = counts - left_counts
            low = middle
    return offsets, counts


def _sort_sources(names: Sequence[Source] | Mapping[Source, int]) -> list[Source]:
    return sorted(names, key=lambda name: (name is None, name))


def _compute_stream_ends(doc_hashes: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute the `end` of each source's stream: all full epochs, plus the rows whose midpoint is within the target."""
    active_sources = sources.filter("target > 0")
    cutoffs = _find_cutoff_hashes(
        doc_hashes,
        active_sources.selectExpr("source", "try_mod(target, source_size) AS lacking"),
    )
    partial_epochs = cutoffs.selectExpr(
        "source", "ticket + int(size / 2 < lacking) AS rest"
    )
    end = expr(
        f"floor(try_divide(target, source_size)) * {_EPOCH_SPAN} + coalesce(rest, 0)"
    )
    streams = null_safe_join(
        active_sources, broadcast(partial_epochs), ["source"], "left"
    ).withColumn("end", end)
    return materialize(streams, "mix-streams")


def _find_cutoff_hashes(doc_hashes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash at which each source's cumulative size reaches its target.

    Returns the hash (`ticket`), its `size` and the amount still needed before it (`lacking`).

    The search narrows the hash by its leading bits, using per-prefix sums with map-side aggregation.
    No source is fully sorted, and a task handles at most 2 ** 15 sums per source, regardless of its size.
    """

    def get_hash_prefix(bits: int) -> Column:
        return shiftright("ticket", SAMPLING_HASH_BITS - bits).alias("prefix")

    cutoffs = targets.filter("lacking > 0").withColumn("prefix", lit(0).cast("long"))
    preceding_size = F.sum("held").over(
        Window.partitionBy("source").orderBy("prefix")
    ) - col("held")
    for known_bits, next_bits in pairwise(_PREFIX_BITS):
        candidates = null_safe_join(
            doc_hashes.select("*", get_hash_prefix(known_bits)),
            broadcast(cutoffs),
            ["source", "prefix"],
            "inner",
        )
        prefix_sizes = candidates.groupBy(
            "source", "lacking", get_hash_prefix(next_bits)
        ).agg(F.sum("size").alias("held"))
        cutoffs = prefix_sizes.withColumn(
            "lacking", col("lacking") - preceding_size
        ).filter("lacking > 0 AND lacking <= held")
    return cutoffs.selectExpr("source", "prefix AS ticket", "held AS size", "lacking")


def _replicate_by_epoch(hashed_docs: DataFrame, streams: DataFrame) -> DataFrame:
    """Replicate each row once per `epoch` that samples it, and add the stream `block` containing each copy."""
    sampled = null_safe_join(
        hashed_docs, broadcast(streams), ["source"], "inner"
    ).filter("ticket < end")
    replicated = sampled.withColumn(
        "epoch",
        expr(f"explode(sequence(0, int((end - ticket - 1) div {_EPOCH_SPAN})))"),
    )
    return replicated.withColumn(
        "block", expr(f"(epoch * {_EPOCH_SPAN} + ticket) div ceil(end / quota)")
    )


def _shuffle_within_shards(
    sharded: DataFrame, shards: int, n_partitions: int
) -> DataFrame:
    """Order rows by `shard`, then randomly within each shard, giving each partition an equal range.

    Shards are equal in size and the hash is uniform, so the partition boundaries are known up front.
    Range partitioning would need another scan of all the texts to find them.
    """
    with_sort_key = sharded.select(
        "row", "shard", "epoch", xxhash64("ticket", "epoch").alias("place")
    )
    relative_position = (col("shard") + (col("place") / 2.0**64 + 0.5)) / shards
    partition_id = least(
        (relative_position * n_partitions).cast("int"), lit(n_partitions - 1)
    )
    return with_sort_key.repartitionById(
        n_partitions, partition_id
    ).sortWithinPartitions("shard", "place")


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: Sequence[int], shards: int, seed: int
) -> DataFrame:
    """Build a lookup table from (`source_no`, `block`) to `shard`."""
    batch_columns = ["source_no", "block", "shard"]

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source_quotas = np.array(quotas, np.int64)
        # Multiplying by a stride that is coprime with the quota permutes the blocks.
        strides, shifts = np.random.default_rng(seed).integers(
            1, MAX_BLOCKS, (2, len(quotas))
        )
        while (
            has_common_factor := np.gcd(strides, source_quotas.clip(min=1)) > 1
        ).any():
            strides += has_common_factor
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            offsets, counts = compute_shard_quotas(quotas, shards, shard, seed)
            source_ids = np.repeat(np.arange(len(counts)), counts)
            ranks = (
                np.arange(len(source_ids))
                + (offsets + counts - np.cumsum(counts))[source_ids]
            )
            blocks = (ranks * strides[source_ids] + shifts[source_ids]) % source_quotas[
                source_ids
            ]
            yield pa.record_batch(
                [source_ids, blocks, np.full(len(source_ids), shard, np.int32)],
                names=batch_columns,
            )

    return materialize(
        spark.range(shards).mapInArrow(
            assign_blocks, "source_no long, block long, shard int"
        ),
        "mix-blocks",
    )
