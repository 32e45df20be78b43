"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and exact tiled comparison.

Distinct fingerprints are partitioned into tiles of bounded size and equal popcount. Tile pairs
whose popcounts differ by more than the Hamming radius cannot contain a match and are skipped. All
other pairs are compared exhaustively in NumPy using XOR and popcount.

Comparing tiles across the whole corpus would be quadratic, so tiles are built within hash buckets.
Each of several masks maps a fingerprint to a bucket based on its masked bits. Any two fingerprints
within the radius agree under at least one mask and share that bucket, so no match is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    get,
    greatest,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.corpus import ascii_lower, document_key, text_or_empty, words
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.dedupe import keep_first, find_duplicate_keys
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import session_settings
from tallyhouse.storage.scratch import materialize

# Batch sizes for comparing fingerprints against a tile and for unpacking hashes into bits.
_STRIP_ROWS = 32
_VOTE_BATCH_ROWS = 1 << 15
_EDGES_PER_TASK = 500_000
_EDGE_SCHEMA = "one long, other long"
# Keep Arrow batches small: shingle hashes are buffered off-heap several times before reaching NumPy.
_SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return the `document` key and 64-bit SimHash `fingerprint` of each row.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles,
    including duplicates, after ASCII lowercasing. A text with fewer than `shingle_words` words is
    treated as a single shingle. A text with no words has fingerprint zero.
    """

    def hash_shingle(start: Column) -> Column:
        return xxhash64(
            concat_ws(
                " ", *(get("words", start + offset) for offset in range(shingle_words))
            )
        )

    starts = sequence(lit(0), greatest(size("words") - shingle_words, lit(0)))
    hashes = when(size("words") > 0, transform(starts, hash_shingle)).otherwise(array())
    tokenized = docs.select(
        document_key().alias("document"),
        words(ascii_lower(text_or_empty())).alias("words"),
    )
    return tokenized.select(
        "document", arrow_udf(_majority_bits, "long")(hashes).alias("fingerprint")
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints share an edge if their Hamming distance is at most `radius`. Texts with no words
    are matched like any other. The component id is null if every id in the component is null.
    """
    doc_fingerprints = _materialize_fingerprints(docs, shingle_words)
    members = materialize(
        _group_fingerprints(doc_fingerprints, radius), "fingerprint-groups"
    )
    with_representatives = lookup_join(
        members,
        _select_representatives(members),
        ["root"],
        "inner",
        row_id=["fingerprint"],
    )
    components = with_representatives.select(
        "fingerprint", col("document.doc_id").alias("component_id")
    )
    doc_ids = doc_fingerprints.select("document.doc_id", "fingerprint")
    joined = lookup_join(
        doc_ids, components, ["fingerprint"], "inner", row_id=["doc_id"]
    )
    return joined.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each `find_near_duplicate_groups` group, unchanged.

    Deduplicating repeated document keys sorts the texts twice, so it is skipped if all keys are unique.
    """
    doc_fingerprints = _materialize_fingerprints(docs, shingle_words)
    representatives = _select_representatives(
        _group_fingerprints(doc_fingerprints, radius)
    )
    # Match the join key types exactly so the join reuses the deduplication shuffle.
    join_key = document_key().cast(representatives.schema["document"].dataType)
    keyed_docs = docs.select(join_key.alias("document"), struct("*").alias("row"))
    if not find_duplicate_keys(doc_fingerprints, ["document"]).isEmpty():
        keyed_docs = keep_first(
            keyed_docs, ["document"], [col("row").dropFields("text").cast("string")]
        )
    return keyed_docs.join(
        representatives.select("document").hint("shuffle_hash"), "document", "left_semi"
    ).select("row.*")


def fingerprint_links(
    distinct_fingerprints: DataFrame,
    radius: int,
    bucket_rows: int = 16_384,
    tile_rows: int = 2048,
) -> DataFrame:
    """Return edges (`one`, `other`) with the same connected components as the graph of all pairs within `radius`.

    Each tile pair emits only a spanning forest, which avoids materializing every edge of a dense component.
    """
    if not 0 <= radius < 64:
        raise ValueError(f"the radius is from 0 to 63 bits, not {radius}")
    group_keys = ["room", "ones"]
    bucket_ids = _bucket_ids(distinct_fingerprints.count(), radius, bucket_rows)
    bucketed = distinct_fingerprints.select(
        "fingerprint",
        bit_count("fingerprint").alias("ones"),
        explode(bucket_ids).alias("room"),
    )
    tile_counts = materialize(
        bucketed.groupBy(*group_keys).agg(ceil(count("*") / tile_rows).alias("parts")),
        "tile-counts",
    )
    with_tile_counts = lookup_join(
        bucketed, tile_counts, group_keys, "inner", row_id=["fingerprint"]
    )
    tile_index = pmod(xxhash64("fingerprint"), col("parts"))
    tiles = with_tile_counts.groupBy(*group_keys, tile_index.alias("part")).agg(
        collect_list("fingerprint").alias("tile")
    )

    def add_other_prefix(df: DataFrame) -> DataFrame:
        return df.withColumnsRenamed(
            {name: f"other_{name}" for name in df.columns if name != "room"}
        )

    within_radius = tile_counts.withColumn(
        "other_ones", explode(sequence("ones", col("ones") + radius))
    )
    tile_pairs = (
        within_radius.join(add_other_prefix(tile_counts), ["room", "other_ones"])
        .withColumn("part", expr("explode(sequence(0, parts - 1))"))
        .join(tiles, [*group_keys, "part"])
        .withColumn(
            "other_part",
            expr("explode(sequence(if(ones = other_ones, part, 0), other_parts - 1))"),
        )
        .join(add_other_prefix(tiles), ["room", "other_ones", "other_part"])
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                _find_tile_edges(
                    left.values.to_numpy(), right.values.to_numpy(), radius
                )
                for left, right in zip(*batch)
            ]
            yield pa.record_batch(
                list(_build_spanning_forest(np.hstack(edges))), names=["one", "other"]
            )

    edges = materialize(
        tile_pairs.select("tile", "other_tile").mapInArrow(compare_tiles, _EDGE_SCHEMA),
        "fingerprint-links",
    )
    return edges.coalesce(edges.count() // _EDGES_PER_TASK + 1).mapInArrow(
        _merge_forests, _EDGE_SCHEMA
    )


def build_bucket_masks(
    num_fingerprints: int, radius: int, bucket_rows: int
) -> list[int]:
    """Return unsigned bitmasks such that any two fingerprints within `radius` agree under at least one.

    When the bits are split into `radius + k` bands, at least k bands match (Manku et al., 2007), so
    each combination of k bands forms a mask. A larger k needs more masks, but they are wider and can
    populate more buckets. k is chosen to minimize comparisons for `num_fingerprints` and never affects
    which matches are found.
    """

    def estimate_comparisons(k: int) -> float:
        min_mask_bits = 64 // (radius + k) * k
        return math.comb(radius + k, k) * max(
            bucket_rows, num_fingerprints / 2**min_mask_bits
        )

    k = min(range(1, 65 - radius), key=estimate_comparisons)
    boundaries = [64 * band // (radius + k) for band in range(radius + k + 1)]
    return [
        sum(bands)
        for bands in combinations(
            [2**high - 2**low for low, high in pairwise(boundaries)], k
        )
    ]


def _materialize_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    with session_settings(docs.sparkSession, _SMALL_BATCH_SETTINGS):
        return materialize(fingerprints(docs, shingle_words), "fingerprints")


def _group_fingerprints(doc_fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return each distinct `fingerprint` with its `first` document and its component's `root` fingerprint."""
    first_doc = F.min(struct(isnull("document.doc_id").alias("lacks_id"), "document"))
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(first_doc.alias("first")),
        "distinct-fingerprints",
    )
    roots = connected_components(
        fingerprint_links(distinct_fingerprints, radius), "one", "other"
    )
    joined = distinct_fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined.withColumn("root", coalesce("root", "fingerprint"))


def _select_representatives(members: DataFrame) -> DataFrame:
    return members.groupBy("root").agg(F.min("first")["document"].alias("document"))


def _bucket_ids(num_fingerprints: int, radius: int, bucket_rows: int) -> Column:
    buckets_per_mask = max(1, math.ceil(num_fingerprints / bucket_rows))
    signed_masks = (
        np.array(build_bucket_masks(num_fingerprints, radius, bucket_rows), np.uint64)
        .view(np.int64)
        .tolist()
    )
    hashes = [xxhash64(col("fingerprint").bitwiseAND(mask)) for mask in signed_masks]
    return array(
        *(
            i * buckets_per_mask + pmod(hash_col, lit(buckets_per_mask))
            for i, hash_col in enumerate(hashes)
        )
    )


def _majority_bits(hashes: pa.Array) -> pa.Array:
    hash_bytes = hashes.values.to_numpy().view(np.uint8).reshape(-1, 8)
    offsets = hashes.offsets.to_numpy()
    bit_counts = np.zeros((len(hashes), 64), np.int64)
    for row, (row_start, row_end) in enumerate(pairwise(offsets.tolist())):
        for start in range(row_start, row_end, _VOTE_BATCH_ROWS):
            bits = np.unpackbits(
                hash_bytes[start : min(start + _VOTE_BATCH_ROWS, row_end)]
            ).reshape(-1, 64)
            bit_counts[row] += bits.sum(axis=0, dtype=np.uint16)
    return pa.array(
        np.packbits(2 * bit_counts > np.diff(offsets)[:, None]).view(np.int64)
    )


def _find_tile_edges(
    left_tile: np.ndarray, right_tile: np.ndarray, radius: int
) -> np.ndarray:
    """Return a spanning forest of the matches between two tiles as a (2, n) array of fingerprints."""
    left = left_tile.view(np.uint64)[:, None]
    right = right_tile.view(np.uint64)
    matches = [
        start * len(right)
        + np.flatnonzero(
            np.bitwise_count(left[start : start + _STRIP_ROWS] ^ right) <= radius
        )
        for start in range(0, len(left), _STRIP_ROWS)
    ]
    rows, columns = np.divmod(np.concatenate(matches), len(right))
    return _build_spanning_forest(np.stack([left_tile[rows], right_tile[columns]]))


def _merge_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract bounded batches of edges into star graphs to reduce distributed connected-components passes."""
    buffer, num_edges = [], 0
    for batch in chain(batches, [None]):
        if buffer and (batch is None or num_edges >= _EDGES_PER_TASK):
            yield pa.record_batch(
                list(_build_spanning_forest(np.hstack(buffer))), names=["one", "other"]
            )
            buffer, num_edges = [], 0
        if batch is not None:
            buffer.append([column.to_numpy() for column in batch])
            num_edges += len(batch)


def _build_spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Return an edge from each non-root node to its root, the smallest node in its connected component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]
