"""Exact top-k search by inner product, with a KD-tree per shard.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size, and neither
is collected or broadcast. Each block first searches one shard. A query's k-th score in that shard
is then used as a lower bound in all other shards, so they can prune from the root node onward.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.kdtree import NO_SCORE, TopKSearch, build_tree
from tallyhouse.operators.dedupe import top_per_key
from tallyhouse.storage.scratch import materialize

# Queries per tree traversal. Batching turns the scoring at each leaf into one matrix multiplication.
_BATCH_QUERIES = 512


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component x to floor(scale * x) so scores are exact. Non-finite components become null."""

    def quantize_component(value: Column) -> Column:
        return when(F.abs(value) < float("inf"), floor(value.cast("double") * scale))

    return transform(vector, quantize_component)


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    exclude_own_id: bool = True,
    shard_rows: int = 16_384,
    block_rows: int = 16_384,
    leaf_rows: int = 256,
) -> DataFrame:
    """Return the top `k` vectors per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs have `vec_id` and an integer `vector`. Rows with a null id, vector or component are
    ignored. Rows are deduplicated by id, keeping the smallest vector. Shorter vectors are
    zero-padded, and scores that overflow a long saturate. Ties are broken by the smaller id.
    """
    vectors, queries = materialize(_get_valid_vectors(vectors), "vectors"), materialize(
        _get_valid_vectors(queries), "queries"
    )
    num_shards = max(
        math.ceil(vectors.count() / shard_rows),
        vectors.sparkSession.sparkContext.defaultParallelism,
    )
    num_blocks = max(math.ceil(queries.count() / block_rows), 1)
    vectors = vectors.withColumn("shard", _hash_partition_id(num_shards)).withColumn(
        "block", _explode_partition_ids(num_blocks)
    )
    queries = queries.withColumn("block", _hash_partition_id(num_blocks))
    first_shard = col("block") % num_shards

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k, exclude_own_id, leaf_rows)

    def search(query_df: DataFrame, shard_filter: Column) -> DataFrame:
        cogrouped = (
            vectors.filter(shard_filter)
            .groupBy("shard", "block")
            .cogroup(query_df.filter(shard_filter).groupBy("shard", "block"))
        )
        return cogrouped.applyInArrow(
            search_shard, "query_id long, place long, vec_id long, score long"
        )

    unbounded_queries = queries.withColumns(
        {"shard": first_shard, "floor": lit(NO_SCORE)}
    )
    initial_matches = materialize(
        search(unbounded_queries, col("shard") == first_shard), "first-matches"
    )
    lower_bounds = initial_matches.filter(col("place") == k - 1).selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    bounded_queries = queries.join(lower_bounds, "vec_id", "left").withColumn(
        "shard", _explode_partition_ids(num_shards)
    )
    matches = initial_matches.union(
        search(bounded_queries, col("shard") != first_shard)
    )
    ranked = top_per_key(matches, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    valid_df = typed_df.filter(
        isnotnull("vec_id") & forall("vector", lambda component: component.isNotNull())
    )
    return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, exclude_own_id: bool, leaf_rows: int
) -> pa.Table:
    results = [np.empty((4, 0), np.int64)]
    if len(shard) and len(block):
        num_dims = max(
            1,
            *(
                pc.max(pc.list_value_length(table["vector"])).as_py()
                for table in (shard, block)
            ),
        )
        tree = build_tree(
            shard["vec_id"].to_numpy(), _to_matrix(shard["vector"], num_dims), leaf_rows
        )
        query_ids = block["vec_id"].to_numpy()
        queries = _to_matrix(block["vector"], num_dims)
        lower_bounds = block["floor"].fill_null(NO_SCORE).to_numpy()
        for start in range(0, len(block), _BATCH_QUERIES):
            batch = slice(start, start + _BATCH_QUERIES)
            top_k = TopKSearch(
                queries[batch],
                query_ids[batch] if exclude_own_id else None,
                lower_bounds[batch],
                k,
            ).run(tree)
            rows, ranks = np.nonzero(top_k.scores != NO_SCORE)
            results.append(
                np.stack(
                    [
                        query_ids[batch][rows],
                        ranks,
                        top_k.ids[rows, ranks],
                        top_k.scores[rows, ranks],
                    ]
                )
            )
    return pa.table(
        list(np.hstack(results)), names=["query_id", "place", "vec_id", "score"]
    )


def _to_matrix(vectors: pa.ChunkedArray, num_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), num_dims), np.int64)
    matrix[np.arange(num_dims) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
