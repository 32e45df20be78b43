"""Test top-k vector search against a brute-force reference."""

import numpy as np

from tallyhouse.llm.kdtree import NO_SCORE, SCORE_LIMIT, TopKSearch, build_tree
from tallyhouse.llm.queries import nearest_embeddings
from tallyhouse.llm.vector_search import quantize, top_inner_products
from tests.llm.corpus import sort_rows, table
from tests.support.compare import assert_same_rows, run_reference_query

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors: dict, query_ids, k):
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vectors[vec_id]))
            for vec_id in vectors
            if vec_id != query_id
        }
        top_k = sorted(
            (-max(-SCORE_LIMIT, min(score, SCORE_LIMIT)), vec_id)
            for vec_id, score in scores.items()
        )[:k]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        )


def test_top_k_is_exact_across_shards_and_blocks_with_ties(spark):
    valid_vectors = dict(
        enumerate(np.random.default_rng(1).integers(-4, 5, (300, 3)).tolist())
    )
    valid_vectors |= dict.fromkeys(range(300, 450), [4, 4, 4])
    valid_vectors |= {
        450: [],
        455: [7],
        460: [2**55 + 1, -(2**55), 1],
        465: [2**40, 0, 0, 9],
    }
    rows = [
        *valid_vectors.items(),
        (0, valid_vectors[0]),
        (5, [9, 9, 9]),
        (470, None),
        (475, [1, None, 1]),
        (None, [8, 8, 8]),
    ]
    vectors_df = table(spark, rows, VECTOR_SCHEMA)
    result_df = top_inner_products(
        vectors_df,
        vectors_df.filter("vec_id % 5 = 0"),
        shard_rows=45,
        block_rows=40,
        leaf_rows=4,
    )
    assert sort_rows(result_df) == sort_rows(
        brute_force_top_k(
            valid_vectors, [vec_id for vec_id in valid_vectors if vec_id % 5 == 0], 10
        )
    )


def test_handles_fewer_than_k_vectors_and_empty_input(spark):
    pair_df = table(spark, [(1, [2]), (2, [-3])], VECTOR_SCHEMA)
    empty_df = table(spark, [], VECTOR_SCHEMA)
    assert sort_rows(
        top_inner_products(pair_df, pair_df.limit(1), exclude_own_id=False)
    ) == [(1, 1, 1, 4), (1, 2, 2, -6)]
    assert top_inner_products(empty_df, empty_df).count() == 0


def test_quantize_floors_components_and_nulls_non_finite_values(spark):
    floats_df = table(
        spark,
        [([0.5, -0.0001, float("nan"), float("-inf"), None],), (None,)],
        "raw array<float>",
    )
    assert sort_rows(floats_df.select(quantize("raw", 1024))) == [
        (None,),
        ([512, -1, None, None, None],),
    ]


def test_bounding_boxes_and_score_lower_bounds_prune_tree():
    vectors = np.random.default_rng(2).integers(-1000, 1000, (20_000, 3))
    tree = build_tree(np.arange(len(vectors)), vectors, 32)
    queries = vectors[:20]
    cold_search = TopKSearch(queries, None, np.full(20, NO_SCORE), 5).run(tree)
    warm_search = TopKSearch(queries, None, cold_search.floors, 5).run(tree)
    assert (cold_search.scores == -np.sort(-queries @ vectors.T)[:, :5]).all() and (
        warm_search.ids == cold_search.ids
    ).all()
    assert (
        warm_search.pairs_scored
        < cold_search.pairs_scored
        < 0.2 * len(queries) * len(vectors)
    )


def test_job_matches_reference_sql(spark, medium_extracts):
    assert_same_rows(
        nearest_embeddings(spark, medium_extracts),
        run_reference_query("nearest_embeddings", medium_extracts),
    )
