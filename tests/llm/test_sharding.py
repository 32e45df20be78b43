"""Test that shards are balanced, colocate groups and round-trip without data loss."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import count_distinct

from tallyhouse.llm.queries import shard_documents
from tallyhouse.llm.sharding import assign_shards, place_by_dot_product, write_shards
from tests.llm.corpus import sort_rows, edge_case_rows, generate_text, table


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return list(shards.values())


def skew_ratio(shards, metric):
    loads = [sum(map(metric, shard_rows)) for shard_rows in shards]
    return max(loads) / min(loads)


def test_places_groups_by_dot_product_of_demand_and_capacity():
    capacity = np.array([[10, 1, 9], [10, 9, 1], [1, 99, 99]])
    assert place_by_dot_product(
        np.array([[2, 5, 1], [2, 1, 5], [50, 1, 1]]), capacity
    ).tolist() == [1, 0, 0]


def test_balances_bytes_tokens_and_rows_with_multiple_lanes(spark):
    rows = [(n, generate_text(n, 3 + n * n % 41)) for n in range(4000)]
    shards = group_by_shard(
        assign_shards(table(spark, rows), 4, lane_groups=100).collect()
    )
    assert len(shards) == 4 and skew_ratio(shards, lambda row: row.size) < 1.01
    assert (
        skew_ratio(shards, lambda row: row.tokens) < 1.02
        and skew_ratio(shards, lambda row: 1) < 1.02
    )


def test_skewed_group_and_edge_cases_round_trip(spark, tmp_path, as_if_large):
    rows = (
        [(n, generate_text(n, 200)) for n in range(400)]
        + [(n, "same") for n in range(400, 700)]
        + edge_case_rows()
    )
    docs_df = table(spark, rows)
    assignment_df = assign_shards(docs_df, 3)
    assigned_rows = assignment_df.select(
        "document.doc_id", "size", "text_crc32", "shard", "slot"
    ).collect()
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert sort_rows(row[:3] for row in assigned_rows) == sort_rows(
        (doc_id, len(text_bytes) + 8, zlib.crc32(text_bytes))
        for doc_id, text_bytes in encoded_rows
    )
    assert skew_ratio(group_by_shard(assigned_rows), lambda row: row.size) < 1.02

    write_shards(docs_df, assignment_df, f"{tmp_path}/shards")
    stored_df = spark.read.parquet(f"{tmp_path}/shards")
    assert sort_rows(stored_df.select("doc_id", "text")) == sort_rows(rows)
    assert (
        stored_df.groupBy("text")
        .agg(count_distinct("shard").alias("shards"))
        .filter("shards > 1")
        .isEmpty()
    )


def test_split_oversized_only_splits_groups_above_target_shard_size(spark):
    rows = [(n, generate_text(n // 2, 20 + n // 2 % 30)) for n in range(2000)] + [
        (n, generate_text(-1, 40)) for n in range(2000, 3000)
    ]
    assigned_rows = assign_shards(
        table(spark, rows + [(None, None)] * 2), 8, split_oversized=True
    ).collect()
    shards = group_by_shard(assigned_rows)
    assert len(assigned_rows) == 3002 and len(shards) == 8
    assert (
        skew_ratio(shards, lambda row: row.size) < 1.02
        and skew_ratio(shards, lambda row: 1) < 1.05
    )
    shards_by_crc = defaultdict(set)
    for row in assigned_rows:
        shards_by_crc[row.text_crc32].add(row.shard)
    assert [crc for crc, shard_ids in shards_by_crc.items() if len(shard_ids) > 1] == [
        zlib.crc32(generate_text(-1, 40).encode())
    ]


@pytest.mark.parametrize("split_oversized", [False, True])
def test_empty_input_returns_no_rows(spark, split_oversized):
    assert (
        assign_shards(table(spark, []), 3, split_oversized=split_oversized).count() == 0
    )


def test_job_produces_24_balanced_shards(spark, medium_extracts):
    shards = group_by_shard(shard_documents(spark, medium_extracts).collect())
    assert (
        len(shards) == 24
        and sum(map(len, shards)) == 1000
        and skew_ratio(shards, lambda row: row.size) < 1.01
    )
