"""Tests for sampling sources to their target sizes and allocating them exactly across shards."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tallyhouse.llm import mixing
from tallyhouse.llm.corpus import ticket
from tallyhouse.llm.mixing import (
    mix_sources,
    compute_shard_quotas,
    compute_source_targets,
)
from tallyhouse.llm.queries import mix_documents
from tests.llm.corpus import (
    sort_rows,
    edge_case_rows,
    generate_text,
    table,
    split_words,
)
from tests.support.compare import explain_plan

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def make_rows_with_source():
    rows = [
        (n, generate_text(n, 5 + n % 20), ("big", "big", "big", "Z", "é", None)[n % 6])
        for n in range(600)
    ]
    return rows + [(700, "", "wordless")]


def test_redistributes_excess_budget_from_capped_sources():
    sizes = {"a": 10, "b": 150, "c": 640, "d": 0, "e": 200}
    weights = {"a": 3, "b": 1, "c": 2, "d": 5}
    assert compute_source_targets(sizes, weights, 1, 2) == {
        "a": 20,
        "b": 300,
        "c": 680,
        "d": 0,
        "e": 0,
    }
    assert compute_source_targets(sizes, weights, 9, 2)["c"] == 1280


def test_shard_ranges_are_disjoint_and_sum_to_quotas():
    quotas = [5000, 0, 1, 2003]
    allocated = np.zeros(4, int)
    first_source_counts = []
    for shard in range(7):
        offsets, counts = compute_shard_quotas(quotas, 7, shard, seed=1)
        assert (offsets == allocated).all() and counts.sum() in (1000, 1001)
        allocated += counts
        first_source_counts.append(counts[0])
    assert (
        allocated.tolist() == quotas
        and len(set(first_source_counts)) > 1
        and max(abs(np.array(first_source_counts) - 714)) < 60
    )


def test_shards_are_mixed_and_do_not_depend_on_partitioning(spark):
    docs = table(spark, make_rows_with_source(), SOURCE_DOCUMENT_SCHEMA)
    weights = {"big": 1, "Z": 1, None: 1, "wordless": 1}
    mixed, mixed_repartitioned = (
        mix_sources(df, weights, budget=0.9, shards=3).rows.collect()
        for df in (docs, docs.repartition(3))
    )
    assert mixed == mixed_repartitioned and [row.shard for row in mixed] == sorted(
        row.shard for row in mixed
    )
    assert max(Counter((row.doc_id, row.epoch) for row in mixed).values()) == 1
    assert all(
        35 < count < 85
        for count in Counter((row.shard, row.source) for row in mixed).values()
    )
    assert {row.source for row in mixed[:30]} == {"big", "Z", None} and mixed[
        0
    ].ticket == "extra"


def test_partitions_are_balanced_and_ordered_without_range_partitioning(
    spark, monkeypatch
):
    docs = spark.range(8000).selectExpr(
        "id AS doc_id", "'some words' AS text", "string(id % 2) AS source"
    )
    single_task_rows = mix_sources(docs, {"0": 1, "1": 2}, shards=3).rows.collect()
    monkeypatch.setattr(mixing, "_MIN_TASK_BYTES", 1)
    partitioned_df = mix_sources(docs, {"0": 1, "1": 2}, shards=3).rows.withColumn(
        "task", spark_partition_id()
    )
    rows = partitioned_df.collect()
    assert [row[:-1] for row in rows] == list(
        map(tuple, single_task_rows)
    ) and "rangepartitioning" not in explain_plan(partitioned_df)
    assert [
        900 < count < 1100 for count in Counter(row.task for row in rows).values()
    ] == [True] * 8


def test_job_meets_each_target_within_half_a_document(spark, tmp_path, as_if_large):
    rows = make_rows_with_source() + [(*row, "odd") for row in edge_case_rows()]
    table(spark, rows, SOURCE_DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = mix_documents(spark, str(tmp_path)).collect()
    assert sort_rows((row.doc_id, row.size) for row in result) == sort_rows(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in result)

    weights = {"Z": 3, "big": 1, "odd": 2, "wordless": 3, "é": 1, None: 2}
    sizes = {
        source: sum(row.size for row in result if row.source == source)
        for source in weights
    }
    for source, target in compute_source_targets(sizes, weights, 1.5, 2).items():
        source_rows = [row for row in result if row.source == source]
        assert {(row.source_size, row.target) for row in source_rows} == {
            (sizes[source], float(target))
        }
        assert sum(row.taken for row in source_rows) == pytest.approx(
            float(target), abs=max(row.size for row in source_rows) / 2
        )


@pytest.mark.parametrize("budget", [0.00001, 0.37, 1.0, 1.62])
def test_samples_large_source_in_hash_order_up_to_target(spark, budget):
    docs = spark.range(20_000).selectExpr(
        "id", "string(NULL) AS source", "id % 7 AS words"
    )
    sorted_rows = docs.orderBy(ticket(lit(0), "id")).collect()
    full_epochs, remainder = divmod(
        budget * sum(row.words for row in sorted_rows),
        sum(row.words for row in sorted_rows),
    )
    expected = [
        (row.id, epoch) for row in sorted_rows for epoch in range(int(full_epochs))
    ]
    end_offsets = np.cumsum([row.words for row in sorted_rows])
    expected += [
        (row.id, int(full_epochs))
        for row, end in zip(sorted_rows, end_offsets)
        if end - row.words / 2 < remainder
    ]
    mix = mix_sources(docs, {None: 1}, budget, size=col("words"), key=col("id"))
    assert sort_rows(mix.rows.select("id", "epoch")) == sort_rows(expected)


def test_empty_input_returns_empty_mix(spark):
    mix = mix_sources(table(spark, [], SOURCE_DOCUMENT_SCHEMA), {"big": 1})
    assert mix.rows.collect() == [] and mix.sources.collect() == []
