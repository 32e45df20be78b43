"""Test SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from tallyhouse.llm.queries import group_near_duplicates
from tallyhouse.llm.simhash import (
    drop_near_duplicates,
    fingerprint_links,
    find_near_duplicate_groups,
    build_bucket_masks,
)
from tests.llm.corpus import (
    sort_rows,
    lowercase_ascii,
    edge_case_rows,
    generate_text,
    table,
    split_words,
)
from tests.support.compare import explain_plan


def fingerprint(text):
    words = split_words(lowercase_ascii(text or ""))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def groups(nodes, is_linked):
    components = []
    for node in nodes:
        adjacent = [
            group
            for group in components
            if any(is_linked(node, other) for other in group)
        ]
        components = [group for group in components if group not in adjacent] + [
            frozenset({node}.union(*adjacent))
        ]
    return set(components)


def within(radius):
    return lambda left, right: ((left ^ right) % 2**64).bit_count() <= radius


def corpus():
    """Yield test rows, each with its fingerprint and the minimum document ID of its group."""
    rows = [(n, f"{generate_text(n % 3, 300)} edit{n}") for n in range(30)] + [
        (n, generate_text(n)) for n in range(30, 40)
    ]
    rows += [
        (n, generate_text(39).upper().replace(" ", "\t ")) for n in range(40, 70)
    ] + edge_case_rows()
    hashed_rows = [(doc_id, text, fingerprint(text)) for doc_id, text in rows]
    for group in groups({simhash for _, _, simhash in hashed_rows}, within(3)):
        members = [row for row in hashed_rows if row[2] in group]
        min_doc_id = min(
            (row[0] for row in members if row[0] is not None), default=None
        )
        yield from ((*row, min_doc_id) for row in members)


def test_job_assigns_fingerprint_and_group_to_each_row(spark, tmp_path, as_if_large):
    rows = list(corpus())
    assert len({row[2] for row in rows if row[3] == 0}) > 1
    table(spark, [row[:2] for row in rows]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        (doc_id, f"{simhash:016x}", min_doc_id)
        for doc_id, _, simhash, min_doc_id in rows
    ]
    assert sort_rows(group_near_duplicates(spark, str(tmp_path))) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_group_and_shuffles_text_once(
    spark, as_if_large
):
    rows = list(corpus())
    docs_df = table(spark, [row[:2] for row in rows])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert (
        len(re.findall(r"\) Exchange\nInput .*\brow#", explain_plan(deduplicated_df)))
        == 1
    )
    assert sort_rows(deduplicated_df.select("doc_id", "text")) == sort_rows(
        {row[:2] for row in rows if row[0] == row[3]}
    )


def test_deduplication_skips_text_sort_when_rows_are_unique(spark, as_if_large):
    rows = [
        (3, generate_text(1)),
        (2, generate_text(1)),
        (2, generate_text(2)),
        (None, generate_text(3)),
        (None, None),
        (5, ""),
    ]
    deduplicated_df = drop_near_duplicates(table(spark, rows))
    assert not re.search(r"\) Sort.*\nInput .*\brow#", explain_plan(deduplicated_df))
    assert sort_rows(deduplicated_df.select("doc_id", "text")) == sort_rows(
        [*rows[1:4], (5, "")]
    )


@pytest.mark.parametrize(
    ("radius", "room_rows", "masks"),
    [(4, 200, 5), (9, 1, 55)],
    ids=["one band", "two bands"],
)
def test_small_buckets_and_tiles_preserve_connected_components(
    spark, radius, room_rows, masks
):
    rng, simhashes = random.Random(3), {0, 7, 15, 2**64 - 1}
    for _ in range(40):
        simhash = rng.getrandbits(64)
        for _ in range(15):
            simhashes.add(
                simhash := simhash
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            )
    simhashes = [simhash - (simhash >> 63 << 64) for simhash in simhashes]
    fingerprints_df = table(
        spark, [(simhash,) for simhash in simhashes], "fingerprint long"
    )
    assert len(build_bucket_masks(len(simhashes), radius, room_rows)) == masks
    edges = {
        frozenset(edge)
        for edge in fingerprint_links(
            fingerprints_df, radius, room_rows, tile_rows=8
        ).collect()
    }
    assert groups(simhashes, lambda *pair: frozenset(pair) in edges) == groups(
        simhashes, within(radius)
    )


@pytest.mark.parametrize(
    ("count", "expected"), [(0, 4), (10**9, 4), (10**11, 10), (10**13, 20)]
)
def test_masks_bound_bucket_size_and_tolerate_any_three_bit_difference(count, expected):
    masks = build_bucket_masks(count, 3, 16_384)
    assert len(masks) == expected and all(
        count >> mask.bit_count() <= 16_384 for mask in masks
    )
    differences = map(sum, combinations([1 << bit for bit in range(64)], 3))
    assert all(
        any(mask & difference == 0 for mask in masks) for difference in differences
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(table(spark, [])).collect() == []
