"""Test text statistics against plain Python, and the label model against known accuracies and labels."""

import random
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.quality import fit_label_model, rate_quality
from tallyhouse.llm.queries import rate_documents
from tests.llm.corpus import (
    sort_rows,
    edge_case_rows,
    generate_text,
    table,
    split_words,
)


def counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(set(words)),
    )


def test_text_statistics_match_python_reference(spark):
    rng, fragments = random.Random(5), [
        "a ",
        "b ",
        "A ",
        "\n",
        "\n",
        "\r",
        "é",
        "<#",
        "\x0b",
        "\xa0",
        "\x1c",
        "😀",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 40)))) for n in range(400)
    ]
    rows += [(n, "x y") for n in range(400, 410)] + edge_case_rows()
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words n_distinct_words".split()
    assert sort_rows(rate_quality(table(spark, rows)).select(*columns)) == sort_rows(
        (row[0], *counts(row[1])) for row in rows
    )


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(6)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    votes = np.where(
        rng.random((20_000, 4)) < accuracies, true_labels, -true_labels
    ) * (rng.random((20_000, 4)) < 0.7)
    model = fit_label_model(
        table(spark, [(row,) for row in votes.tolist()], "votes array<int>"), 4
    )
    assert model.accuracies == pytest.approx(
        accuracies, abs=0.02
    ) and model.good_share == pytest.approx(0.7, abs=0.02)


def test_tolerates_one_failed_rule_but_rejects_corrupted_text(spark):
    # Synthetic, deliberately corrupted texts.
    corrupted_rows = [
        (n, generate_text(n).upper().replace(" ", "!! ")) for n in range(100, 110)
    ] + [(110, None), (111, "")]
    rows = (
        [(n, generate_text(n)) for n in range(1, 100)]
        + [(0, generate_text(0).rstrip("."))]
        + corrupted_rows
    )
    ratings_by_id = {
        row.doc_id: row for row in rate_quality(table(spark, rows)).collect()
    }
    assert -1 in ratings_by_id[0].votes and all(
        row.is_good == (doc_id < 100) for doc_id, row in ratings_by_id.items()
    )
    assert rate_quality(table(spark, [])).count() == 0


def test_job_matches_quality_labels(spark, medium_extracts):
    rows = (
        rate_documents(spark, medium_extracts)
        .join(read_table(spark, medium_extracts, "labels"), "doc_id")
        .collect()
    )
    eligible_rows = [row for row in rows if not row.base_failed]
    assert not any(row.kept for row in rows if row.base_failed)
    assert (
        sum(row.kept == row.quality for row in eligible_rows)
        >= 0.99 * len(eligible_rows)
        > 300
    )
