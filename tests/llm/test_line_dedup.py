"""Tests for line deduplication against a pure-Python reference implementation."""

from collections import defaultdict

import pytest

from tallyhouse.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from tallyhouse.llm.queries import drop_boilerplate_lines
from tests.llm.corpus import sort_rows, lowercase_ascii, edge_case_rows, table
from tests.support.compare import assert_same_rows, run_reference_query, explain_plan


def reference_line_dedup(rows, min_documents, keep_first, min_length):
    def split_keyed_lines(text):
        return [
            (line, lowercase_ascii(line.strip(" \t\n\x0b\x0c\r")))
            for line in (text or "").split("\n")
        ]

    occurrences = defaultdict(list)
    for row in sorted(set(rows), key=lambda row: (row[0] is not None, row[0] or 0)):
        for line_no, (_, key) in enumerate(split_keyed_lines(row[1])):
            occurrences[key].append((row, line_no))
    for row in rows:
        kept_lines = [
            line
            for line_no, (line, key) in enumerate(split_keyed_lines(row[1]))
            if len(key) < min_length
            or len({doc for doc, _ in occurrences[key]}) < min_documents
            or (keep_first and occurrences[key][0] == (row, line_no))
        ]
        yield row[0], row[1] and "\n".join(kept_lines), len(
            split_keyed_lines(row[1])
        ), len(split_keyed_lines(row[1])) - len(kept_lines), "extra"


@pytest.mark.parametrize("settings", [(10, False, 1), (1, True, 3)])
def test_drops_lines_by_document_frequency(spark, settings):
    rows = [(n, f"own {n}\n Home | About\r\n\nHOME | ABOUT") for n in range(100, 160)]
    rows += [(n, "Ten\nnine\nnine\nÉté\nab") for n in range(9)] + [
        (8, "Ten\nnine\nnine\nÉté\nab"),
        (9, "\tten"),
    ]
    rows += [(10, "été\nab\n"), *edge_case_rows()]
    docs = table(spark, rows)
    deduped_df = apply_bitmaps(docs, build_keep_bitmaps(docs, *settings))
    assert deduped_df.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert sort_rows(
        deduped_df.select("doc_id", "text", "n_lines", "n_dropped", "lines")
    ) == sort_rows(reference_line_dedup(rows, *settings))


def test_bitmap_run_length_encodes_kept_lines(spark):
    bitmap = build_keep_bitmaps(table(spark, [(1, "a\nb\na\nb\nc\nd\na")])).first()
    assert (bitmap.n_lines, bitmap.n_dropped, sort_rows(bitmap.keep_runs)) == (
        7,
        3,
        [(0, 2), (4, 2)],
    )


def test_job_matches_reference_sql_without_python_udfs(spark, medium_extracts):
    result = drop_boilerplate_lines(spark, medium_extracts)
    plan = explain_plan(result)
    assert (
        plan.count("rangepartitioning") == 1
        and "Python" not in plan
        and "Arrow" not in plan
    )
    assert_same_rows(
        result, run_reference_query("drop_boilerplate_lines", medium_extracts)
    )
