"""End-to-end tests that check each corpus pipeline stage on a synthetic corpus with known cases."""

from collections import Counter

from corpus_pipeline import DOCUMENT_COLUMNS, STAGES, run
from tests.llm.corpus import edge_case_rows, generate_text, table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ALPHABETS = {"en": "aeioutnrsldm", "fr": "éèàçuqbp"}


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_docs = {
        n: (generate_text(n, 80, ALPHABETS[lang]), lang)
        for n, lang in enumerate(["en", "fr"] * 20)
    }
    rows = [
        (n, text + "\nTerms and rules" * (n < 12), lang, f"s{n % 3}", None)
        for n, (text, lang) in clean_docs.items()
    ]
    # Document 100 only becomes a duplicate after the trailing boilerplate line is removed from document 0.
    rows += [(100, clean_docs[0][0], None, None, 0), (101, "12345 !!!", "en", "s0", 9)]
    rows += [
        (*row, None, "s1", None) for row in edge_case_rows() if row[0] not in (-4, -8)
    ]
    table(spark, rows, DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")

    sequences = run(spark, str(tmp_path), f"{tmp_path}/out").collect()
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}") for name, _ in STAGES[:-1]
    ]
    assert all(tuple(df.columns) == DOCUMENT_COLUMNS for df in stage_dfs)
    language_filtered, line_deduped, doc_deduped, mixed = (
        df.collect() for df in stage_dfs
    )
    assert Counter(row.doc_id for row in language_filtered) == Counter(
        [*clean_docs, 100, -5, -6, -6, -7, -7, None]
    )
    assert len(line_deduped) == len(language_filtered) and all(
        row.n_chars == len(row.text) for row in line_deduped
    )
    assert all(
        row.text == clean_docs[row.doc_id][0]
        for row in line_deduped
        if row.doc_id in clean_docs
    )
    assert Counter(row.doc_id for row in doc_deduped) == Counter(
        [*clean_docs, -5, -6, -7, -7, None]
    )
    assert set(mixed) <= set(doc_deduped) and max(Counter(mixed).values()) == 2
    packed_doc_ids = [
        piece.doc_id
        for sequence in sequences
        for piece in sequence.pieces
        if piece.start == 0
    ]
    assert Counter(packed_doc_ids) == Counter(row.doc_id for row in mixed)


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    table(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert run(spark, str(tmp_path)).count() == 0
