"""Tests for language identification on held-out documents and edge cases."""

from collections import Counter

import pyarrow as pa
import pytest

from tallyhouse.llm.characters import CHUNK_BYTES, chunk_texts, hash_ngrams
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.language import fit_language_model, filter_by_language_score
from tallyhouse.llm.queries import identify_languages
from tests.llm.corpus import edge_case_rows, generate_text, table

# Synthetic languages that differ only in their alphabets.
ALPHABETS = {
    "da": "aeiodtåø",
    "sv": "aeiodtåä",
    "nl": "aeiodtjk",
    "ru": "абвгдеж",
    "xx": "αβγδεζ",
}


def test_identifies_language_of_held_out_documents(spark, medium_extracts):
    joined_df = identify_languages(spark, medium_extracts).join(
        read_table(spark, medium_extracts, "documents"), "doc_id"
    )
    held_out = (
        joined_df.filter("held_out").select("lang", "lang_pred", "score").collect()
    )
    assert 300 < len(held_out) < 370 and all(0 <= row.score <= 1 for row in held_out)
    assert sum(row.lang == row.lang_pred for row in held_out) >= 0.98 * len(held_out)


def test_distinguishes_related_languages_and_marks_non_alphabetic_text_undetermined(
    spark,
):
    training_rows = [
        (generate_text(seed, 30, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(40)
    ]
    training_rows += [
        (None, "da"),
        ("123", "sv"),
        ("unlabelled", None),
        training_rows[0],
    ]
    model = fit_language_model(
        table(spark, training_rows, "text string, lang string"), examples_per_class=15
    )
    assert sorted(model.families) == [("da", "nl", "sv"), ("ru",), ("xx",)]

    mixed_language_text = generate_text(1, 15_000, ALPHABETS["da"]) + generate_text(
        2, 60_000, ALPHABETS["sv"]
    )
    expected = {
        generate_text(99, 30, alphabet).upper(): lang
        for lang, alphabet in ALPHABETS.items()
    }
    expected |= {None: "und", "": "und", "12 + 7 😀": "und", mixed_language_text: "sv"}
    docs = table(spark, [(None, text) for text in expected])
    predictions = dict(docs.select("text", model.predict("text")).collect())
    assert {text: pred.lang for text, pred in predictions.items()} == expected
    assert all(
        (pred.score == 0) == (pred.lang == "und") for pred in predictions.values()
    )
    filtered_df = filter_by_language_score(docs, model)
    assert (
        filtered_df.columns == docs.columns and filtered_df.count() == len(expected) - 3
    )


@pytest.mark.parametrize("filler", ["copies", "numbers"])
def test_duplicate_and_non_alphabetic_rows_do_not_shrink_training_sample(spark, filler):
    def fit_and_predict(training_rows):
        model = fit_language_model(
            table(spark, training_rows, "text string, lang string"),
            examples_per_class=30,
        )
        return dict(docs.select("text", model.predict("text")).collect())

    expected = {
        generate_text(seed, 30, alphabet): lang
        for lang, alphabet in ALPHABETS.items()
        for seed in range(100, 110)
    }
    docs = table(spark, [(None, text) for text in expected])
    training_rows = [
        (generate_text(seed, 30, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(40)
    ]
    predictions = fit_and_predict(
        training_rows
        + [
            training_rows[0] if filler == "copies" else (str(n), "da")
            for n in range(4000)
        ]
    )
    assert {text: pred.lang for text, pred in predictions.items()} == expected
    assert predictions == fit_and_predict(training_rows)


def test_handles_zero_or_one_training_language(spark):
    docs = table(spark, edge_case_rows())
    for training_rows, expected_counts in (
        ([], {"und": 12}),
        ([("word", "en")], {"und": 4, "en": 8}),
    ):
        model = fit_language_model(
            table(spark, training_rows, "text string, lang string")
        )
        assert (
            Counter(row[0].lang for row in docs.select(model.predict("text")).collect())
            == expected_counts
        )
        assert filter_by_language_score(docs, model).count() == 8


def test_every_ngram_of_a_long_text_is_counted_once():
    texts = pa.array(["ab", None, "x" * (2 * CHUNK_BYTES + 1), "a,, b"])
    assert [len(chunk) for chunk in chunk_texts(texts)] == [2, 1, 1]
    counts = Counter(
        row_index
        for row_indices, _ in hash_ngrams(texts.fill_null(""), (3,), 20)
        for row_index in row_indices.tolist()
    )
    assert counts == {0: 2, 2: 2 * CHUNK_BYTES + 1, 3: 3}
