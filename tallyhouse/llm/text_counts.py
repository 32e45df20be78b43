"""Word, character and line counts used by the text quality rules.

Words and lines are dictionary-encoded rather than hashed, so comparisons are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tallyhouse.llm.characters import chunk_texts, to_code_points
from tallyhouse.llm.corpus import WHITE_SPACE

SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = '.!?"”»。！？'
REPEAT_WINDOW = 3

COUNTS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a window of REPEAT_WINDOW words that occurs more than once",
    "n_distinct_words": "different words",
    "n_plain_words": "words with a letter and at most one other character",
    "n_short_words": "plain words of up to three characters, as function words are in most languages",
    "n_letters": "letters of any script",
    "n_capitals": "upper-case letters",
    "n_exclamations": "exclamation marks",
    "n_lines": "lines with a word",
    "n_closed_lines": "lines that end in one of SENTENCE_ENDS",
}


def text_counts(text: Column | str) -> Column:
    """Return a struct column with every metric in `COUNTS`. All counts are 0 for null or empty text."""

    @arrow_udf(", ".join(f"{name} long" for name in COUNTS))
    def compute_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunk_counts = [
                _compute_character_counts(chunk)
                | _compute_word_counts(chunk)
                | _compute_line_counts(chunk)
                for chunk in chunk_texts(texts, max_rows=len(texts))
            ]
            columns = [
                np.concatenate(
                    [counts[name] for counts in chunk_counts], dtype=np.int64
                )
                for name in COUNTS
            ]
            yield pa.StructArray.from_arrays(columns, list(COUNTS))

    return compute_counts(text)


def _compute_character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    code_points, text_offsets = to_code_points(texts.to_pylist())
    alphabet = np.arange(code_points.max() + 1, dtype=np.uint32).view("U1")

    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(positions, text_offsets), append=len(positions))

    def find_positions(char_mask: np.ndarray) -> np.ndarray:
        return np.flatnonzero(char_mask.take(code_points))

    is_space = np.isin(alphabet, list(WHITE_SPACE))
    spaces = find_positions(is_space)
    non_letters = find_positions(~is_space & ~np.strings.isalpha(alphabet))
    word_chars = np.diff(text_offsets, append=len(code_points)) - count_per_text(spaces)
    # The span between consecutive whitespace positions is either a single word or empty.
    word_lengths = np.diff(spaces) - 1
    non_letters_per_word = np.diff(np.searchsorted(non_letters, spaces))
    is_plain = (non_letters_per_word <= 1) & (word_lengths > non_letters_per_word)
    return {
        "word_chars": word_chars,
        "n_letters": word_chars - count_per_text(non_letters),
        "n_symbols": count_per_text(
            non_letters[np.isin(alphabet, list(SYMBOLS))[code_points[non_letters]]]
        ),
        "n_exclamations": count_per_text(
            non_letters[code_points[non_letters] == ord("!")]
        ),
        "n_capitals": count_per_text(find_positions(np.strings.isupper(alphabet))),
        "n_plain_words": count_per_text(spaces[:-1][is_plain]),
        "n_short_words": count_per_text(spaces[:-1][is_plain & (word_lengths <= 3)]),
    }


def _compute_word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.values, "")
    row_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    word_codes = _dictionary_encode_pairs(
        row_indices, _dictionary_encode(tokens.values.filter(is_word))
    )
    # Word codes are never shared between texts, so an n-gram that spans two texts cannot count as repeated.
    ngram_codes = word_codes
    for offset in range(1, REPEAT_WINDOW):
        ngram_codes = _dictionary_encode_pairs(ngram_codes[:-1], word_codes[offset:])
    repeat_starts = np.flatnonzero(np.bincount(ngram_codes)[ngram_codes] > 1)
    in_repeated_ngram = np.zeros(len(word_codes), bool)
    for offset in range(REPEAT_WINDOW):
        in_repeated_ngram[repeat_starts + offset] = True
    return {
        "n_words": np.bincount(row_indices, minlength=len(texts)),
        "n_distinct_words": np.bincount(
            row_indices[_is_first_occurrence(word_codes)], minlength=len(texts)
        ),
        "n_repeat_words": np.bincount(
            row_indices[in_repeated_ngram], minlength=len(texts)
        ),
    }


def _compute_line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    last_chars = pc.utf8_slice_codeunits(pc.ascii_rtrim_whitespace(lines.values), -1)
    has_word = pc.not_equal(last_chars, "")
    all_row_indices = pc.list_parent_indices(lines)
    row_indices = all_row_indices.filter(has_word).to_numpy()
    line_codes = _dictionary_encode_pairs(
        row_indices, _dictionary_encode(lines.values.filter(has_word))
    )
    sentence_end_rows = all_row_indices.filter(
        pc.is_in(last_chars, pa.array(list(SENTENCE_ENDS), last_chars.type))
    ).to_numpy()
    return {
        "n_lines": np.bincount(row_indices, minlength=len(texts)),
        "n_dup_lines": np.bincount(
            row_indices[~_is_first_occurrence(line_codes)], minlength=len(texts)
        ),
        "n_closed_lines": np.bincount(sentence_end_rows, minlength=len(texts)),
    }


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    """Encode values as integer codes, assigned in order of first occurrence."""
    return values.dictionary_encode().indices.to_numpy()


def _dictionary_encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _dictionary_encode(
        pa.array(left.astype(np.int64) * (int(right.max(initial=0)) + 1) + right)
    )


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
