"""Tests that sequence packing preserves every document's token ids."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.packing import (
    DEFAULT_VOCABULARY,
    Piece,
    pack_harmonic_bins,
    pack_documents,
    compute_piece_lengths,
)
from tallyhouse.llm.queries import pack_sequences
from tallyhouse.llm.tokenizing import TextEncoder
from tests.llm.corpus import sort_rows, edge_case_rows, generate_text, table
from tests.support.compare import explain_plan


def vocabulary(vocab_file=DEFAULT_VOCABULARY):
    return os.path.join(os.environ["TOKENIZER_DIR"], vocab_file)


def encode_texts(texts, vocab_file=DEFAULT_VOCABULARY):
    tokenizer = Tokenizer.from_file(vocabulary(vocab_file))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "word_bpe_49k.json"])
def test_fragment_encoding_matches_full_text_encoding(name):
    rng = random.Random(4)
    encoder = TextEncoder(vocabulary(name))
    parts = [
        *"aZé7.,!*'  \n\n\t\r\x1c\x7f\x85\xa0\u2003\u3000я語😀",
        ".\n",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    for _ in range(2):
        texts = [
            None,
            "",
            *("".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(1500)),
        ]
        assert [
            ids.tolist() for ids in encoder.encode(pa.array(texts))
        ] == encode_texts(texts, name)
    assert [len(ids) for ids in encoder.encode(pa.array([None, ""], pa.string()))] == [
        0,
        0,
    ]


def test_piece_lengths_preserve_token_count_and_bound_waste():
    for num_tokens in range(1, 2100):
        lengths = compute_piece_lengths(num_tokens, 1024, 8)
        assert (
            sum(lengths) == num_tokens
            and sum(1024 // (1024 // length) - length for length in lengths) <= 8
        )
    assert compute_piece_lengths(700, 1024, 512) == [700]


def test_harmonic_bin_of_class_j_closes_after_j_pieces():
    pieces = [
        Piece(0, 0, length, length, b"") for length in (5, 4, 7, 6, 4, 4, 3, 5, 4, 2)
    ]
    bins = [
        [piece.length for piece in bin_pieces]
        for bin_pieces in pack_harmonic_bins(pieces, 12)
    ]
    assert bins == [[7], [5, 6], [4, 4, 4], [5, 4, 3], [2]]


def test_sequences_contain_every_token_once_and_are_padded(spark):
    rows = [(n, generate_text(n, n)) for n in range(60)] + edge_case_rows()
    packed_df = pack_documents(table(spark, rows), capacity=100, max_waste=40, pad_id=9)
    assert "Exchange" not in explain_plan(packed_df)
    actual, expected = [], []
    for sequence in packed_df.collect():
        ids = np.frombuffer(sequence.token_ids, "<u4").tolist()
        padding = 0 if sequence.n_tokens.bit_count() == 1 else 100 - sequence.n_tokens
        assert ids[sequence.n_tokens :] == [9] * padding
        actual += [
            (piece.doc_id, piece.start + n, ids[piece.offset + n])
            for piece in sequence.pieces
            for n in range(piece.length)
        ]
    for (doc_id, _), ids in zip(rows, encode_texts(text for _, text in rows)):
        expected += [(doc_id, *indexed_token) for indexed_token in enumerate([*ids, 0])]
    assert sort_rows(actual) == sort_rows(expected)


def test_job_returns_contiguous_pieces_with_under_one_percent_padding(
    spark, small_extracts
):
    texts = dict(
        read_table(spark, small_extracts, "documents")
        .select("doc_id", "text")
        .collect()
    )
    tokens_by_doc = {
        doc_id: np.array([*ids, 0], "<u4")
        for doc_id, ids in zip(texts, encode_texts(texts.values()))
    }
    sequence_lengths = defaultdict(int)
    for piece in sorted(
        pack_sequences(spark, small_extracts).collect(), key=lambda piece: piece.offset
    ):
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(token_ids),
            zlib.crc32(token_ids[piece.start :][: piece.length]),
        )
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == 1024
    assert (
        sum(map(len, tokens_by_doc.values()))
        == sum(sequence_lengths.values())
        > 0.99 * 1024 * len(sequence_lengths)
    )
