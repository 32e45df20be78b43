"""Harmonic bin packing of tokenized documents into training sequences (Lee and Lee, 1985).

A piece longer than 1 / (j + 1) of a sequence and at most 1 / j belongs to size class j, and a sequence
of that class is closed when it holds j pieces. This requires no search and only one open sequence per
class, so each task tokenizes and packs its own partition without a shuffle.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, monotonically_increasing_id, substring
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.tokenizing import ID_TYPE, TextEncoder

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_SEQUENCE_SCHEMA = """
    n_tokens long, token_ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>
"""
_SEQUENCES_PER_BATCH = 512


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 1024,
    max_waste: int = 8,
    eos_id: int = 0,
    pad_id: int = 0,
) -> DataFrame:
    """Pack documents into sequences with `sequence_id`, `n_tokens` (before padding), `token_ids` and `pieces`.

    `eos_id` is appended to each document's token ids, so null or empty text yields only that id. Every
    row is packed, including duplicates and null ids, and is split according to `compute_piece_lengths`.
    `token_ids` holds little-endian 32-bit ids, padded to `capacity` unless their count is a power of two.

    The vocabulary defaults to `byte_bpe_50k.json` in the `TOKENIZER_DIR` directory and is broadcast to
    the executors. Packing depends on row order within each partition. Pass a stored table, or one that
    is sorted within partitions, so that task retries are deterministic.
    """
    if capacity < 1:
        raise ValueError(f"a sequence holds at least one token, not {capacity}")
    path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY
    )
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    encoder = docs.sparkSession.sparkContext.broadcast(TextEncoder(path))
    schema = StructType.fromDDL(_SEQUENCE_SCHEMA)
    row_type = pa.struct(to_arrow_schema(schema))

    def generate_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        eos_bytes = _as_bytes(eos_id)
        itemsize = ID_TYPE.itemsize
        for batch in batches:
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.value.encode(batch["text"])
            ):
                encoded = _as_bytes(ids) + eos_bytes
                lengths = compute_piece_lengths(len(ids) + 1, capacity, max_waste)
                for start, length in zip(accumulate(lengths, initial=0), lengths):
                    yield Piece(
                        doc_id,
                        start,
                        length,
                        len(ids) + 1,
                        encoded[itemsize * start : itemsize * (start + length)],
                    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pad_bytes = _as_bytes(pad_id)
        sequences = (
            _build_sequence(pieces, capacity, pad_bytes)
            for pieces in pack_harmonic_bins(generate_pieces(batches), capacity)
        )
        while rows := list(islice(sequences, _SEQUENCES_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
        # The worker outlives this task, so release unused Arrow memory for the next stage.
        pa.default_memory_pool().release_unused()

    packed = docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        pack_partition, schema
    )
    return packed.select(monotonically_increasing_id().alias("sequence_id"), "*")


def unpack_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with its document and sequence offsets and its own `token_ids`."""
    piece_token_ids = substring(
        "token_ids",
        ID_TYPE.itemsize * col("offset") + 1,
        ID_TYPE.itemsize * col("length"),
    )
    return sequences.select("sequence_id", inline("pieces"), "token_ids").withColumn(
        "token_ids", piece_token_ids
    )


def compute_piece_lengths(n_tokens: int, capacity: int, max_waste: int) -> list[int]:
    """Split a document into full sequences and remainder pieces that waste at most `max_waste` tokens per slot.

    If the remainder would waste more, a piece that fills a slot of the next size class is split off.
    With `max_waste` at half the capacity, documents that fit in one sequence are never split.
    """
    n_full, remainder = divmod(n_tokens, capacity)
    lengths = [capacity] * n_full
    while remainder:
        n_slots = capacity // remainder
        lengths.append(
            remainder
            if capacity // n_slots - remainder <= max_waste
            else capacity // (n_slots + 1)
        )
        remainder -= lengths[-1]
    return lengths


def pack_harmonic_bins(pieces: Iterable[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Yield bins of j pieces of size class j, then repack the remaining open bins using first-fit decreasing."""
    open_bins: dict[int, list[Piece]] = defaultdict(list)
    for piece in pieces:
        n_slots = capacity // piece.length
        open_bins[n_slots].append(piece)
        if len(open_bins[n_slots]) == n_slots:
            yield open_bins.pop(n_slots)

    mixed_bins: dict[int, list[Piece]] = defaultdict(list)
    bin_loads: dict[int, int] = defaultdict(int)
    for piece in sorted(
        chain.from_iterable(open_bins.values()), key=lambda piece: -piece.length
    ):
        index = next(
            (
                index
                for index in bin_loads
                if bin_loads[index] + piece.length <= capacity
            ),
            len(bin_loads),
        )
        mixed_bins[index].append(piece)
        bin_loads[index] += piece.length
    yield from mixed_bins.values()


def _build_sequence(pieces: list[Piece], capacity: int, pad_bytes: bytes) -> tuple:
    *offsets, n_tokens = accumulate((piece.length for piece in pieces), initial=0)
    n_padding = 0 if n_tokens.bit_count() == 1 else capacity - n_tokens
    metadata = [
        (piece.doc_id, piece.start, piece.length, piece.doc_tokens, offset)
        for piece, offset in zip(pieces, offsets)
    ]
    return (
        n_tokens,
        b"".join(piece.ids for piece in pieces) + pad_bytes * n_padding,
        metadata,
    )


def _as_bytes(ids: np.ndarray | int) -> bytes:
    return np.asarray(ids, ID_TYPE).tobytes()
