"""Executor-side helpers that convert text to NumPy arrays of code points and hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Chunk size limits that keep the working arrays in the CPU cache.
CHUNK_ROWS = 64
CHUNK_BYTES = 1 << 16

_SPACE = ord(" ")
# Odd multipliers for updating the rolling hash and for mixing it into the high bits.
_ROLL = np.uint32(0x01000193)
_SPREAD = np.uint32(0x9E3779B1)


def chunk_texts(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES, max_rows: int = CHUNK_ROWS
) -> Iterator[pa.Array]:
    """Yield consecutive chunks of whole texts, with nulls as empty strings. An oversized text gets its own chunk."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        byte_limit_stop = int(
            np.searchsorted(
                end_offsets,
                (end_offsets[start - 1] if start else 0) + max_bytes,
                side="right",
            )
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield texts[start:stop].fill_null("")
        start = stop


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides and return the concatenated code points and start offsets."""
    code_points = np.frombuffer(f" {'  '.join(texts)} ".encode("utf-32-le"), np.uint32)
    return code_points, np.cumsum([0, *(len(text) + 2 for text in texts[:-1])])


def hash_ngrams(
    texts: pa.Array, ngram_sizes: Sequence[int], hash_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row index, hash bucket) arrays for all n-grams, one window of characters at a time.

    `ngram_sizes` must be ascending. Text is lowercased, and runs of ASCII non-letters collapse to one space.
    """
    code_points, row_indices = _normalize_code_points(texts)
    for start in range(0, len(code_points), CHUNK_BYTES):
        window = slice(start, start + CHUNK_BYTES + ngram_sizes[-1] - 1)
        window_chars = code_points[window]
        window_rows = row_indices[window]
        hashes = np.ones(len(window_chars) + 1, np.uint32)
        for n in range(1, min(ngram_sizes[-1], len(window_chars)) + 1):
            hashes = hashes[:-1] * _ROLL ^ window_chars[n - 1 :]
            if n in ngram_sizes:
                count = min(len(hashes), CHUNK_BYTES)
                is_same_row = window_rows[:count] == window_rows[n - 1 :][:count]
                yield window_rows[:count][is_same_row], hashes[:count][
                    is_same_row
                ] * _SPREAD >> np.uint32(32 - hash_bits)


def _normalize_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    code_points, start_offsets = to_code_points(pc.utf8_lower(texts).to_pylist())
    is_separator = (code_points < ord("a")) | (
        (code_points > ord("z")) & (code_points < 128)
    )
    keep_mask = ~(is_separator & np.roll(is_separator, 1))
    keep_mask[start_offsets] = True
    row_indices = np.repeat(
        np.arange(len(start_offsets), dtype=np.uint32),
        np.diff(start_offsets, append=len(code_points)),
    )
    return (
        np.maximum(code_points * ~is_separator, _SPACE)[keep_mask],
        row_indices[keep_mask],
    )
