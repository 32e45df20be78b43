"""Turning texts into token ids with a `tokenizers` vocabulary, for use inside tasks.

Most words of a text have occurred before. So texts are cut where no token can cross, only the
fragments that are new to the worker are encoded, and the ids of all others are looked up. They are
exactly the ids that encoding each whole text gives.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.characters import chunk_texts

ID_TYPE = np.dtype("<u4")

_CHUNK_BYTES = 4 << 20
_FRAGMENT_BYTES_PER_CALL = 1 << 12
_MEMORY_BYTES = 32 << 20

# The byte-level pattern always splits before the space that leads a word, between a letter and
# punctuation, and between a single line break and a word.
_IS_LETTER = bytes(octet in ascii_letters.encode() for octet in range(256))
_IS_PUNCTUATION = bytes(octet in b".,;:!?#$%&*\n" for octet in range(256))
# The UTF-8 lead bytes of the white space beyond ASCII are C2, E1, E2 and E3.
_STARTS_WORD = bytes(
    octet > ord(" ") and octet not in (0xC2, 0xE1, 0xE2, 0xE3) for octet in range(256)
)


class TextEncoder:
    """The tokenizer of a JSON file, set to add no special tokens and to cut nothing off."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.can_cut = _splits_at_words(self.tokenizer)
        self.known = pa.array([], pa.large_string())
        self.known_ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, in order. A null text has none."""
        for chunk in chunk_texts(texts, _CHUNK_BYTES, len(texts)):
            fragments, first_fragments = self._fragments(chunk)
            distinct = fragments.dictionary_encode()
            gathered = self._look_up(distinct.dictionary).take(distinct.indices)
            yield from np.split(
                gathered.values.to_numpy(),
                gathered.offsets.to_numpy()[first_fragments[1:]],
            )

    def _look_up(self, fragments: pa.Array) -> pa.Array:
        """The ids of distinct fragments. New ones are encoded, and remembered while there is room."""
        matches = pc.index_in(self.known, fragments).fill_null(-1).to_numpy()
        places = np.full(len(fragments), -1)
        places[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new = fragments.filter(places < 0)
        places[places < 0] = len(self.known) + np.arange(len(new))
        calls = chunk_texts(new, _FRAGMENT_BYTES_PER_CALL, len(new))
        ids = pa.concat_arrays([self.known_ids, *map(self._encode_each, calls)])
        if self.can_cut and self.known.nbytes + ids.nbytes <= _MEMORY_BYTES:
            self.known, self.known_ids = pa.concat_arrays([self.known, new]), ids
        return ids.take(places)

    def _fragments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The fragments of all texts, without copying their bytes, and the index of each text's first."""
        texts = pa.concat_arrays([texts]).cast(pa.large_string())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
        is_edge = np.zeros(offsets[-1] + 1, bool)
        if self.can_cut:
            is_edge[:-1] = _find_split_points(data[: offsets[-1]].to_pybytes())
        is_edge[offsets] = True
        edges = np.flatnonzero(is_edge)
        fragments = pa.LargeStringArray.from_buffers(
            len(edges) - 1, pa.py_buffer(edges), data
        )
        return fragments, np.searchsorted(edges, offsets[:-1])

    def _encode_each(self, fragments: pa.Array) -> pa.Array:
        encoding = self.tokenizer.encode(
            fragments.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(fragments) + 1))
        return pa.LargeListArray.from_arrays(
            offsets, pa.array(encoding.ids, pa.uint32())
        )


def _find_split_points(text: bytes) -> np.ndarray:
    """Whether a fragment may start at each byte."""
    is_letter, is_punctuation, starts_word = (
        np.frombuffer(text.translate(table), bool)
        for table in (_IS_LETTER, _IS_PUNCTUATION, _STARTS_WORD)
    )
    octets = np.frombuffer(text, np.uint8)
    cuts = np.zeros(len(text), bool)
    cuts[:-1] = (octets[:-1] == ord(" ")) & starts_word[1:]
    cuts[1:] |= is_letter[:-1] & is_punctuation[1:]
    cuts[2:] |= (
        (octets[:-2] == ord(".")) & (octets[1:-1] == ord("\n")) & starts_word[2:]
    )
    return cuts


def _splits_at_words(tokenizer: Tokenizer) -> bool:
    """Whether the cuts are safe. Any other kind of tokenizer gets each text as one fragment."""
    splitter = tokenizer.pre_tokenizer
    is_plain = (
        isinstance(splitter, ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
    )
    spans_cuts = any(
        token.lstrip
        or token.rstrip
        or _find_split_points(f"{token.content}x".encode()).any()
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return is_plain and tokenizer.normalizer is None and not spans_cuts
