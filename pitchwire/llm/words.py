"""Vectorized word tokenization and hashing of words and shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pitchwire.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    sliding_uint_view,
)

ASCII_SPACES = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERICS = bytes(code for code in range(128) if not chr(code).isalnum())

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The ASCII-lowercased words of a batch of texts, indexed consecutively across the batch.

    A word is a maximal run of bytes not in `separators`, which must include the space. The words of text `i`
    have indices from `offsets[i]` up to, but excluding, `offsets[i + 1]`. A null text has no words.
    """

    def __init__(self, texts: pa.Array, separators: bytes):
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        data, text_offsets = flatten_bytes(pc.ascii_lower(terminated))
        padded = b"".join([b" ", data, b" " * 8])
        is_word_byte = np.frombuffer(
            padded.translate(bytes(code not in separators for code in range(256))), bool
        )
        self._data = np.frombuffer(padded, np.uint8)
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.offsets = np.searchsorted(self._edges, text_offsets, side="right") // 2
        self.counts = np.diff(self.offsets)
        self.hashes = self._hash_words()

    def _hash_words(self) -> np.ndarray:
        starts, ends = self._edges[::2], self._edges[1::2]
        lengths = ends - starts
        uint64_view = sliding_uint_view(self._data, 8)
        hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

        long_words = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_words] - 1) // 8
        chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
        remaining_bytes = (
            np.repeat(lengths[long_words], extra_chunk_counts) - chunk_offsets
        )
        chunks = (
            uint64_view[
                np.repeat(starts[long_words], extra_chunk_counts) + chunk_offsets
            ]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(mix64(chunks) + chunk_offsets.view(np.uint64)),
            lengths_to_offsets(extra_chunk_counts)[:-1],
        )
        return mix64(hashes + lengths.view(np.uint64))

    def shingles(self, size: int) -> np.ndarray:
        """Return a 64-bit hash of the `size`-word shingle starting at each word.

        Hashes of shingles that extend past the end of their text are invalid.
        """
        hashes = self.hashes.copy()
        for step in range(1, size):
            hashes *= _ODD_MULTIPLIER
            hashes[:-step] += self.hashes[step:]
        return hashes

    def whole_texts(self, text_indices: np.ndarray) -> np.ndarray:
        """Hash each selected text as a single shingle. Intended for short texts with at least one word."""
        hashes = np.zeros(len(text_indices), np.uint64)
        for step in range(self.counts[text_indices].max(initial=0)):
            active = self.counts[text_indices] > step
            hashes[active] = (
                hashes[active] * _ODD_MULTIPLIER
                + self.hashes[self.offsets[text_indices[active]] + step]
            )
        return hashes

    def spelled(self, word_indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at `word_indices`."""
        return to_binary_array(
            self._data, np.append(self._edges, len(self._data))
        ).take(2 * word_indices)
