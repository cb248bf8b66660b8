"""Prefix-free parsing (Boucher et al., 2019), used to sort a corpus's suffixes by a fixed-length prefix.

A phrase runs from one trigger string to the end of the next. Whether a string is a trigger depends only on its
own bytes, so no phrase suffix longer than a trigger is a prefix of another. Two corpus suffixes can therefore be
compared by their phrase suffixes, with ties broken by the parse that follows.

Here, a string is a trigger if its first or last four-byte window has the minimum rolling hash of all its four-byte
windows. Unlike a hash-modulo test, this bounds the phrase length for any input.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pitchwire.llm.arrays import (
    as_byte_strings,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    sliding_uint_view,
)

_HASH_WINDOW_BYTES = 4
_ODD_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_BYTES = 2**16


@dataclass(frozen=True)
class Phrases:
    """Phrase occurrences in a buffer of concatenated texts.

    Each occurrence has its closing trigger at offset `trigger` and covers the suffixes that start `nearest` to
    `farthest` bytes before it. The distance from a suffix's start to that trigger is called its lead.
    """

    text: np.ndarray
    trigger: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray

    def __getitem__(self, index: np.ndarray | slice) -> Phrases:
        return Phrases(
            self.text[index],
            self.trigger[index],
            self.nearest[index],
            self.farthest[index],
        )

    def split(self, mask: np.ndarray) -> Phrases:
        """Explode each occurrence selected by `mask` into one occurrence per suffix."""
        counts = np.where(mask, self.farthest - self.nearest + 1, 1)
        exploded = self[parent_indices(counts)]
        leads = concat_ranges(self.nearest, counts)
        return Phrases(
            exploded.text,
            exploded.trigger,
            leads,
            np.where(np.repeat(mask, counts), leads, exploded.farthest),
        )


class PrefixFreeParser:
    """Splits texts into phrases such that every suffix's phrase ends within the suffix's first `depth` bytes."""

    def __init__(self, depth: int):
        if not 12 <= depth <= 500:
            raise ValueError("Suffixes can be ordered by 12 to 500 bytes")
        self.depth = depth
        self.trigger_bytes = (depth + _HASH_WINDOW_BYTES) // 2
        self.longest_lead = depth - self.trigger_bytes
        self.context_bytes = depth + self.longest_lead - 1

    def triggers(self, data: np.ndarray) -> np.ndarray:
        """Return the start offsets of all triggers in `data`."""
        n_windows = self.trigger_bytes - _HASH_WINDOW_BYTES + 1
        positions = [np.empty(0, np.int64)]
        for start in range(0, len(data) - self.trigger_bytes + 1, _CHUNK_BYTES):
            chunk = data[start : start + _CHUNK_BYTES + self.trigger_bytes - 1]
            hashes = sliding_uint_view(chunk, _HASH_WINDOW_BYTES) * _ODD_MULTIPLIER
            minima, covered = hashes, 1
            while covered < n_windows:
                step = min(covered, n_windows - covered)
                minima = np.minimum(minima[:-step], minima[step:])
                covered = covered + step
            positions.append(
                start
                + np.flatnonzero(
                    (minima == hashes[: len(minima)])
                    | (minima == hashes[n_windows - 1 :])
                )
            )
        return np.concatenate(positions)

    def parse(self, data: np.ndarray, offsets: np.ndarray) -> Phrases:
        """Return the phrases covering all suffixes of at least `depth` bytes. Each text is parsed independently."""
        triggers = self.triggers(data)
        text_idx = parent_indices(np.diff(np.searchsorted(triggers, offsets)))
        min_leads = np.maximum(1, triggers + self.depth - offsets[text_idx + 1])
        max_leads = np.minimum(
            np.diff(triggers, prepend=0), triggers - offsets[text_idx]
        )
        return Phrases(text_idx, triggers, min_leads, max_leads)[min_leads <= max_leads]

    def contexts(self, data: np.ndarray, phrases: Phrases) -> np.ndarray:
        """Return one row of bytes per phrase occurrence, with everything needed to sort its suffixes.

        The phrase is right-aligned in the first `depth` columns, followed by the text after it. The last two columns
        hold the minimum and maximum lead. Bytes outside the first `depth` bytes of all its suffixes are zeroed.
        """
        rows = np.empty((len(phrases.trigger), self.context_bytes + 2), np.uint8)
        columns = np.arange(self.context_bytes)
        leads = np.arange(self.longest_lead + 1)[:, None]
        mask = (columns >= self.longest_lead - leads)[phrases.farthest]
        mask &= (columns <= self.context_bytes - leads)[phrases.nearest]
        windows = sliding_window_view(
            np.pad(data, self.longest_lead), self.context_bytes
        )
        np.multiply(windows[phrases.trigger], mask, out=rows[:, :-2])
        rows[:, -2], rows[:, -1] = phrases.nearest, phrases.farthest
        return rows

    def suffix_ranks(
        self, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each suffix's context row, its lead, and an integer sort key for its first `depth` bytes."""
        min_leads, max_leads = get_lead_bounds(contexts)
        rows = parent_indices(max_leads - min_leads + 1)
        leads = concat_ranges(min_leads, max_leads - min_leads + 1)
        phrase_offsets, dictionary_ranks = self._dictionary_order(contexts)
        parse_ranks, ranks_by_length = self._parse_order(contexts)
        phrase_ranks = dictionary_ranks[phrase_offsets[rows] + leads - 1]
        tiebreak_ranks = ranks_by_length[self.longest_lead - leads, parse_ranks[rows]]
        return rows, leads, phrase_ranks * len(contexts) + tiebreak_ranks

    def _dictionary_order(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's offset into the inverse suffix array of the distinct phrases, and the array itself."""
        phrase_bytes = np.column_stack([contexts[:, : self.depth], contexts[:, -1]])
        distinct, phrase_idx = np.unique(
            as_byte_strings(phrase_bytes), return_inverse=True
        )
        dictionary = distinct.view(np.uint8).reshape(-1, self.depth + 1)
        counts = dictionary[:, -1].astype(np.int64)
        shifted = sliding_window_view(
            np.pad(dictionary[:, :-1], ((0, 0), (0, self.longest_lead))),
            self.depth,
            axis=1,
        )
        suffixes = shifted[
            parent_indices(counts), self.longest_lead - concat_ranges(1, counts)
        ]
        return (
            lengths_to_offsets(counts)[phrase_idx],
            np.unique(as_byte_strings(suffixes), return_inverse=True)[1],
        )

    def _parse_order(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the rank of the parse suffix after each row, and a lookup of each rank's prefix ranks by length."""
        distinct, ranks = np.unique(
            as_byte_strings(contexts[:, self.depth : -2]), return_inverse=True
        )
        suffix_bytes = distinct.view(np.uint8).reshape(len(distinct), -1)
        differs = np.zeros((len(distinct), self.longest_lead), bool)
        differs[1:, 1:] = np.logical_or.accumulate(
            suffix_bytes[1:] != suffix_bytes[:-1], axis=1
        )
        return ranks, np.cumsum(differs, axis=0).T


def get_lead_bounds(contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum lead of each row of `PrefixFreeParser.contexts`."""
    return contexts[:, -2].astype(np.int64), contexts[:, -1].astype(np.int64)
