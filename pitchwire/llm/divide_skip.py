"""T-occurrence search over inverted lists with DivideSkip (Li, Lu and Lu, 2008)."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import islice, pairwise

import numpy as np

from pitchwire.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

# The cost of a binary probe relative to a heap step. Probes are cheap, as they run in NumPy and the heap in Python.
PROBE_COST = 0.002


def merge_skip(
    id_lists: Sequence[Sequence[int]], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield `(id, count)` in ID order for IDs in at least `threshold` lists. Lists must be sorted ascending."""
    heap = [(ids[0], list_index) for list_index, ids in enumerate(id_lists) if ids]
    heapify(heap)
    while len(heap) >= threshold:
        min_id, popped = heap[0][0], []
        while heap and heap[0][0] == min_id:
            popped.append(heappop(heap)[1])
        if len(popped) >= threshold:
            yield min_id, len(popped)
            resume_at = min_id + 1
        else:
            # IDs below the head of the threshold-th list cannot reach the threshold, so skip them.
            popped += [heappop(heap)[1] for _ in range(threshold - 1 - len(popped))]
            resume_at = heap[0][0]
        for list_index in popped:
            ids = id_lists[list_index]
            if (position := bisect_left(ids, resume_at)) < len(ids):
                heappush(heap, (ids[position], list_index))


class InvertedIndex:
    """Index from each token to a sorted posting list of set IDs, built from flattened tokens and set sizes."""

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray):
        self._sets = len(sizes)
        self._set_offsets = lengths_to_offsets(sizes)
        _, self._list_of, self._lengths = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        self._list_offsets = lengths_to_offsets(self._lengths)
        # Pack all posting lists into one sorted, sentinel-terminated array so a single call can search many of them.
        set_ids = parent_indices(sizes)
        self._postings = np.append(
            np.sort(self._list_of * self._sets + set_ids), np.iinfo(np.int64).max
        )
        self.shared_tokens = np.bincount(
            set_ids[self._lengths[self._list_of] > 1], minlength=self._sets
        )

    def overlapping(
        self, query: int, min_overlaps: np.ndarray, candidate_mask: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield `(id, overlap)` for each candidate set that shares at least `min_overlaps[id]` tokens with `query`.

        The caller may clear entries of `candidate_mask` between results. The search stops when none remain.
        """
        if not candidate_mask.any():
            return
        query_lists = self._list_of[
            self._set_offsets[query] : self._set_offsets[query + 1]
        ]
        query_lists = query_lists[np.argsort(self._lengths[query_lists])]
        threshold = int(min_overlaps[candidate_mask].min())
        n_long = min(
            threshold - 1,
            int(
                threshold / (PROBE_COST * math.log2(self._lengths[query_lists[-1]]) + 1)
            ),
        )
        short_lists, long_lists = np.split(
            query_lists, [max(len(query_lists) - n_long, 0)]
        )

        candidates = merge_skip(
            self._id_lists(short_lists, candidate_mask), threshold - n_long
        )
        batch_size = 1
        while candidate_mask.any() and (batch := list(islice(candidates, batch_size))):
            ids, counts = np.array(batch).T
            ids, counts = ids[candidate_mask[ids]], counts[candidate_mask[ids]]
            probes = long_lists[:, None] * self._sets + ids
            counts += (
                self._postings[np.searchsorted(self._postings, probes)] == probes
            ).sum(axis=0)
            is_match = counts >= min_overlaps[ids]
            yield from zip(ids[is_match].tolist(), counts[is_match].tolist())
            batch_size *= 8

    def _id_lists(
        self, list_indices: np.ndarray, candidate_mask: np.ndarray
    ) -> list[list[int]]:
        list_indices = list_indices[self._lengths[list_indices] > 1]
        lengths = self._lengths[list_indices]
        ids = (
            self._postings[concat_ranges(self._list_offsets[list_indices], lengths)]
            % self._sets
        )
        candidate_ids = ids[candidate_mask[ids]].tolist()
        return [
            candidate_ids[start:stop]
            for start, stop in pairwise(
                lengths_to_offsets(candidate_mask[ids])[
                    lengths_to_offsets(lengths)
                ].tolist()
            )
        ]
