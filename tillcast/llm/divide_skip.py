"""T-occurrence search over the sets of one tile, based on Li, Lu and Lu (ICDE 2008).

A set matches a query if it occurs in at least T of the posting lists of the query's elements.
DivideSkip merges only the shortest of those lists with a heap, and probes the long ones by binary search.
"""

import heapq
from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction
from itertools import islice

import numpy as np

from tillcast.llm import arrays

# A candidate must occur in this many short lists. Higher values allow longer skips but need a larger heap.
_MIN_SHORT_LIST_HITS = 2
_PROBE_BATCH_SIZE = 4096


def merge_skip(
    entries: list[int], offsets: list[int], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield (value, count) for values in at least `threshold` of the sorted lists `entries[offsets[i]:offsets[i + 1]]`."""
    heap = [
        (entries[start], start, end)
        for start, end in zip(offsets, offsets[1:], strict=False)
        if start < end
    ]
    heapq.heapify(heap)
    while len(heap) >= threshold:
        value, popped = heap[0][0], []
        while heap and heap[0][0] == value:
            popped.append(heapq.heappop(heap))
        if len(popped) >= threshold:
            yield value, len(popped)
            target = value + 1
        else:
            # No value below the head of the `threshold`-th list can reach the threshold.
            while len(popped) < threshold - 1:
                popped.append(heapq.heappop(heap))
            target = heap[0][0]
        for _, cursor, end in popped:
            cursor = bisect_left(entries, target, cursor, end)
            if cursor < end:
                heapq.heappush(heap, (entries[cursor], cursor, end))


class InvertedIndex:
    """Maps each element shared by multiple sets to a sorted posting list of those sets."""

    def __init__(self, elements: np.ndarray, offsets: np.ndarray, threshold: Fraction):
        self.sizes = np.diff(offsets)
        self.threshold = threshold
        self.n_sets = len(self.sizes)
        _, list_ids, lengths = np.unique(
            elements, return_inverse=True, return_counts=True
        )
        self.lengths = np.where(lengths > 1, lengths, 0)
        self.list_offsets = arrays.lengths_to_offsets(self.lengths)
        is_shared = self.lengths[list_ids] > 0
        self.lists = list_ids[is_shared]
        self.n_shared = arrays.row_sums(is_shared, offsets)
        self.set_offsets = arrays.lengths_to_offsets(self.n_shared)
        self.postings = np.sort(
            self.lists * self.n_sets + arrays.offsets_to_row_indices(offsets)[is_shared]
        )
        self.members = self.postings % self.n_sets

    def required_overlaps(self, query: int) -> np.ndarray:
        """Return the minimum overlap each set needs with the query to reach the Jaccard similarity threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return -(
            -numerator * (self.sizes + self.sizes[query]) // (numerator + denominator)
        )

    def search(
        self, query: int, allowed: np.ndarray, max_candidates: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the allowed sets that are similar to set `query`, and their overlaps with it.

        `max_candidates` limits the number of candidates examined, for a cheap first pass.
        """
        min_overlaps = self.required_overlaps(query)
        allowed = allowed & (
            min_overlaps <= np.minimum(self.n_shared, self.n_shared[query])
        )
        if not allowed.any():
            return np.empty(0, np.int64), np.empty(0, np.int64)
        list_ids = self.lists[self.set_offsets[query] : self.set_offsets[query + 1]]
        list_ids = list_ids[np.argsort(self.lengths[list_ids])]
        min_occurrences = int(min_overlaps[allowed].min())
        min_short_hits = min(min_occurrences, _MIN_SHORT_LIST_HITS)
        n_short = len(list_ids) - (min_occurrences - min_short_hits)
        merged = islice(
            merge_skip(*self._entries(list_ids[:n_short], allowed), min_short_hits),
            max_candidates,
        )
        candidates, overlaps = np.array(list(merged), np.int64).reshape(-1, 2).T

        long_lists = list_ids[n_short:]
        while True:
            can_match = overlaps + len(long_lists) >= min_overlaps[candidates]
            candidates = candidates[can_match]
            overlaps = overlaps[can_match]
            if not len(long_lists) or not len(candidates):
                return candidates, overlaps
            n_lists = max(1, _PROBE_BATCH_SIZE // len(candidates))
            probes = long_lists[:n_lists, None] * self.n_sets + candidates
            overlaps += (
                self.postings.take(np.searchsorted(self.postings, probes), mode="clip")
                == probes
            ).sum(axis=0)
            long_lists = long_lists[n_lists:]

    def _entries(
        self, list_ids: np.ndarray, allowed: np.ndarray
    ) -> tuple[list[int], list[int]]:
        members = self.members[
            arrays.concat_ranges(self.list_offsets[list_ids], self.lengths[list_ids])
        ]
        mask = allowed[members]
        return (
            members[mask].tolist(),
            arrays.lengths_to_offsets(mask)[
                arrays.lengths_to_offsets(self.lengths[list_ids])
            ].tolist(),
        )
