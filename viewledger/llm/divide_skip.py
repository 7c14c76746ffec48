"""T-occurrence search over the inverted index of a single size-bounded cell of sets.

Implements DivideSkip from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String
Searches" (2008): a query's short lists are merged on a heap, and its long lists are only probed by binary search.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np

from viewledger.llm.words import (
    lengths_to_offsets,
    is_run_start,
    mix64,
    offsets_to_segment_ids,
)

# The paper's coefficient for splitting lists into long and short. It only affects performance.
_MU = 0.0085
_SHINGLES_PER_WORD = 16


class PostingList(NamedTuple):
    """Sorted ids of the sets that contain a shingle. ``weight`` is the number of shingles with this exact list."""

    members: list[int]
    weight: int


class SizeAndParityFilter:
    """Vectorised pre-filter that prunes sets differing from a query in too many shingles to meet the threshold.

    Each shingle flips one bit of its set's signature, so the Hamming distance between signatures is a lower bound on
    the number of differing shingles (Sandes, Teodoro and Melo, "Bitmap Filter", 2020), as is the size difference.
    """

    def __init__(self, sets: Sequence[np.ndarray], percent: int):
        self._percent = percent
        self._sizes = np.array([len(shingle_set) for shingle_set in sets])
        shingles = np.concatenate(sets)
        num_words = int(self._sizes.mean()) // _SHINGLES_PER_WORD + 1
        indices = offsets_to_segment_ids(
            lengths_to_offsets(self._sizes)
        ) * num_words + ((shingles >> 6) % num_words).astype(np.int64)
        self._signatures = np.zeros((len(sets), num_words), np.uint64)
        np.bitwise_xor.at(
            self._signatures.ravel(), indices, np.uint64(1) << (shingles & 63)
        )

    def passing(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` whose similarity to set ``query`` may meet the threshold."""
        hamming = np.bitwise_count(
            self._signatures[candidates] ^ self._signatures[query]
        ).sum(axis=1, dtype=np.int64)
        query_size = self._sizes[query]
        sizes = self._sizes[candidates]
        min_difference = np.maximum(hamming, abs(sizes - query_size))
        return candidates[
            (100 + self._percent) * min_difference
            <= (100 - self._percent) * (sizes + query_size)
        ]


class InvertedLists:
    """Inverted index over non-empty sets, which must be numbered in ascending order of size."""

    def __init__(self, sets: Sequence[np.ndarray], percent: int):
        self._percent = percent
        self._sizes = [len(shingle_set) for shingle_set in sets]
        shingles = np.concatenate(sets)
        order = np.argsort(shingles, kind="stable")
        set_ids = offsets_to_segment_ids(lengths_to_offsets(self._sizes))[order]
        starts = np.flatnonzero(is_run_start(shingles[order]))
        lengths = np.diff(starts, append=len(set_ids))
        # Adjacent shingles usually occur in the same sets, so deduplicate posting lists and weight them by count.
        _, distinct, weights = np.unique(
            np.add.reduceat(mix64(set_ids + 1), starts), True, return_counts=True
        )
        self._lists_of: list[list[PostingList]] = [[] for _ in sets]
        for length, start, weight in sorted(
            zip(lengths[distinct].tolist(), starts[distinct], weights.tolist())
        ):
            postings = PostingList(set_ids[start : start + length].tolist(), weight)
            for member in postings.members:
                self._lists_of[member].append(postings)

    def search(self, query: int, candidates: list[int]) -> Iterator[int]:
        """Yield the ``candidates`` (sorted ascending) whose Jaccard similarity to set ``query`` meets the threshold."""
        if not candidates:
            return
        lists = self._lists_of[query]
        threshold = self._required_overlap(query, candidates[0])
        max_long_weight = min(
            threshold - 1, threshold / (_MU * math.log2(len(lists[-1].members)) + 1)
        )
        split, long_weight = len(lists), 0
        while split and long_weight + lists[split - 1].weight <= max_long_weight:
            split -= 1
            long_weight += lists[split].weight

        long_lists = lists[split:]
        for candidate, overlap in merge_skip(
            lists[:split], threshold - long_weight, candidates
        ):
            slack = overlap + long_weight - self._required_overlap(query, candidate)
            for members, weight in long_lists:
                if slack < 0:
                    break
                if (
                    members[-1] < candidate
                    or members[bisect_left(members, candidate)] != candidate
                ):
                    slack -= weight
            if slack >= 0:
                yield candidate

    def _required_overlap(self, query: int, candidate: int) -> int:
        return -(
            -self._percent
            * (self._sizes[query] + self._sizes[candidate])
            // (100 + self._percent)
        )


def merge_skip(
    lists: Sequence[PostingList], threshold: int, candidates: list[int]
) -> Iterator[tuple[int, int]]:
    """Yield ``(candidate, weight)`` for each candidate whose total posting list weight is at least ``threshold``.

    Lists whose combined weight is below the threshold cannot produce a match, so they skip to the next list's head.
    """
    heap: list[tuple[int, int]] = []
    popped, target = range(len(lists)), 0
    while (position := bisect_left(candidates, target)) < len(candidates):
        target = candidates[position]
        for list_index in popped:
            members = lists[list_index].members
            if members[-1] >= target:
                heappush(heap, (members[bisect_left(members, target)], list_index))

        popped, weight = [], 0
        while heap and heap[0][0] < target:
            popped.append(heappop(heap)[1])
        if popped:
            continue
        while heap and (
            heap[0][0] == target or weight + lists[heap[0][1]].weight < threshold
        ):
            popped.append(heappop(heap)[1])
            weight += lists[popped[-1]].weight
        if weight >= threshold:
            yield target, weight
            target += 1
        elif heap:
            target = heap[0][0]
        else:
            return
