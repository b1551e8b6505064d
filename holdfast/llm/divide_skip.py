"""T-occurrence search over one shard's inverted lists using DivideSkip (Li, Lu and Lu, 2008)."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from fractions import Fraction
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np

from holdfast.llm.arrays import mix64, parent_indices, run_offsets

# The published ratio between the cost of probing a list and of merging it.
_PROBE_COST = 0.0085


class InvertedList(NamedTuple):
    """Ascending ids of the sets that contain a shingle. ``weight`` shingles share this list."""

    sets: list[int]
    weight: int


class Shard:
    """An inverted index over a bounded number of sets, each of which belongs to a group.

    ``shingles`` concatenates the shingles of all sets, and ``counts`` gives the number per set. A
    set may omit shingles that are unique to it; ``sizes`` gives the full set sizes.
    """

    def __init__(
        self,
        shingles: np.ndarray,
        counts: np.ndarray,
        sizes: np.ndarray,
        groups: np.ndarray,
    ) -> None:
        self.sizes, self.groups = sizes, groups.copy()
        self._lists: list[list[InvertedList]] = [[] for _ in sizes]
        self._shared = np.zeros_like(sizes)
        for set_ids, weight in _build_inverted_lists(shingles, parent_indices(counts)):
            inverted_list = InvertedList(set_ids.tolist(), weight)
            self._shared[set_ids] += weight
            for set_id in inverted_list.sets:
                self._lists[set_id].append(inverted_list)

    def partners(
        self, query: int, threshold: Fraction, unite: bool
    ) -> Iterator[tuple[int, int]]:
        """Yield the id and overlap of earlier sets in other groups that meet the Jaccard threshold.

        With ``unite``, a match's group is merged with the query's and its other members are skipped.
        """
        numer = threshold.numerator
        denom = threshold.numerator + threshold.denominator
        required_overlap = -(-numer * (self.sizes[:query] + self.sizes[query]) // denom)
        is_feasible = required_overlap <= np.minimum(
            self._shared[:query], self._shared[query]
        )
        candidate_mask = bytearray(
            is_feasible & (self.groups[:query] != self.groups[query])
        )
        if 1 not in candidate_mask:
            return
        min_overlap = int(required_overlap[np.frombuffer(candidate_mask, bool)].min())
        short_lists, long_lists, long_weight = _split_lists(
            self._lists[query], min_overlap
        )
        for candidate, overlap in merge_skip(
            short_lists, min_overlap - long_weight, candidate_mask
        ):
            overlap = _probe(
                long_lists,
                candidate,
                overlap + long_weight,
                int(required_overlap[candidate]),
            )
            if overlap:
                yield candidate, overlap
                if unite:
                    min_group, max_group = sorted(self.groups[[query, candidate]])
                    self.groups[self.groups == max_group] = min_group
                    candidate_mask[:] = (
                        is_feasible & (self.groups[:query] != min_group)
                    ).tobytes()


def merge_skip(
    lists: Sequence[InvertedList], min_weight: int, candidate_mask: bytearray
) -> Iterator[tuple[int, int]]:
    """Heap-merge lists, yielding each candidate whose total list weight is at least ``min_weight``.

    Lists are popped until their weight reaches ``min_weight``. No set id below the last popped head
    can qualify, so all popped lists skip to it by binary search. The caller may clear entries of
    ``candidate_mask`` during iteration.
    """
    heap: list[tuple[int, int]] = []
    popped = range(len(lists))
    target = candidate_mask.find(1)
    while target >= 0:
        for list_index in popped:
            set_ids = lists[list_index].sets
            if set_ids[-1] >= target:
                heappush(heap, (set_ids[bisect_left(set_ids, target)], list_index))
        if not heap:
            return
        popped, weight = [], 0
        min_head = head = heap[0][0]
        while heap and (weight < min_weight or heap[0][0] == head):
            head, list_index = heappop(heap)
            popped.append(list_index)
            weight += lists[list_index].weight
        if weight < min_weight:
            return
        if head == min_head and head < len(candidate_mask) and candidate_mask[head]:
            yield head, weight
        target = candidate_mask.find(1, head + (head == min_head))


def _split_lists(lists: list[InvertedList], min_overlap: int) -> tuple[list, list, int]:
    """Return the short lists to merge, the long lists to probe, and the long lists' total weight.

    ``lists`` must be sorted by ascending length.
    """
    max_long_weight = min(
        min_overlap - 1,
        min_overlap / (_PROBE_COST * math.log2(len(lists[-1].sets)) + 1),
    )
    split_index, long_weight = len(lists), 0
    while long_weight + lists[split_index - 1].weight <= max_long_weight:
        split_index -= 1
        long_weight += lists[split_index].weight
    return lists[:split_index], lists[split_index:], long_weight


def _probe(
    lists: Sequence[InvertedList], set_id: int, max_overlap: int, required_overlap: int
) -> int:
    """Return ``max_overlap`` minus the weight of the lists that do not contain ``set_id``.

    Return 0 as soon as the result falls below ``required_overlap``.
    """
    for set_ids, weight in lists:
        if max_overlap < required_overlap:
            break
        if set_ids[-1] < set_id or set_ids[bisect_left(set_ids, set_id)] != set_id:
            max_overlap -= weight
    return max_overlap if max_overlap >= required_overlap else 0


def _build_inverted_lists(
    shingles: np.ndarray, parent_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield each distinct list of two or more sets with its shingle count, shortest list first."""
    order = np.argsort(shingles, kind="stable")
    parent_ids = parent_ids[order]
    offsets = run_offsets(shingles[order])
    lengths = np.diff(offsets)
    list_hashes = np.add.reduceat(mix64(parent_ids + 1), offsets[:-1])
    _, first_indices, weights = np.unique(
        list_hashes, return_index=True, return_counts=True
    )
    for i in np.argsort(lengths[first_indices]).tolist():
        set_ids = parent_ids[offsets[first_indices[i]] : offsets[first_indices[i] + 1]]
        if len(set_ids) > 1:
            yield set_ids, int(weights[i])
