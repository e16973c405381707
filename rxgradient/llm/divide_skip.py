"""T-occurrence search: find the members that appear in at least T of a query's inverted lists.

Implements MergeSkip and DivideSkip from Li, Lu and Lu, "Efficient Merging and Filtering
Algorithms for Approximate String Searches" (2008). Identical lists are stored once, with a weight
that gives their multiplicity.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

# Cost of a vectorised binary search probe relative to a heap operation (mu in the paper).
_PROBE_COST = 0.002

# Maximum number of binary search probes per batch.
_PROBE_BATCH_SIZE = 1 << 16


def merge_skip(
    lists: Sequence[Sequence[int]], weights: Sequence[int], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield (member, total weight) for members of the sorted ``lists`` that meet ``threshold``."""
    heap = [(members[0], list_idx) for list_idx, members in enumerate(lists) if members]
    heapify(heap)
    while heap:
        member, popped, weight = heap[0][0], [], 0
        while heap and heap[0][0] == member:
            popped.append(list_idx := heappop(heap)[1])
            weight += weights[list_idx]
        if weight >= threshold:
            yield member, weight
            skip_to = member + 1
        else:
            # Lists whose combined weight is below the threshold can skip to the next list's head.
            while heap and weight + weights[heap[0][1]] < threshold:
                popped.append(list_idx := heappop(heap)[1])
                weight += weights[list_idx]
            if not heap:
                return
            skip_to = heap[0][0]
        for list_idx in popped:
            members = lists[list_idx]
            if members[-1] >= skip_to:
                heappush(heap, (members[bisect_left(members, skip_to)], list_idx))


class InvertedIndex:
    """Inverted lists of member ids below ``size``, concatenated into a single sorted array."""

    def __init__(self, list_ids: np.ndarray, members: np.ndarray, size: int):
        self._entries = np.sort(list_ids * size + members)
        self._size = size

    def divide_skip(
        self,
        list_ids: np.ndarray,
        weights: np.ndarray,
        threshold: int,
        member_range: range,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the members in ``member_range`` that meet ``threshold``, and their total weights.

        The lists in ``list_ids`` are split into long and short, with the long lists' combined
        weight below ``threshold``. A match must get the remaining weight from the short lists, so
        those are merged first and only the resulting candidates are looked up in the long lists.
        """
        base_keys = list_ids * self._size
        starts = np.searchsorted(self._entries, base_keys + member_range.start)
        ends = np.searchsorted(self._entries, base_keys + member_range.stop)
        longest_first = np.argsort(starts - ends)[: np.count_nonzero(ends > starts)]
        cum_weights = np.cumsum(weights[longest_first])
        if not len(cum_weights) or cum_weights[-1] < threshold:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)

        max_long_weight = min(
            threshold - 1,
            threshold / (_PROBE_COST * math.log2((ends - starts).max()) + 1),
        )
        long_lists, short_lists = np.split(
            longest_first, [np.searchsorted(cum_weights, max_long_weight, "right")]
        )
        unprobed_weight = int(weights[long_lists].sum())
        candidates = merge_skip(
            [
                (self._entries[starts[i] : ends[i]] - base_keys[i]).tolist()
                for i in short_lists
            ],
            weights[short_lists].tolist(),
            threshold - unprobed_weight,
        )
        members, total_weights = np.array(list(candidates), np.int64).reshape(-1, 2).T

        while len(long_lists) and len(members):
            lists_per_batch = max(1, _PROBE_BATCH_SIZE // len(members))
            long_lists, batch = (
                long_lists[:-lists_per_batch],
                long_lists[-lists_per_batch:],
            )
            probe_keys = base_keys[batch, None] + members
            found_keys = self._entries.take(
                np.searchsorted(self._entries, probe_keys), mode="clip"
            )
            total_weights = total_weights + weights[batch] @ (found_keys == probe_keys)
            unprobed_weight -= int(weights[batch].sum())
            is_candidate = total_weights + unprobed_weight >= threshold
            members = members[is_candidate]
            total_weights = total_weights[is_candidate]
        return members, total_weights
