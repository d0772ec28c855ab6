"""Bin packing for one shard of items: best fit decreasing, then a swap-based local search.

The search moves or swaps items to shift load towards fuller bins. Every step increases the sum of squared loads, which
guarantees termination, and drains the least-loaded bins so that some become empty.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Place each item, largest first, in the tightest bin that fits it. Return the bins as lists of sizes."""
    bins: list[list[int]] = []
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    for size in sorted(sizes, reverse=True):
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            target_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        bins_by_free_space[free_space - size].append(target_bin)
        free_space_mask |= 1 << (free_space - size)
    return bins


def _subsets_by_total(items: list[int]) -> dict[int, tuple[int, ...]]:
    """Map each total achievable with one or two items to a subset with that total."""
    items = sorted(items)
    candidates = [size for i, size in enumerate(items) if i < 2 or items[i - 2] != size]
    return {a + b: (a, b) for a, b in combinations(candidates, 2)} | {
        size: (size,) for size in candidates
    }


class _SwapCandidateIndex:
    """Index of the swappable item subsets in unprocessed bins, keyed by total size, least-loaded bin first."""

    def __init__(self, bins: list[list[int]]):
        self._bins = bins
        self._versions = [0] * len(bins)
        self._offers = defaultdict(list)
        self._totals = 0
        for bin_idx in range(len(bins)):
            self.enter(bin_idx)

    def enter(self, bin_idx: int) -> None:
        """Index the bin's current subsets, invalidating its previous entries."""
        self.withdraw(bin_idx)
        load = sum(self._bins[bin_idx])
        for total, subset in _subsets_by_total(self._bins[bin_idx]).items():
            heapq.heappush(
                self._offers[total], (load, bin_idx, self._versions[bin_idx], subset)
            )
            self._totals |= 1 << total

    def withdraw(self, bin_idx: int) -> None:
        self._versions[bin_idx] += 1

    def largest(
        self, outgoing_total: int, max_total: int, load: int
    ) -> tuple[int, tuple[int, ...]] | None:
        """Return the bin index and subset with the largest total in ``(outgoing_total, max_total]``, or None.

        Swapping the subset for ``outgoing_total`` from a bin with this ``load`` must increase the sum of squared loads.
        """
        candidate_mask = (self._totals >> (outgoing_total + 1)) & (
            (1 << (max_total - outgoing_total)) - 1
        )
        while candidate_mask:
            gain = candidate_mask.bit_length()
            candidate_mask ^= 1 << (gain - 1)
            heap = self._offers[outgoing_total + gain]
            while heap and heap[0][2] != self._versions[heap[0][1]]:
                heapq.heappop(heap)
            if not heap:
                self._totals ^= 1 << (outgoing_total + gain)
            elif heap[0][0] < load + gain:
                return heap[0][1], heap[0][3]
        return None


def _run_swap_pass(bins: list[list[int]], capacity: int) -> bool:
    """Apply the best swaps between each underfull bin, fullest first, and emptier bins. Return True if any was made."""
    underfull = sorted(
        (items for items in bins if sum(items) < capacity), key=sum, reverse=True
    )
    swap_index = _SwapCandidateIndex(underfull)
    changed = False
    for bin_idx, items in enumerate(underfull):
        swap_index.withdraw(bin_idx)
        while 0 < (load := sum(items)) < capacity:
            swaps = [
                (sum(candidate[1]) - total, len(outgoing), outgoing, *candidate)
                for total, outgoing in ({0: ()} | _subsets_by_total(items)).items()
                if (
                    candidate := swap_index.largest(
                        total, total + capacity - load, load
                    )
                )
            ]
            if not swaps:
                break
            *_, outgoing, other, incoming = max(swaps)
            for source, target, subset in (items, underfull[other], outgoing), (
                underfull[other],
                items,
                incoming,
            ):
                for size in subset:
                    source.remove(size)
                    target.append(size)
            swap_index.enter(other)
            changed = True
    return changed


def improve_packing(bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Move and swap items until the sum of squared loads stops increasing or the bin count reaches its lower bound."""
    min_bins = -(-sum(map(sum, bins)) // capacity)
    bins = [list(items) for items in bins]
    while len(bins) > min_bins and _run_swap_pass(bins, capacity):
        bins = [items for items in bins if items]
    return bins
