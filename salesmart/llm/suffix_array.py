"""Suffix array construction for a corpus shard, with vectorized binary search for many patterns at once."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from salesmart.llm.arrays import run_start_mask


def _pack_leading_symbols(symbols: np.ndarray) -> tuple[np.ndarray, int]:
    """Pack as many leading symbols of each suffix as fit into an int64. Return the keys and the symbols per key."""
    bits_per_symbol = (int(symbols.max(initial=0)) + 1).bit_length()
    depth = 63 // bits_per_symbol
    padded = np.concatenate([symbols + 1, np.zeros(depth, symbols.dtype)])
    keys = np.zeros(len(symbols), np.int64)
    for offset in range(depth):
        keys <<= bits_per_symbol
        keys |= padded[offset : offset + len(symbols)]
    return keys, depth


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order. Symbols must be non-negative.

    Uses Larsson-Sadakane prefix doubling: each pass sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    keys, depth = _pack_leading_symbols(symbols)
    order = np.arange(size, dtype=np.int32)
    rank = np.zeros(size + 1, np.int32)
    tied_rows = order.copy()
    while len(tied_rows):
        key_order = np.argsort(keys)
        suffixes = order[tied_rows][key_order]
        order[tied_rows] = suffixes
        is_run_start = run_start_mask(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(np.where(is_run_start, tied_rows, 0)) + 1
        is_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        tied_rows = tied_rows[is_tied]
        suffixes = suffixes[is_tied].astype(np.int64)
        keys = (
            rank[suffixes].astype(np.int64) * (size + 1)
            + rank[np.minimum(suffixes + depth, size)]
        )
        depth *= 2
    return order


def find_longest_prefixes(
    text: np.ndarray, source: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix of ``text``, return the length and start offset of its longest prefix match in ``source``.

    Both arrays must end with a zero sentinel, and zeros never match. Substrings of 1, 2, 4, ... symbols are compared
    by rank, so long or repetitive matches cost only a few sorts.
    """
    symbols = np.concatenate([text, source])
    size = len(symbols)
    positions = np.arange(len(text))
    ranks = [
        np.unique_inverse(
            np.where(symbols == 0, -np.arange(size), symbols)
        ).inverse_indices
    ]
    while ranks[-1].max() + 1 < size:
        second_half = np.roll(ranks[-1], -(1 << (len(ranks) - 1)))
        ranks.append(np.unique_inverse(ranks[-1] * size + second_half).inverse_indices)
    source_order = len(text) + np.argsort(ranks[-1][len(text) :])
    insertion_points = np.searchsorted(ranks[-1][source_order], ranks[-1][positions])
    neighbours = source_order.take(
        [insertion_points - 1, insertion_points], mode="clip"
    )
    lengths = np.zeros_like(neighbours)
    for level in reversed(range(len(ranks))):
        lengths += (
            ranks[level][positions + lengths] == ranks[level][neighbours + lengths]
        ) * (1 << level)
    best_neighbour = lengths.argmax(axis=0)
    return lengths[best_neighbour, positions], neighbours[
        best_neighbour, positions
    ] - len(text)


class PrefixMatches(NamedTuple):
    """Matches of ``length`` symbols at the pattern offsets ``starts``, with suffix array ranges ``[lows, highs)``."""

    length: int
    starts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


class SuffixIndex:
    """A suffix array index over documents of positive symbols, each terminated by a zero."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.order = suffix_array(symbols)

    def _first_row_from(
        self, targets: np.ndarray, lows: np.ndarray, highs: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return the lower bound in each range: the first row whose symbol at ``depth`` is at least the target."""
        lows, highs = lows.copy(), highs.copy()
        active = np.flatnonzero(lows < highs)
        while len(active):
            mid = (lows[active] + highs[active]) // 2
            below_target = self.symbols[self.order[mid] + depth] < targets[active]
            lows[active[below_target]] = mid[below_target] + 1
            highs[active[~below_target]] = mid[~below_target]
            active = active[lows[active] < highs[active]]
        return lows

    def search(self, pattern: np.ndarray) -> Iterator[PrefixMatches]:
        """Yield prefix matches for every suffix of ``pattern``, extending by one symbol per step until none remain.

        The last result that includes a suffix gives its longest match. Negative symbols never match, and the pattern
        must end with a negative sentinel.
        """
        starts = np.flatnonzero(pattern > 0)
        lows = np.zeros_like(starts)
        highs = np.full_like(starts, len(self.order))
        depth = 0
        while len(starts):
            targets = pattern[starts + depth]
            lows = self._first_row_from(targets, lows, highs, depth)
            highs = self._first_row_from(targets + 1, lows, highs, depth)
            has_match = lows < highs
            starts = starts[has_match]
            lows = lows[has_match]
            highs = highs[has_match]
            depth += 1
            yield PrefixMatches(depth, starts, lows, highs)
