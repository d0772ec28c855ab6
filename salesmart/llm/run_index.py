"""A run-length compressed Burrows-Wheeler transform (BWT) index for computing matching statistics.

Based on Gagie, Navarro and Prezza, "Fully Functional Suffix Trees and Optimal Text Searching in BWT-Runs Bounded Space"
(JACM 2020), and Boucher et al., "PHONI: Streamed Matching Statistics with Multi-Genome References" (DCC 2021).
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from salesmart.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
)
from salesmart.llm.suffix_array import suffix_array

# Long patterns are split into lanes of this many positions, and each vectorized step advances all lanes.
_LANE_LENGTH = 320
# Symbols are byte values plus one. These sentinels terminate each indexed text and each pattern, and never match.
_TEXT_END, _PATTERN_END = 0, -1


def _to_symbols(data: np.ndarray, offsets: np.ndarray, sentinel: int) -> np.ndarray:
    return np.insert(data.astype(np.int16) + 1, offsets[1:], sentinel)


class RunIndex:
    """An index over byte strings that computes match lengths of up to ``horizon`` bytes.

    Stores the run-length encoded BWT, suffix array samples at both ends of each run, and the text, which is used to
    recompute the match length after a jump between runs.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, horizon: int):
        text = _to_symbols(data, offsets, _TEXT_END)
        suffix_order = suffix_array(text)
        bwt = text[suffix_order - 1]
        run_starts, run_lengths = find_runs(bwt)
        run_order = np.argsort(bwt[run_starts], kind="stable")
        run_starts = run_starts[run_order]
        run_lengths = run_lengths[run_order]

        self.horizon = horizon
        self.size = len(text)
        self._text = sliding_window_view(
            np.pad(text, (0, horizon), constant_values=_TEXT_END), horizon
        )
        # Runs are sorted by (symbol, row), which is also the order of their LF-mapping targets.
        self._keys = bwt[run_starts].astype(np.int64) * self.size + run_starts
        self._targets = lengths_to_offsets(run_lengths).astype(np.int32)
        self._first_samples = suffix_order[run_starts]
        self._last_samples = suffix_order[run_starts + run_lengths - 1]

    @property
    def run_count(self) -> int:
        return len(self._keys)

    def _match_lengths(self, samples: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Return the common prefix length of each query and the text starting one symbol before its sampled suffix."""
        mismatches = self._text[(samples - 1) % self.size] != queries
        first_mismatch = mismatches.argmax(axis=1)
        return np.where(
            (first_mismatch > 0) | mismatches[:, 0], first_mismatch, self.horizon
        )

    def _jump(
        self, prev_run: np.ndarray, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Resume from the end of the previous run or the start of the next, whichever gives the longer match."""
        next_run = np.minimum(prev_run + 1, self.run_count - 1)
        prev_lengths = self._match_lengths(self._last_samples[prev_run], queries)
        next_lengths = self._match_lengths(self._first_samples[next_run], queries)
        rows = np.where(
            prev_lengths >= next_lengths,
            self._targets[prev_run + 1] - 1,
            self._targets[next_run],
        )
        return rows, np.maximum(prev_lengths, next_lengths)

    def matching_statistics(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the length of the longest match starting at each byte of the patterns, capped at ``horizon``."""
        pattern = _to_symbols(data, offsets, _PATTERN_END)
        lookahead = sliding_window_view(
            np.pad(pattern, (0, self.horizon), constant_values=_PATTERN_END),
            self.horizon,
        )
        lane_ends, lane_sizes = self._lanes(offsets)
        rows, lengths = np.zeros((2, len(lane_ends)), np.int64)
        statistics = np.zeros(len(pattern), np.int32)
        for step in range(1, lane_sizes.max(initial=0) + 1):
            num_active = np.searchsorted(-lane_sizes, -step, "right")
            positions = lane_ends[:num_active] - step
            rows = rows[:num_active]
            lengths = lengths[:num_active]
            symbols = pattern[positions].astype(np.int64)
            keys = symbols * self.size + rows
            run_idx = np.searchsorted(self._keys, keys, "right") - 1
            rows = self._targets[run_idx] + (keys - self._keys[run_idx])
            lengths = np.minimum(lengths + 1, self.horizon)
            mismatched = np.flatnonzero(rows >= self._targets[run_idx + 1])
            rows[mismatched], lengths[mismatched] = self._jump(
                run_idx[mismatched], lookahead[positions[mismatched]]
            )
            statistics[positions] = np.maximum(statistics[positions], lengths)
        return statistics[pattern != _PATTERN_END]

    def _lanes(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the end offset and size of each lane, longest first. Lanes overlap so that no match is truncated."""
        pattern_sizes = np.diff(offsets)
        lane_counts = -(-pattern_sizes // _LANE_LENGTH)
        pattern_idx = parent_indices(lane_counts)
        starts = concat_ranges(0, lane_counts) * _LANE_LENGTH
        lane_sizes = np.minimum(
            pattern_sizes[pattern_idx] - starts, _LANE_LENGTH + self.horizon - 1
        )
        order = np.argsort(-lane_sizes, kind="stable")
        return (offsets[pattern_idx] + pattern_idx + starts + lane_sizes)[
            order
        ], lane_sizes[order]
