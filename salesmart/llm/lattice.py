"""Subword segmentation lattices and forward-backward sums over their paths.

Based on Kudo, "Subword Regularization" (ACL 2018). Pieces are matched as UTF-8 bytes and each word is prefixed with a
space. Every single byte is a piece, so each word has at least one segmentation.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import sentencepiece

from salesmart.llm.arrays import flatten_bytes, parent_indices, find_runs

_SPACE = ord(" ")
# Total pseudo-count given to the initial probabilities during re-estimation.
_PRIOR_COUNT = 1000.0


@dataclass(frozen=True)
class PieceModel:
    """Subword pieces as byte strings, with natural log probabilities. The first piece is the empty end-of-text token."""

    pieces: tuple[bytes, ...]
    log_probs: np.ndarray

    @classmethod
    def of(cls, weights: dict[bytes, float]) -> PieceModel:
        """Build a model from piece weights. Missing single bytes and the end-of-text token get the minimum weight."""
        min_weight = min(weights.values(), default=1.0)
        weights = (
            {b"": min_weight}
            | {bytes([byte]): min_weight for byte in range(256)}
            | weights
        )
        values = np.array(list(weights.values()))
        return cls(tuple(weights), np.log(values / values.sum()))

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load pieces and scores from a SentencePiece file, keeping pieces that can occur in an ASCII-lowercased word.

        Unigram scores are log probabilities. BPE scores are merge ranks, converted to probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = model.is_control, model.is_unknown, model.is_byte
        piece_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array(model.get_score(piece_ids))
        scores_are_ranks = (scores == scores.round()).all()
        weights = (
            1 / (np.minimum(-scores, len(model)) + 10)
            if scores_are_ranks
            else np.exp(scores)
        )
        pieces = (
            piece.replace("▁", " ").encode() for piece in model.id_to_piece(piece_ids)
        )
        candidates = (
            (piece, weight)
            for piece, weight in zip(pieces, weights.tolist())
            if b" " not in piece[1:]
        )
        return cls.of(
            {piece: weight for piece, weight in candidates if piece == piece.lower()}
        )

    def reweighted(self, expected_counts: np.ndarray) -> PieceModel:
        """Return a copy with probabilities re-estimated from ``expected_counts``, using the current ones as a prior."""
        weights = expected_counts + _PRIOR_COUNT * np.exp(self.log_probs)
        return replace(self, log_probs=np.log(weights / weights.sum()))


class PieceTrie:
    """A vectorized trie that matches pieces at every offset of a byte string, advancing one byte per step."""

    def __init__(self, pieces: tuple[bytes, ...]):
        nodes, transitions = {b"": 0}, {}
        for piece in pieces:
            for end in range(1, len(piece) + 1):
                if piece[:end] not in nodes:
                    transitions[nodes[piece[: end - 1]] << 8 | piece[end - 1]] = nodes[
                        piece[:end]
                    ] = len(nodes)
        self._steps, self._targets = np.array(
            [*sorted(transitions.items()), (np.iinfo(np.int32).max, 0)], np.int32
        ).T.copy()
        self._piece_at = np.full(len(nodes), -1, np.int32)
        self._piece_at[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))

    def matches(self, data: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start offsets, end offsets and piece ids of all matches."""
        # Append a space as a sentinel: no piece has one after its first byte, so every traversal stops there.
        data = np.append(data, np.uint8(_SPACE))
        starts = np.arange(len(data) - 1, dtype=np.int32)
        nodes = np.zeros_like(starts)
        depth = 0
        results = [(starts[:0],) * 3]
        while len(starts):
            transition_keys = nodes << 8 | data[starts + depth]
            indices = np.searchsorted(self._steps, transition_keys)
            exists = self._steps[indices] == transition_keys
            starts = starts[exists]
            nodes = self._targets[indices[exists]]
            depth = depth + 1
            piece_ids = self._piece_at[nodes]
            is_terminal = piece_ids >= 0
            results.append(
                (
                    starts[is_terminal],
                    starts[is_terminal] + depth,
                    piece_ids[is_terminal],
                )
            )
        return tuple(map(np.concatenate, zip(*results)))


class Lattice:
    """A segmentation lattice for a batch of words, with forward log probabilities. The empty word marks end of text.

    Every path passes through the offsets that no piece spans. Words are split there into independent segments, so the
    recursion processes all segments together and needs few steps even for long words.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie, log_probs: np.ndarray):
        data, offsets = flatten_bytes(words)
        lengths = np.diff(offsets)
        self._is_end = lengths == 0
        self._log_probs = log_probs
        data = np.insert(data, offsets[:-1][lengths > 0], _SPACE)
        starts, ends, piece_ids = trie.matches(data)

        max_ends = np.zeros(len(data) + 1, np.int32)
        np.maximum.at(max_ends, starts + 1, ends)
        boundaries = np.flatnonzero(
            np.maximum.accumulate(max_ends) <= np.arange(len(max_ends))
        ).astype(np.int32)
        self._word_of = parent_indices(lengths + (lengths > 0))[boundaries[:-1]]
        edge_segments = parent_indices(np.diff(boundaries)).astype(np.int32)[starts]
        depths = ends - boundaries[edge_segments]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        self._waves = [
            slice(start, start + size) for start, size in zip(*find_runs(depths[order]))
        ]

        # Each segment has its own start and end nodes.
        self._segments = edge_segments[order]
        self._pieces = piece_ids[order]
        self._tails, self._heads = (
            starts[order] + self._segments,
            ends[order] + self._segments,
        )
        segment_ids = np.arange(len(boundaries) - 1)
        self._lasts = boundaries[1:] + segment_ids
        self._node_count = len(data) + len(segment_ids)
        self._forward = self._sums(
            boundaries[:-1] + segment_ids, self._tails, self._heads, self._waves
        )

    def _sums(
        self,
        start_nodes: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        edge_batches: list[slice],
    ) -> np.ndarray:
        """Return the log of the total probability of all paths from ``start_nodes`` to each node."""
        log_sums = np.full(self._node_count, -np.inf)
        log_sums[start_nodes] = 0
        for edges in edge_batches:
            np.logaddexp.at(
                log_sums,
                targets[edges],
                log_sums[sources[edges]] + self._log_probs[self._pieces[edges]],
            )
        return log_sums

    def log_likelihoods(self) -> np.ndarray:
        """Return each word's natural log probability, marginalized over all segmentations."""
        word_log_probs = np.bincount(
            self._word_of, self._forward[self._lasts], len(self._is_end)
        )
        return np.where(self._is_end, self._log_probs[0], word_log_probs)

    def expected_uses(self, word_counts: np.ndarray) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighted by ``word_counts``."""
        backward = self._sums(self._lasts, self._heads, self._tails, self._waves[::-1])
        edge_log_probs = (
            self._forward[self._tails]
            + self._log_probs[self._pieces]
            + backward[self._heads]
        )
        posteriors = np.exp(edge_log_probs - self._forward[self._lasts][self._segments])
        counts = np.bincount(
            self._pieces,
            posteriors * word_counts[self._word_of][self._segments],
            len(self._log_probs),
        )
        return np.append(float(word_counts[self._is_end].sum()), counts[1:])
