"""Co-locate identical byte strings without shuffling one row per string.

A *window* is a fixed-length byte string, and its *anchor* is the minimum hash of its substrings of a shorter length
(winnowing; Schleimer, Wilkerson and Aiken, SIGMOD 2003). Identical windows have the same anchor. The *owner* of an
anchor is the earliest text chunk containing it, so identical windows also have the same owner. Adjacent windows usually
do too, and are shuffled as one passage. Windows whose anchor is unique to one chunk cannot occur in another chunk and
are filtered out.

Hashes only determine partitioning. A collision adds work but never changes the result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.arrays import (
    flatten_bytes,
    to_list_array,
    concat_ranges,
    run_start_mask,
    find_runs,
    iter_batch_slices,
)
from salesmart.llm.corpus import compute_num_groups

# Target number of anchors that one task compares at a time.
ANCHORS_PER_GROUP = 400_000

_HASH_BATCH_SIZE = 1 << 17


@dataclass(frozen=True)
class AnchorSettings:
    """Winnowing parameters: the window length, the length of the hashed substrings, and the hash seed."""

    window: int
    substring: int
    seed: int

    @property
    def density(self) -> float:
        """The expected number of anchors per window."""
        return 2 / (self.window - self.substring + 2)

    def anchors(self, data: np.ndarray) -> np.ndarray:
        """Compute the anchor of every full window in ``data``."""
        num_substrings = len(data) - self.substring + 1
        word_size = 8 if self.substring >= 8 else 1
        words = np.ndarray(
            len(data) - word_size + 1, f"<u{word_size}", data, strides=1
        ).astype(np.uint64)
        hashes = np.full(num_substrings, self.seed + 1, np.uint64)
        for offset in [
            *range(0, self.substring - word_size, word_size),
            self.substring - word_size,
        ]:
            hashes += words[offset : offset + num_substrings]
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(29)
        covered = 1
        hashes_per_window = self.window - self.substring + 1
        while covered < hashes_per_window:
            step = min(covered, hashes_per_window - covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered += step
        return hashes.view(np.int64)


def slice_pieces(
    chunks: pa.Table, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Table:
    """Extract byte ranges from the given rows as new chunks. ``starts`` are relative to the start of each chunk."""
    data, offsets = flatten_bytes(chunks["text"])
    # Use bytes rather than a memoryview, because Arrow never releases a view that it has converted.
    buffer = data.tobytes()
    buffer_starts = (offsets[rows] + starts).tolist()
    texts = [
        buffer[start : start + length]
        for start, length in zip(buffer_starts, lengths.tolist())
    ]
    locations = {
        "doc_id": chunks["doc_id"].take(rows),
        "start": chunks["start"].to_numpy()[rows] + starts,
    }
    return pa.table(locations | {"text": pa.array(texts, pa.binary())})


class _Block:
    """A group of text chunks in corpus order, split into runs of consecutive windows with the same anchor."""

    def __init__(self, chunks: pa.Table, settings: AnchorSettings):
        self.pieces = chunks.sort_by(
            [("doc_id", "ascending"), ("start", "ascending")]
        ).combine_chunks()
        self.window = settings.window
        batch_runs = [
            self._stretches(rows, settings)
            for rows in iter_batch_slices(self.pieces["text"], _HASH_BATCH_SIZE)
        ]
        anchors, self.piece, self.first, self.windows = map(
            np.concatenate, zip(*batch_runs)
        )

        order = np.argsort(anchors)
        run_starts, run_lengths = find_runs(anchors[order])
        self.distinct = anchors[order[run_starts]]
        self.anchor = np.empty(len(anchors), np.int32)
        self.anchor[order] = np.repeat(np.arange(len(run_starts)), run_lengths)
        owner_rows = np.minimum.reduceat(self.piece[order], run_starts)
        self.shared = owner_rows != np.maximum.reduceat(self.piece[order], run_starts)
        self.owner_ids = self.pieces["doc_id"].to_numpy()[owner_rows]
        self.owner_starts = self.pieces["start"].to_numpy()[owner_rows]

    def _stretches(
        self, rows: slice, settings: AnchorSettings
    ) -> tuple[np.ndarray, ...]:
        """Return the anchor, chunk index, first window offset and window count of each run in the given rows."""
        data, offsets = flatten_bytes(self.pieces["text"][rows])
        anchors = settings.anchors(data)
        is_start = run_start_mask(anchors)
        is_start[offsets[:-1]] = True
        is_start[
            concat_ranges(
                offsets[1:-1] - self.window + 1,
                np.full(len(offsets) - 2, self.window - 1),
            )
        ] = False
        run_starts = np.flatnonzero(is_start)
        chunk_idx = np.searchsorted(offsets, run_starts, "right") - 1
        run_ends = np.minimum(
            np.append(run_starts[1:], len(anchors)),
            offsets[chunk_idx + 1] - self.window + 1,
        )
        columns = (
            chunk_idx + rows.start,
            run_starts - offsets[chunk_idx],
            run_ends - run_starts,
        )
        return anchors[run_starts], *(column.astype(np.int32) for column in columns)

    def claims(self, num_buckets: int) -> pa.Table:
        """Return each distinct anchor with its block-local owner, packed into one row per hash bucket."""
        block_id = self.pieces["block"][0].as_py()
        return _pack_anchors(
            self.distinct % num_buckets,
            block_id,
            self.distinct,
            self.owner_ids,
            self.owner_starts,
        )

    def passages(self, global_owners: pa.Table) -> pa.Table:
        """Return runs of windows with shared anchors and the same owner, given the owners of cross-block anchors."""
        _, anchors, owner_ids, owner_starts = _unpack_anchors(global_owners)
        indices = np.searchsorted(self.distinct, anchors)
        self.shared[indices], self.owner_ids[indices], self.owner_starts[indices] = (
            True,
            owner_ids,
            owner_starts,
        )

        is_shared = self.shared[self.anchor]
        ids = self.owner_ids[self.anchor]
        starts = self.owner_starts[self.anchor]
        run_starts, _ = find_runs(self.piece, is_shared, ids, starts)
        lengths = np.add.reduceat(self.windows, run_starts) + self.window - 1
        run_starts, lengths = (
            run_starts[is_shared[run_starts]],
            lengths[is_shared[run_starts]],
        )
        rows = self.piece[run_starts]
        ids = ids[run_starts]
        starts = starts[run_starts]
        is_owner = (ids == self.pieces["doc_id"].to_numpy()[rows]) & (
            starts == self.pieces["start"].to_numpy()[rows]
        )
        passages = slice_pieces(self.pieces, rows, self.first[run_starts], lengths)
        names = [*passages.column_names, "owner_id", "owner_start", "owned"]
        return pa.table([*passages.columns, ids, starts, is_owner], names)


_PACKED_SCHEMA = "receiver long, sender long, anchors array<long>, owner_ids array<long>, owner_starts array<long>"


def _pack_anchors(receivers: np.ndarray, sender: int, *columns: np.ndarray) -> pa.Table:
    order = np.argsort(
        receivers.astype(np.min_scalar_type(receivers.max(initial=0))), kind="stable"
    )
    run_starts, run_lengths = find_runs(receivers[order])
    routing_keys = receivers[order[run_starts]], np.full(len(run_starts), sender)
    list_columns = (to_list_array(column[order], run_lengths) for column in columns)
    return pa.table(
        [*routing_keys, *list_columns],
        ["receiver", "sender", "anchors", "owner_ids", "owner_starts"],
    )


def _unpack_anchors(packed: pa.Table) -> list[np.ndarray]:
    senders = np.repeat(
        packed["sender"].to_numpy(), pc.list_value_length(packed["anchors"]).to_numpy()
    )
    return [
        senders,
        *(
            pc.list_flatten(packed[name]).to_numpy()
            for name in ("anchors", "owner_ids", "owner_starts")
        ),
    ]


def _rule(claims: pa.Table) -> pa.Table:
    """Resolve the global owner of each anchor found in multiple blocks, and route it back to those blocks."""
    blocks, anchors, ids, starts = _unpack_anchors(claims)
    order = np.argsort(anchors)
    run_starts, run_lengths = find_runs(anchors[order])
    shared_idx = order[
        concat_ranges(run_starts[run_lengths > 1], run_lengths[run_lengths > 1])
    ]
    blocks = blocks[shared_idx]
    anchors = anchors[shared_idx]
    ids = ids[shared_idx]
    starts = starts[shared_idx]
    run_starts, run_lengths = find_runs(anchors)
    owner_ids = np.repeat(np.minimum.reduceat(ids, run_starts), run_lengths)
    starts = np.where(ids == owner_ids, starts, np.iinfo(np.int64).max)
    owner_starts = np.repeat(np.minimum.reduceat(starts, run_starts), run_lengths)
    return _pack_anchors(
        blocks, claims["receiver"][0].as_py(), anchors, owner_ids, owner_starts
    )


def find_candidate_passages(
    chunks: DataFrame, total_bytes: int, settings: AnchorSettings
) -> DataFrame:
    """Find the passages of ``chunks`` (``doc_id``, ``start``, ``text``) whose windows may occur in another chunk.

    ``total_bytes`` is the combined size of the chunks, each of which must contain at least one window. The result has
    the input columns, the ``owner_id`` and ``owner_start`` of the chunk that owns all windows of the passage, and an
    ``owned`` flag that is true if the passage comes from that chunk.

    Each block deduplicates its anchors before the shuffle, so frequent text does not create a hot key.
    """
    num_groups = compute_num_groups(
        chunks.sparkSession, total_bytes * settings.density, ANCHORS_PER_GROUP
    )
    blocks = chunks.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "start"), F.lit(num_groups))
    ).groupBy("block")
    local_owners = blocks.applyInArrow(
        lambda block: _Block(block, settings).claims(num_groups), _PACKED_SCHEMA
    )
    global_owners = local_owners.groupBy("receiver").applyInArrow(_rule, _PACKED_SCHEMA)
    return blocks.cogroup(global_owners.groupBy("receiver")).applyInArrow(
        lambda block, owners: _Block(block, settings).passages(owners),
        "doc_id long, start long, text binary, owner_id long, owner_start long, owned boolean",
    )
