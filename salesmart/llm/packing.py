"""Pack tokenized documents into fixed-length training sequences, splitting only those longer than one sequence."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    iter_batch_slices,
)
from salesmart.llm.bins import best_fit_decreasing, improve_packing
from salesmart.llm.corpus import select_id_and_text
from salesmart.llm.tokens import Encoder
from salesmart.operators.joins import find_hot_keys
from salesmart.storage.scratch import materialize

SEQUENCE_TOKENS = 2048
EOS_TOKEN_ID = 0
# Target number of pieces packed together by one task. Each shard can leave one sequence less than half full.
PIECES_PER_SHARD = 32_768

_ENCODE_BATCH_BYTES = 2 << 20
_PLACEMENT_COLUMNS = ("sequence_id", "offset")


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id`` and split the result into pieces of ``capacity`` tokens.

    Only a document's first piece may be shorter. Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in
    the document), ``length`` and ``ids`` (little-endian uint32). Every row of ``docs`` is treated as a document,
    including duplicates and rows with a null id. Null or empty text yields only ``eos_token_id``. The tokenizer file is
    read on the driver and broadcast to the executors.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_broadcast.value)
        for batch in batches:
            for rows in iter_batch_slices(batch["text"], _ENCODE_BATCH_BYTES):
                ids, offsets = encoder.encode(batch["text"][rows])
                ids = np.insert(ids, offsets[1:], eos_token_id).astype(
                    "<u4", copy=False
                )
                doc_lengths = np.diff(offsets) + 1
                piece_counts = -(-doc_lengths // capacity)
                doc_idx = parent_indices(piece_counts)
                piece_idx = concat_ranges(0, piece_counts)
                ends = (
                    doc_lengths[doc_idx]
                    - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
                )
                lengths = np.minimum(ends, capacity)
                tokens = to_binary_array(
                    ids.view(np.uint8), lengths_to_offsets(lengths) * ids.itemsize
                )
                columns = [
                    batch["doc_id"][rows].take(doc_idx),
                    piece_idx.astype(np.int32),
                    ends - lengths,
                    lengths,
                    tokens,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "piece", "start", "length", "ids"]
                )

    return select_id_and_text(docs).mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _pack_shard(pieces: pa.Table, capacity: int) -> pa.Table:
    """Bin-pack the pieces of one shard. On input, ``sequence_id`` holds the shard id."""
    pieces = pieces.sort_by(
        [(name, "ascending") for name in ("length", "doc_id", "piece")]
    )
    bins = improve_packing(
        best_fit_decreasing(pieces["length"].to_numpy().tolist(), capacity), capacity
    )
    piece_counts = np.array(list(map(len, bins)))
    lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    bin_idx = parent_indices(piece_counts)
    shard_offsets = lengths_to_offsets(lengths)
    offsets = (
        shard_offsets[:-1] - shard_offsets[lengths_to_offsets(piece_counts)[bin_idx]]
    )
    # Pieces of equal length are interchangeable, so sorting the slots by length aligns them with the sorted pieces.
    slot_order = np.argsort(lengths, kind="stable")
    sequence_ids = (pieces["sequence_id"][0].as_py() << 32) + bin_idx[slot_order]
    packed = pieces.drop_columns("sequence_id").append_column(
        "sequence_id", pa.array(sequence_ids)
    )
    return packed.append_column("offset", pa.array(offsets[slot_order]))


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, heuristically minimizing the sequence count.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other columns are preserved,
    but existing placement columns are overwritten. Pieces are hash-partitioned into shards, so each shard has a similar
    length distribution regardless of corpus order.
    """
    staged = materialize(
        pieces.drop(*_PLACEMENT_COLUMNS).withColumn(
            "sequence_id", F.monotonically_increasing_id()
        )
    )
    total_count, valid_count = staged.agg(
        F.count("*"), F.count_if(F.col("length").between(1, capacity))
    ).first()
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces do not have a length from 1 to {capacity}."
        )
    # Salt only hot keys with the materialized row id, so that sharding stays deterministic for all other pieces.
    (hot_key_hashes,) = find_hot_keys(staged, ["doc_id", "piece"])
    salt = F.when(
        F.xxhash64("doc_id", "piece").isin(list(hot_key_hashes)), F.col("sequence_id")
    )
    shard_id = F.pmod(
        F.xxhash64("doc_id", "piece", salt),
        F.lit(max(math.ceil(total_count / shard_pieces), 1)),
    )
    schema = staged.withColumn("offset", F.col("sequence_id")).schema
    shards = staged.withColumn("sequence_id", shard_id).groupBy("sequence_id")
    return shards.applyInArrow(lambda shard: _pack_shard(shard, capacity), schema)


def build_training_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into one row per sequence, with their ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    ids_sql = "aggregate(parts.ids, X'', (so_far, more) -> concat(so_far, more)) AS ids"
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.selectExpr(
        "sequence_id", ids_sql, "parts.doc_id AS doc_ids", "parts.offset AS offsets"
    )
