"""Exact substring deduplication: use run-length indexes to remove long byte strings found in an earlier document.

A single task cannot index the whole corpus, and comparing every pair of shards is quadratic. Candidate duplicate text
is therefore first routed to its earliest likely source (:mod:`salesmart.llm.anchors`). Each task then builds a
run-length index over a subset of the sources, computes matching statistics for the passages routed to them, and marks
the long matches.

All occurrences of a string are routed to the same source, so they are all resolved at once if the source contains it,
and otherwise none are. The few unresolved strings, mostly at the edges of duplicates, are rerouted by their full
content until none remain.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.anchors import AnchorSettings, slice_pieces, find_candidate_passages
from salesmart.llm.arrays import (
    flatten_bytes,
    parent_indices,
    concat_ranges,
    find_runs,
    iter_batch_slices,
)
from salesmart.llm.corpus import compute_num_groups, select_id_and_text
from salesmart.llm.cutting import remove_spans
from salesmart.llm.run_index import RunIndex
from salesmart.operators.joins import join_lookup
from salesmart.storage.scratch import freeing_shuffles, materialize

MIN_MATCH_BYTES = 50
# Size of the overlapping pieces that documents are routed in, and the approximate amount of text per shard.
PIECE_BYTES = 32 << 10
SHARD_BYTES = 3 << 19

# A segment's text is null if it should be removed, and non-null if it is still unresolved.
_SEGMENTS_SCHEMA = "doc_id long, start long, end long, text binary"


def _pieces(docs: DataFrame, window_size: int, piece_bytes: int) -> DataFrame:
    """Split documents into pieces that overlap just enough for each window to fall in exactly one piece."""
    docs_with_id = docs.filter("doc_id IS NOT NULL").selectExpr(
        "doc_id", "binary(text) AS text"
    )
    eligible_docs = docs_with_id.filter(f"length(text) >= {window_size}")
    starts_sql = f"sequence(0L, length(text) - {window_size}, {piece_bytes})"
    piece_sql = f"named_struct('start', start, 'text', substring(text, int(start) + 1, {piece_bytes + window_size - 1}))"
    return eligible_docs.selectExpr(
        "doc_id", f"inline(transform({starts_sql}, start -> {piece_sql}))"
    )


def _match_passages(index: RunIndex, passages: pa.Table) -> pa.Table:
    """Return the passage segments that occur in an earlier document, and those that the index leaves unresolved."""
    window_size = index.horizon
    encoded = passages["text"].combine_chunks().dictionary_encode()
    data, offsets = flatten_bytes(encoded.dictionary)
    window_counts = np.diff(offsets) - window_size + 1
    text_idx = parent_indices(window_counts)
    positions = concat_ranges(offsets[:-1], window_counts)
    is_match = index.matching_statistics(data, offsets)[positions] == window_size
    run_starts, run_lengths = find_runs(text_idx, is_match)

    # Identical passages were matched only once, so expand the runs back to every original row.
    run_offsets = np.searchsorted(text_idx[run_starts], np.arange(len(offsets)))
    codes = encoded.indices.to_numpy()
    rows = parent_indices(np.diff(run_offsets)[codes])
    run_idx = concat_ranges(run_offsets[codes], np.diff(run_offsets)[codes])
    run_starts = run_starts[run_idx]
    lengths = run_lengths[run_idx] + window_size - 1
    is_match = is_match[run_starts]
    segments = slice_pieces(
        passages,
        rows,
        positions[run_starts] - offsets[text_idx[run_starts]],
        np.where(is_match, 0, lengths),
    )
    unresolved_text = pc.if_else(
        is_match, pa.scalar(None, pa.binary()), segments["text"]
    )
    columns = [
        segments["doc_id"],
        segments["start"],
        pc.add(segments["start"], lengths),
        unresolved_text,
    ]
    is_after_source = pc.greater(passages["doc_id"], passages["owner_id"]).to_numpy()[
        rows
    ]
    return pa.table(columns, ["doc_id", "start", "end", "text"]).filter(
        is_after_source | ~is_match
    )


def _match_shard(shard: pa.Table, window_size: int, shard_bytes: int) -> pa.Table:
    sources = shard.filter(shard["owned"])
    passages = shard.filter(pc.invert(shard["owned"]))
    index = RunIndex(*flatten_bytes(sources["text"].unique()), window_size)
    batch_slices = list(iter_batch_slices(passages["text"], shard_bytes)) or [slice(0)]
    return pa.concat_tables(
        _match_passages(index, passages[rows]) for rows in batch_slices
    )


def _shards(passages: DataFrame, shard_bytes: int) -> DataFrame:
    """Assign a ``shard`` to each passage, salting and replicating hot sources to spread their copies across shards."""
    (total_bytes,) = passages.agg(F.sum("size")).first()
    source_key = ["owner_id", "owner_start"]
    num_shards = compute_num_groups(passages.sparkSession, total_bytes, shard_bytes)
    num_half_shards = F.ceil(F.sum("size") * 2 / (total_bytes / num_shards))
    salt_counts = (
        passages.filter("NOT owned")
        .groupBy(*source_key)
        .agg(F.least(num_half_shards, F.count("*")).alias("salts"))
    )
    salted = join_lookup(
        passages,
        materialize(salt_counts.filter("salts > 1")),
        source_key,
        "left",
        spread_by="doc_id",
    )
    salts_sql = "if(owned, sequence(0L, salts - 1), array(pmod(xxhash64(doc_id, start), salts)))"
    salted = salted.fillna({"salts": 1}).selectExpr(
        "*", f"explode({salts_sql}) AS salt"
    )
    shard_id = F.pmod(F.xxhash64(*source_key, "salt"), F.lit(num_shards))
    return salted.select(
        "doc_id", "start", "text", "owner_id", "owned", shard_id.alias("shard")
    )


def find_repeated_spans(
    docs: DataFrame,
    min_match: int = MIN_MATCH_BYTES,
    piece_bytes: int = PIECE_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return byte ranges (``doc_id``, ``start``, ``end``) that together cover what :func:`remove_repeats` removes."""
    if min_match < 1:
        raise ValueError("A match needs at least one byte.")
    pending = _pieces(select_id_and_text(docs), min_match, piece_bytes)
    span_dfs = [docs.sparkSession.createDataFrame([], _SEGMENTS_SCHEMA).limit(0)]
    for iteration in count():
        (pending_bytes,) = pending.agg(F.sum(F.length("text"))).first()
        if not pending_bytes:
            break
        anchor_settings = AnchorSettings(
            min_match,
            substring=min_match if iteration else (min_match + 1) // 2,
            seed=iteration,
        )
        passages = materialize(
            find_candidate_passages(pending, pending_bytes, anchor_settings).withColumn(
                "size", F.length("text")
            )
        )
        if passages.isEmpty():
            break
        shards = _shards(passages, shard_bytes).groupBy("shard")
        matches = shards.applyInArrow(
            lambda shard: _match_shard(shard, min_match, shard_bytes), _SEGMENTS_SCHEMA
        )
        segments = materialize(matches)
        span_dfs.append(segments.filter("text IS NULL"))
        pending = segments.filter("text IS NOT NULL").drop("end")
    return reduce(DataFrame.union, span_dfs).drop("text")


def remove_repeats(
    docs: DataFrame,
    min_match: int = MIN_MATCH_BYTES,
    piece_bytes: int = PIECE_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every substring of at least ``min_match`` UTF-8 bytes that also occurs in a document with a smaller id.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal ``removed`` ranges and the ``kept`` bytes,
    which may end mid-character. Matches are computed on the original input, and repeats within a single document are
    kept. Null text is treated as empty. Duplicate rows count as one document and are not deduplicated against each
    other. Rows with a null id are left unchanged and are never used as a source.
    """
    with freeing_shuffles(docs.sparkSession):
        spans = find_repeated_spans(docs, min_match, piece_bytes, shard_bytes)
    return remove_spans(select_id_and_text(docs), spans)
