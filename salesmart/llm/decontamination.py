"""Detect and remove documents contaminated with benchmark text, using suffix arrays over the training corpus.

Each task splits its documents into shards, builds a word-level suffix array per shard, and binary-searches it for every
suffix of every benchmark item. Each sufficiently long occurrence is extended to a maximal exact match, and these
matches (``quotes``) determine which documents are dropped. The search itself does not shuffle the corpus.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A null text has no words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    iter_batch_slices,
    split_words,
    build_translation_table,
)
from salesmart.llm.corpus import select_id_and_text, text_or_empty, unique_column_name
from salesmart.llm.suffix_array import PrefixMatches, SuffixIndex, find_longest_prefixes
from salesmart.operators.joins import join_lookup
from salesmart.storage.scratch import materialize

WINDOW_WORDS = 13
# A document is contaminated if benchmark windows cover at least this percentage of its words.
MIN_HIT_PERCENT = 5
# Bytes of corpus text per suffix array, and bytes of benchmark text per broadcast.
SHARD_BYTES = 3 << 20
BLOCK_BYTES = 8 << 20

_WORD_TRANSLATION_TABLE = build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)
_MATCHES_SCHEMA = "struct<n_words: long, quotes: array<struct<item_id: string, item_start: long, start: long, end: long>>>"


class _EncodedTexts(NamedTuple):
    """Concatenated texts, dictionary-encoded as 1-based word IDs, each terminated by a zero."""

    vocabulary: pa.Array
    symbols: np.ndarray
    word_counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> _EncodedTexts:
        words, counts = split_words(texts, _WORD_TRANSLATION_TABLE)
        encoded = words.dictionary_encode()
        symbols = np.insert(encoded.indices.to_numpy() + 1, np.cumsum(counts), 0)
        return cls(encoded.dictionary, symbols, counts, lengths_to_offsets(counts + 1))

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position to its text index and its word offset within that text."""
        text_idx = np.searchsorted(self.offsets, positions, "right") - 1
        return text_idx, positions - self.offsets[text_idx]


class _Windows(NamedTuple):
    """Ordered window positions and their 0-based window IDs. Identical windows of the same item share an ID."""

    positions: np.ndarray
    numbers: np.ndarray

    def spelt(self) -> np.ndarray:
        """Encode the window IDs as positive symbols, with a zero after each run of consecutive positions."""
        run_ends = np.flatnonzero(np.diff(self.positions, append=-1) != 1) + 1
        return np.insert(self.numbers + 1, run_ends, 0)


class _Shard:
    """A batch of training documents indexed by one suffix array."""

    def __init__(self, texts: pa.Array):
        self.docs = _EncodedTexts.of(texts)
        self.index = SuffixIndex(self.docs.symbols)

    def search(self, items: _EncodedTexts) -> Iterator[PrefixMatches]:
        shard_word_ids = (
            pc.index_in(items.vocabulary, self.docs.vocabulary).fill_null(-2).to_numpy()
            + 1
        )
        return self.index.search(np.append(-1, shard_word_ids)[items.symbols])

    def windows(
        self, items: _EncodedTexts, window: int
    ) -> tuple[np.ndarray, _Windows, _Windows]:
        """Return each matched window's item index, and its occurrences in the items and documents, ordered by item."""
        item_by_pos = parent_indices(items.word_counts + 1)
        window_sizes = np.minimum(items.word_counts, window)[item_by_pos]
        hits = [np.empty((0, 4), np.int64)]
        for length, starts, lows, highs in self.search(items):
            hits.append(
                np.column_stack([starts, item_by_pos[starts], lows, highs])[
                    window_sizes[starts] == length
                ]
            )
            if length == window:
                break
        hits = np.unique(np.concatenate(hits), axis=0)
        # Deduplicate windows repeated within an item, so each is located only once.
        distinct, window_ids = np.unique(hits[:, 1:], axis=0, return_inverse=True)
        item_idx, lows, highs = distinct.T
        doc_windows = parent_indices(highs - lows)
        positions = self.index.order[concat_ranges(lows, highs - lows)]
        order = np.lexsort([positions, item_idx[doc_windows]])
        return (
            item_idx,
            _Windows(hits[:, 0], window_ids.ravel()),
            _Windows(positions[order], doc_windows[order]),
        )

    def matches(self, items: _EncodedTexts, window: int) -> np.ndarray:
        """Return the item positions, shard positions and lengths of the maximal matches, ordered by shard position.

        Each match spans at least one window, and none is contained in another match with the same item.
        """
        item_by_window, item_hits, doc_hits = self.windows(items, window)
        if not len(item_by_window):
            return np.empty((3, 0), np.int64)
        doc_symbols = doc_hits.spelt()
        item_symbols = item_hits.spelt()
        item_idx = item_by_window[doc_hits.numbers]
        window_counts, offsets = (
            arr[doc_symbols > 0]
            for arr in find_longest_prefixes(doc_symbols, item_symbols)
        )
        item_pos = item_hits.positions[np.cumsum(item_symbols > 0)[offsets] - 1]
        lengths = window_counts - 1 + np.minimum(items.word_counts, window)[item_idx]
        maximal = np.array([item_pos, doc_hits.positions, lengths])[
            :, run_start_mask(item_idx, doc_hits.positions + lengths)
        ]
        return maximal[:, np.argsort(maximal[1], kind="stable")]

    def quotes(self, items: _EncodedTexts, item_ids: pa.Array, window: int) -> pa.Array:
        """Return the word count and maximal matches of each document."""
        item_pos, doc_pos, lengths = self.matches(items, window)
        (item_idx, item_starts), (doc_idx, starts) = items.locate(
            item_pos
        ), self.docs.locate(doc_pos)
        columns = [item_ids.take(item_idx), item_starts, starts, starts + lengths]
        matches = pa.StructArray.from_arrays(
            columns, ["item_id", "item_start", "start", "end"]
        )
        matches_per_doc = to_list_array(
            matches, np.bincount(doc_idx, minlength=len(self.docs.word_counts))
        )
        return pa.StructArray.from_arrays(
            [self.docs.word_counts, matches_per_doc], ["n_words", "quotes"]
        )

    def longest(
        self, items: _EncodedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each matching item position, with the length and first shard position of its longest match."""
        lengths, lows, highs = np.zeros((3, len(items.symbols)), np.int64)
        for step in self.search(items):
            lengths[step.starts], lows[step.starts], highs[step.starts] = (
                step.length,
                step.lows,
                step.highs,
            )
        matched = np.flatnonzero(lengths)
        matched = matched[np.argsort(lows[matched])]
        bounds = np.column_stack([lows[matched], highs[matched]]).ravel()
        return (
            matched,
            lengths[matched],
            np.minimum.reduceat(np.append(self.index.order, 0), bounds)[::2],
        )


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[Broadcast]:
    """Compute the benchmark size, then broadcast its distinct items in one or more blocks of about ``block_bytes``."""
    items = benchmark.select(
        text_or_empty("item_id").alias("item_id"), text_or_empty().alias("text")
    )
    (total_bytes,) = items.agg(
        F.sum(F.octet_length("text") + F.octet_length("item_id"))
    ).first()
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    for block_id in range(num_blocks):
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        ).distinct()
        yield benchmark.sparkSession.sparkContext.broadcast(block_items.toArrow())


def _match_benchmark_block(block: Broadcast, window: int, shard_bytes: int) -> Column:
    @F.arrow_udf(_MATCHES_SCHEMA)
    def find_matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        items = _EncodedTexts.of(block.value["text"])
        item_ids = block.value["item_id"].combine_chunks()
        for texts in batches:
            shards = (
                _Shard(texts[rows]) for rows in iter_batch_slices(texts, shard_bytes)
            )
            yield pa.concat_arrays(
                [shard.quotes(items, item_ids, window) for shard in shards]
            )

    return find_matches(text_or_empty())


def _with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    output_col: str,
    window: int,
    shard_bytes: int,
    block_bytes: int,
) -> DataFrame:
    """Add a struct column of ``n_words`` and ``quotes``, scanning the documents once per benchmark block.

    All passes but one materialize only their matches, keyed by a digest of the text, so the corpus is never rewritten.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    match_cols = (
        _match_benchmark_block(block, window, shard_bytes)
        for block in _broadcast_benchmark_blocks(benchmark, block_bytes)
    )
    annotated = docs.withColumn(output_col, next(match_cols))
    digest = F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")
    per_block = [
        materialize(docs.select(digest, F.explode(column.quotes).alias("quote")))
        for column in match_cols
    ]
    if not per_block:
        return annotated
    lookup = materialize(
        reduce(DataFrame.union, per_block)
        .groupBy("digest")
        .agg(F.collect_set("quote").alias("more"))
    )
    joined = join_lookup(
        annotated.select(F.struct("*").alias("row"), "doc_id", digest),
        lookup,
        "digest",
        "left",
        "doc_id",
    )
    all_matches = F.concat(
        F.col("row")[output_col].quotes, F.coalesce(F.array_sort("more"), F.array())
    )
    return joined.select(
        F.col("row").withField(f"{output_col}.quotes", all_matches).alias("row")
    ).select("row.*")


def _count_matched_words(matches: Column) -> Column:
    """Count the words covered by at least one match."""
    spans = F.array_sort(
        F.transform(
            matches.quotes, lambda match: match.dropFields("item_id", "item_start")
        )
    )

    def add_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc.reach, span.end)
        new_words = max_end - F.greatest(acc.reach, span.start)
        return F.struct((acc.words + new_words).alias("words"), max_end.alias("reach"))

    return F.aggregate(
        spans, F.expr("named_struct('words', 0L, 'reach', 0L)"), add_span
    ).words


def _is_contaminated(n_hit: Column, n_words: Column, min_hit_percent: int) -> Column:
    return n_hit * 100 >= F.greatest(n_words * min_hit_percent, F.lit(1))


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Measure each document's overlap with ``benchmark`` (``item_id``, ``text``).

    A window is an n-gram of ``window`` words from an item, or the whole of a shorter, non-empty item. Returns one row
    per row of ``docs``, including duplicates and null IDs: ``doc_id``, ``n_words``, ``n_hit`` (words covered by a
    matching window), ``item_ids`` (sorted as strings; a null ID becomes the empty string), ``quotes`` and
    ``contaminated``. Each entry of ``quotes`` is a maximal exact match: the document's words from ``start`` to ``end``
    appear in the item at offset ``item_start``. If the benchmark is empty, no document is flagged.
    """
    matches = F.col("found")
    metrics = _with_benchmark_matches(
        select_id_and_text(docs), benchmark, "found", window, shard_bytes, block_bytes
    ).select(
        "doc_id",
        "found.n_words",
        _count_matched_words(matches).alias("n_hit"),
        F.array_sort(F.array_distinct(matches.quotes.item_id)).alias("item_ids"),
        "found.quotes",
    )
    return metrics.withColumn(
        "contaminated",
        _is_contaminated(F.col("n_hit"), F.col("n_words"), min_hit_percent),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`contamination` flags, preserving all columns."""
    temp_col = unique_column_name(docs, "found")
    annotated = _with_benchmark_matches(
        docs, benchmark, temp_col, window, shard_bytes, block_bytes
    )
    return annotated.filter(
        ~_is_contaminated(
            _count_matched_words(F.col(temp_col)),
            F.col(temp_col).n_words,
            min_hit_percent,
        )
    ).drop(temp_col)


def find_longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the longest exact match in the corpus for every suffix of every benchmark item.

    Returns ``item_id``, ``item_start``, ``length``, ``doc_id`` and ``doc_start``, with offsets and lengths in words.
    Ties are broken by smallest ``doc_id``, then earliest offset. Suffixes whose first word never occurs are omitted.
    """

    def match_block(block: Broadcast) -> DataFrame:
        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            items = _EncodedTexts.of(block.value["text"])
            item_ids = block.value["item_id"].combine_chunks()
            for batch in batches:
                for rows in iter_batch_slices(batch["text"], shard_bytes):
                    chunk = batch[rows].sort_by("doc_id", null_placement="at_start")
                    shard = _Shard(chunk["text"])
                    item_pos, lengths, doc_pos = shard.longest(items)
                    (item_idx, item_start), (doc_idx, doc_start) = items.locate(
                        item_pos
                    ), shard.docs.locate(doc_pos)
                    columns = [
                        item_ids.take(item_idx),
                        item_start,
                        lengths,
                        chunk["doc_id"].take(doc_idx),
                        doc_start,
                    ]
                    yield pa.record_batch(
                        columns,
                        ["item_id", "item_start", "length", "doc_id", "doc_start"],
                    )

        schema = (
            "item_id string, item_start long, length long, doc_id long, doc_start long"
        )
        return materialize(
            select_longest(select_id_and_text(docs).mapInArrow(search_batches, schema))
        )

    def select_longest(matches: DataFrame) -> DataFrame:
        sort_key = F.struct(-F.col("length"), "length", "doc_id", "doc_start")
        longest = matches.groupBy("item_id", "item_start").agg(
            F.min(sort_key).alias("best")
        )
        return longest.select(
            "item_id", "item_start", "best.length", "best.doc_id", "best.doc_start"
        )

    return select_longest(
        reduce(
            DataFrame.union,
            map(match_block, _broadcast_benchmark_blocks(benchmark, block_bytes)),
        )
    )
