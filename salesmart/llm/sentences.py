"""Deduplicate passages across the corpus by hashing sliding windows (spans) of sentences.

A sentence ends at a line break, or at ``.``, ``!`` or ``?`` followed by whitespace. Spans slide by one sentence, so
they cover any repeated run of at least their size. They are compared by a 96-bit hash of their words, ignoring
whitespace differences and ASCII case; a 64-bit hash would collide among the trillions of spans in a large corpus.

A passage pasted into the middle of long sentences may contain no complete span. Only in that case, partial sentences
are used as fallback spans. This ensures that no verbatim passage of ``passage_words`` words is kept twice, regardless
of punctuation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from salesmart.llm.arrays import parent_indices, iter_batch_slices
from salesmart.llm.corpus import select_id_and_text
from salesmart.llm.cutting import remove_spans
from salesmart.operators.joins import join_lookup
from salesmart.storage.scratch import freeing_shuffles, materialize

# Matches a sentence and its surrounding whitespace. Punctuation inside a word, as in "2.5", does not end it.
_SENTENCE_PATTERN = re.compile(
    rb"""\s*+(?:[^.!?\n]++|[.!?]++["')\]]*+(?=\S))*+[.!?]*+["')\]]*+\s*+"""
)
_IS_SPACE = bytes(bytes([byte]).isspace() for byte in range(256))
_HASH_BATCH_BYTES = 4 << 20
_DIGEST_DTYPE = np.dtype([("hash", "<i8"), ("check", "<i4"), ("unused", "<i4")])
_KEY_COLUMNS = ("hash", "check")


def _word_offsets(text: bytes) -> np.ndarray:
    """Return the byte offset of each word, followed by the total length.

    Whitespace belongs to the preceding word; leading whitespace belongs to the first word.
    """
    is_space = np.frombuffer((b" " + text).translate(_IS_SPACE), bool)
    return np.concatenate(
        [[0], np.flatnonzero(is_space[:-1] > is_space[1:])[1:], [len(text)]]
    )


@dataclass(frozen=True)
class SpanRule:
    """Defines a span as ``sentences`` consecutive sentences, subject to word count thresholds.

    Short sentences recur by chance, so a span is extended until it has ``min_words`` words. Long sentences are
    distinctive, so fewer of them also form a span once they reach ``enough_words``. If ``passage_words`` consecutive
    words contain no complete span, ``part_words`` of them are used as a fallback span.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 25
    passage_words: int = 50
    part_words: int = 36

    def __post_init__(self):
        if (
            min(self.min_words, self.enough_words, self.part_words) < 1
            or self.part_words > self.passage_words
        ):
            raise ValueError(
                "A span needs at least one word, and a part cannot be longer than a passage."
            )

    def _sentence_runs(self, text: bytes) -> np.ndarray:
        """Return the sorted word ranges of the shortest span starting, and the shortest ending, at each sentence."""
        sentence_offsets = list(
            accumulate(
                (
                    len(sentence.split())
                    for sentence in _SENTENCE_PATTERN.findall(text)[:-1]
                ),
                initial=0,
            )
        )

        def is_span(start: int, end: int) -> bool:
            required_words = (
                self.min_words if end - start >= self.sentences else self.enough_words
            )
            return sentence_offsets[end] - sentence_offsets[start] >= required_words

        bounds, start = [], 0
        for end in range(1, len(sentence_offsets)):
            if is_span(start, end):
                bounds += start, end
                while is_span(start + 1, end):
                    start += 1
                    bounds += start, end
        return np.array(sentence_offsets)[bounds].reshape(-1, 2)

    def _parts(self, words: list[bytes], sentence_spans: np.ndarray) -> np.ndarray:
        """Return the word range of a fallback span for each passage that contains no complete sentence span.

        The start is chosen by minimum word hash (winnowing), so all copies of a passage select the same span.
        """
        passage_starts = np.arange(len(words) - self.passage_words + 1)
        next_end = np.append(sentence_spans[:, 1], len(words))[
            np.searchsorted(sentence_spans[:, 0], passage_starts, "right")
        ]
        uncovered_starts = passage_starts[
            next_end >= passage_starts + self.passage_words
        ]
        if not len(uncovered_starts):
            return sentence_spans[:0]
        hash_windows = sliding_window_view(
            np.fromiter(map(crc32, words), np.uint32),
            self.passage_words - self.part_words + 1,
        )
        return np.unique(
            uncovered_starts + hash_windows[uncovered_starts].argmin(axis=1)
        )[:, None] + [0, self.part_words]

    def spans(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the concatenated digests of a text's spans, and the start and end byte offsets of each span."""
        words = text.lower().split()
        sentence_spans = self._sentence_runs(text)
        bounds = np.concatenate([sentence_spans, self._parts(words, sentence_spans)])
        normalized = b" ".join(words) + b" "
        digests = [
            xxh3_128_digest(normalized[start:end])
            for start, end in zip(*_word_offsets(normalized)[bounds.T].tolist())
        ]
        return b"".join(digests), _word_offsets(text)[bounds]


def _compute_span_hashes(docs: DataFrame, rule: SpanRule) -> DataFrame:
    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_batch_slices(batch["text"], _HASH_BATCH_BYTES):
                digests, bounds = zip(*map(rule.spans, batch["text"][rows].to_pylist()))
                keys = (
                    np.frombuffer(b"".join(digests), _DIGEST_DTYPE)[name]
                    for name in _KEY_COLUMNS
                )
                doc_ids = batch["doc_id"][rows].take(
                    parent_indices(np.array(list(map(len, bounds))))
                )
                yield pa.record_batch(
                    [doc_ids, *keys, *np.concatenate(bounds).T],
                    ["doc_id", *_KEY_COLUMNS, "start", "end"],
                )

    docs_with_id = docs.filter("doc_id IS NOT NULL").selectExpr(
        "doc_id", "binary(text) AS text"
    )
    return docs_with_id.mapInArrow(
        hash_spans, "doc_id long, hash long, check int, start long, end long"
    )


def find_repeated_sentence_spans(
    docs: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Find all occurrences of each span except the first.

    Returns ``doc_id``, the ``start`` and ``end`` byte offsets, and ``first_doc_id``, the document with the first
    occurrence (ordered by ``doc_id``, then ``start``). Hashes are partially aggregated before the shuffle, and the join
    back is salted to handle skew from spans shared by many documents.
    """
    spans = materialize(_compute_span_hashes(select_id_and_text(docs), rule))
    span_stats = spans.groupBy(*_KEY_COLUMNS).agg(
        F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("times")
    )
    duplicate_keys = materialize(span_stats.filter("times > 1").drop("times"))
    occurrences = join_lookup(
        spans, duplicate_keys, _KEY_COLUMNS, "inner", spread_by="doc_id"
    )
    duplicates = occurrences.filter("doc_id != first.doc_id OR start != first.start")
    return duplicates.selectExpr(
        "doc_id", "start", "end", "first.doc_id AS first_doc_id"
    )


def remove_repeated_sentences(
    docs: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Remove every sentence in a span that also occurs earlier, in the same document or in another one.

    Returns one row per input row with ``doc_id``, the remaining ``text``, ``n_removed`` (in bytes) and the ``removed``
    byte ranges. Null text is treated as empty. Duplicate rows count as one document and are not deduplicated against
    each other. Rows with a null id are left unchanged and are never used as a source.
    """
    with freeing_shuffles(docs.sparkSession):
        spans = materialize(
            find_repeated_sentence_spans(docs, rule).drop("first_doc_id")
        )
    deduplicated = remove_spans(select_id_and_text(docs), spans)
    return deduplicated.selectExpr(
        "doc_id",
        "string(kept) AS text",
        "n_bytes - length(kept) AS n_removed",
        "removed",
    )
