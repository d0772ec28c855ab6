"""Remove byte ranges from documents: the final step of both kinds of repeated-text deduplication."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans, returning the merged starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(ends[gaps], ends[-1:])


def _remove_spans_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cleaned, removed = [], []
        for text, starts, ends in zip(batch["text"], batch["starts"], batch["ends"]):
            text, spans = text.as_py(), []
            if starts.is_valid:
                starts, ends = (
                    arr.tolist()
                    for arr in merge_spans(
                        starts.values.to_numpy(), ends.values.to_numpy()
                    )
                )
                text = b"".join(
                    text[start:end] for start, end in zip([0, *ends], [*starts, None])
                )
                spans = list(zip(starts, ends))
            cleaned.append(text)
            removed.append(spans)
        columns = [
            batch["doc_id"],
            batch["n_bytes"],
            pa.array(removed, _SPANS_TYPE),
            pa.array(cleaned, pa.binary()),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "removed", "kept"])


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove ``spans`` (``doc_id``, ``start``, ``end``, in UTF-8 bytes) from ``docs`` (``doc_id``, ``text``).

    Returns one row per row of ``docs``, with its ``doc_id``, original size (``n_bytes``), merged spans (``removed``)
    and remaining bytes (``kept``).
    """
    per_doc = spans.groupBy("doc_id").agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")
    )
    joined = docs.selectExpr("doc_id", "binary(text) AS text").join(
        per_doc, "doc_id", "left"
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return joined.withColumn("n_bytes", F.length("text").cast("long")).mapInArrow(
        _remove_spans_in_batches, schema
    )
