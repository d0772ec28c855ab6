"""Test the run-length index and exact substring deduplication against brute-force reference implementations."""

import hashlib
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.llm import jobs
from salesmart.llm.arrays import flatten_bytes
from salesmart.llm.repeats import remove_repeats
from salesmart.llm.run_index import RunIndex
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    sample_rows,
)


def reference_repeat_search(rows, min_match=50):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_ngram = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - min_match + 1):
            first_doc_by_ngram.setdefault(text[start : start + min_match], doc_id)
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(0 if doc_id is None else len(text) - min_match + 1):
            if first_doc_by_ngram[text[start : start + min_match]] < doc_id:
                duplicate_mask[start : start + min_match] = b"\1" * min_match
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"\1+", duplicate_mask)
        ], retained_bytes


def removed(spark, rows, **options):
    results = remove_repeats(documents(spark, rows), **options).collect()
    return sort_rows(
        (doc_id, size, list(map(tuple, spans)), bytes(retained_bytes))
        for doc_id, size, spans, retained_bytes in results
    )


def flatten_texts(texts):
    return flatten_bytes(pa.array(texts, pa.binary()))


BYTE_STRINGS = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"\xff", b"ab" * 200]), max_size=25
).map(b"".join)


@settings(deadline=None, max_examples=60)
@given(
    st.lists(BYTE_STRINGS, min_size=1, max_size=4),
    st.lists(BYTE_STRINGS, max_size=3),
    st.integers(1, 12),
)
def test_matching_statistics_agree_with_brute_force(texts, patterns, max_length):
    queries = [
        pattern[start : start + max_length]
        for pattern in patterns
        for start in range(len(pattern))
    ]
    expected = [longest_matching_prefix_length(query, texts) for query in queries]
    assert (
        RunIndex(*flatten_texts(texts), max_length)
        .matching_statistics(*flatten_texts(patterns))
        .tolist()
        == expected
    )


def longest_matching_prefix_length(query, texts):
    return max(
        size
        for size in range(len(query) + 1)
        if any(query[:size] in text for text in texts)
    )


def test_duplicate_texts_add_at_most_two_runs():
    text = generate_text(1, 500).encode()
    assert (
        RunIndex(*flatten_texts([text] * 50), 50).run_count
        <= RunIndex(*flatten_texts([text]), 50).run_count + 2
    )


def test_duplicates_overlaps_and_edge_case_rows(spark):
    base = generate_text(1, 200).encode("ascii", "ignore").decode()
    rows = [
        (7, base),
        (3, base[:400]),
        (8, f"[{base[500:549]}] [{base[600:650]}]"),
        (9, base[300:700] * 2),
    ]
    rows += [
        (10, generate_text(2, 30) * 3),
        (11, base[-30:]),
        (12, base[-30:] + base[:30]),
        (999, "x" * 70),
        *make_edge_case_rows(),
    ]
    rows += [(1000, generate_text(907, 40_000))]
    assert removed(spark, rows) == sort_rows(reference_repeat_search(rows))


@pytest.mark.parametrize("size", [1, 12])
def test_dense_repeats_across_piece_boundaries(spark, size):
    rng = random.Random(size)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(200))))
        for doc_id in rng.sample(range(99), 30)
    ]
    assert removed(spark, rows, min_match=size, piece_bytes=37) == sort_rows(
        reference_repeat_search(rows, size)
    )


def test_deduplicates_frequent_passage_across_shards(spark, as_if_large):
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 9)} {generate_text(0, 20)} {generate_text(doc_id % 7 + 100, 9)}",
        )
        for doc_id in range(1, 90)
    ]
    assert removed(spark, rows, shard_bytes=2000) == sort_rows(
        reference_repeat_search(rows)
    )


def test_empty_table(spark):
    assert removed(spark, []) == []


def test_job_matches_reference(spark, small_sample):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in reference_repeat_search(
            sample_rows(spark, small_sample)
        )
    ]
    assert sort_rows(
        jobs.cut_repeated_bytes(spark, small_sample).collect()
    ) == sort_rows(expected)
