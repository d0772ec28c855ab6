"""Test SimHash near-duplicate grouping against an all-pairs reference implementation."""

import random

import numpy as np
import pytest
import xxhash

from salesmart.llm import jobs
from salesmart.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    sample_rows,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_simhash_groups(rows, max_distance=4):
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    non_null_ids = sorted(doc_id for doc_id in fingerprints if doc_id is not None)
    component_by_id = {}
    for root_id in non_null_ids:
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in component_by_id:
                component_by_id[doc_id] = root_id
                stack += [
                    other_id
                    for other_id in non_null_ids
                    if (fingerprints[doc_id] ^ fingerprints[other_id]).bit_count()
                    <= max_distance
                ]
    return sort_rows(
        (doc_id, fingerprints[doc_id], component_by_id.get(doc_id))
        for doc_id, _ in rows
    )


def make_near_duplicate_chain(seed, count):
    """Yield documents that each differ from the previous by one word, so the first and last match only transitively."""
    rng = random.Random(seed)
    words = generate_text(seed, 130).split()
    for edit_id in rng.sample(range(count), count):
        words[rng.randrange(len(words))] = f"edit{edit_id}"
        yield seed * 1000 + edit_id, " ".join(words)


ROWS = [
    *make_near_duplicate_chain(1, 60),
    *make_near_duplicate_chain(2, 40),
    (5, "Two words"),
    (6, "two\tWORDS\n"),
    *make_edge_case_rows(),
]


def collect_simhash_groups(spark, rows, **options):
    results = near_duplicate_groups(documents(spark, rows), **options).collect()
    return sort_rows(
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in results
    )


@pytest.mark.parametrize("distance", [0, 3, 4])
def test_groups_match_reference(spark, distance):
    assert collect_simhash_groups(
        spark, ROWS, max_distance=distance
    ) == reference_simhash_groups(ROWS, distance)


def test_splitting_oversized_buckets_preserves_groups(spark, as_if_large):
    rows = ROWS[:60] + [(doc_id, ROWS[0][1]) for doc_id in range(30)]
    assert collect_simhash_groups(
        spark, rows, cell_variants=9000
    ) == reference_simhash_groups(rows)


def test_keeps_one_row_per_group(spark):
    docs_df = documents(spark, ROWS)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sort_rows(deduplicated_df.select("doc_id").collect()) == sort_rows(
        {row[2:] for row in reference_simhash_groups(ROWS)}
    )


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_job_matches_reference(spark, small_sample):
    expected = [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in reference_simhash_groups(
            sample_rows(spark, small_sample)
        )
    ]
    assert sort_rows(
        jobs.group_near_duplicates(spark, small_sample).collect()
    ) == sort_rows(expected)
