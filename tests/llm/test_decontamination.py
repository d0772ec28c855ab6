"""Test suffix arrays and benchmark decontamination against brute-force reference implementations."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesmart.llm import jobs
from salesmart.llm.decontamination import (
    contamination,
    drop_contaminated,
    find_longest_matches,
)
from salesmart.llm.suffix_array import find_longest_prefixes, suffix_array
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    sample_rows,
)


def words(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def reference_contamination_search(rows, items, window=13):
    item_ids_by_ngram = {}
    for item_id, text in items:
        item = words(text)
        for start in range(max(len(item) - window, 0) + bool(item)):
            item_ids_by_ngram.setdefault(item[start : start + window], set()).add(
                "" if item_id is None else str(item_id)
            )
    for doc_id, text in rows:
        doc = words(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(doc) - size + 1):
                if doc[start : start + size] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids_by_ngram[doc[start : start + size]]
        yield doc_id, len(doc), len(matched_positions), sorted(matched_item_ids), bool(
            matched_positions
        ) and 20 * len(matched_positions) >= len(doc)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


BENCHMARK_ITEMS = [
    (2, generate_text(1, 30)),
    (10, generate_text(1, 20)),
    (3, "Short ITEM"),
    (4, "la " * 40),
    (5, None),
    (6, "?!"),
    (None, "q r"),
]
ROWS = [
    (
        1,
        f"{generate_text(11, 50)} {generate_text(1, 30).replace('Di', 'DI').replace(' ', ', ')} {generate_text(12, 50)}",
    ),
    (2, generate_text(1, 12)),
    (3, f"{generate_text(1, 13)} {generate_text(13, 247)}"),
    (4, f"{generate_text(1, 13)} {generate_text(14, 248)}"),
    (5, "a short"),
    (6, "item, short-item q r"),
    (7, "la " * 500),
    *make_edge_case_rows(),
]


@given(st.lists(st.integers(0, 2)) | st.lists(st.integers(0, 2**20)), st.integers(1, 9))
def test_suffix_array_sorts_all_suffixes(symbols, repeats):
    symbols = symbols * repeats
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int32)).tolist() == expected


@pytest.mark.parametrize("bounds", [{}, {"shard_bytes": 700, "block_bytes": 200}])
def test_contamination_is_independent_of_shard_and_block_size(spark, bounds):
    result_df = contamination(
        documents(spark, ROWS),
        benchmark(spark, BENCHMARK_ITEMS + BENCHMARK_ITEMS[:1]),
        **bounds,
    ).drop("quotes")
    assert sort_rows(result_df.collect()) == sort_rows(
        reference_contamination_search(ROWS, BENCHMARK_ITEMS)
    )


def test_quotes_report_match_offsets(spark):
    (row,) = contamination(
        documents(spark, ROWS[:1]), benchmark(spark, BENCHMARK_ITEMS)
    ).collect()
    assert sort_rows(row.quotes) == [("10", 0, 50, 70), ("2", 0, 50, 80)]


def common_prefix_length(left, right):
    return next(
        i for i, (a, b) in enumerate(zip([*left, 0], [*right, 0])) if a != b or a == 0
    )


@given(st.lists(st.integers(0, 3)), st.lists(st.integers(0, 3)), st.integers(1, 4))
def test_find_longest_prefixes_agrees_with_brute_force(text, source, repeats):
    text, source = [*text * repeats, 0], [*source * repeats, 0]
    for start, (length, match_start) in enumerate(
        zip(*find_longest_prefixes(np.array(text), np.array(source)))
    ):
        prefix_lengths = [
            common_prefix_length(text[start:], source[offset:])
            for offset in range(len(source))
        ]
        assert length == prefix_lengths[match_start] == max(prefix_lengths)


def test_quotes_are_longest_exact_matches_in_repetitive_text(spark):
    rng = random.Random(3)
    rows, items = (
        [(i, " ".join(rng.choices("ab", k=size))) for i in range(12)]
        for size in (60, 25)
    )
    for row in contamination(
        documents(spark, rows), benchmark(spark, items), window=4, shard_bytes=300
    ).collect():
        doc, expected = words(rows[row.doc_id][1]), {}
        for item_id, item in ((item_id, words(text)) for item_id, text in items):
            for start in range(len(doc)):
                length = max(
                    common_prefix_length(doc[start:], item[offset:])
                    for offset in range(len(item))
                )
                if length >= 4:
                    expected.setdefault((str(item_id), start + length), start)
        assert {
            (quote.item_id, quote.end): quote.start for quote in row.quotes
        } == expected
        for item_id, item_start, start, end in row.quotes:
            assert (
                words(items[int(item_id)][1])[item_start:][: end - start]
                == doc[start:end]
            )


def test_long_repetitive_item_yields_single_quote(spark):
    rows = [(1, "la " * 50_000)]
    (row,) = contamination(documents(spark, rows), benchmark(spark, rows)).collect()
    assert sort_rows(row.quotes) == [("1", 0, 0, 50_000)]


@pytest.mark.parametrize("bounds", [{}, {"block_bytes": 200}])
def test_drops_contaminated_documents_and_preserves_columns(spark, as_if_large, bounds):
    docs_df = documents(spark, ROWS).withColumns(
        dict.fromkeys(["digest", "more", "_salt", "a.b"], F.lit(1))
    )
    clean_df = drop_contaminated(docs_df, benchmark(spark, BENCHMARK_ITEMS), **bounds)
    assert clean_df.columns == docs_df.columns
    assert sort_rows(clean_df.collect()) == sort_rows(
        row for row in docs_df.collect() if row.doc_id not in (1, 3, 6, 7)
    )


def test_multi_block_benchmark_does_not_materialize_text_column(spark):
    input_files = drop_contaminated(
        documents(spark, ROWS), benchmark(spark, BENCHMARK_ITEMS), block_bytes=300
    ).inputFiles()
    assert (
        input_files
        and "text" not in spark.read.parquet(*input_files).schema.simpleString()
    )


def test_find_longest_matches_agrees_with_brute_force(spark):
    rows, items = ROWS[:7], BENCHMARK_ITEMS[:4]
    expected = []
    for item_id, text in items:
        for start in range(len(item := words(text))):
            candidates = [
                (-length, doc_id, doc_start)
                for doc_id, doc in ((doc_id, words(text)) for doc_id, text in rows)
                for doc_start in range(len(doc))
                if doc[doc_start] == item[start]
                for length in range(1, len(item) - start + 1)
                if doc[doc_start : doc_start + length] == item[start : start + length]
            ]
            length, doc_id, doc_start = min(candidates)
            expected.append((str(item_id), start, -length, doc_id, doc_start))
    matches_df = find_longest_matches(
        documents(spark, rows + make_edge_case_rows()[:3]),
        benchmark(spark, items),
        shard_bytes=700,
    )
    assert sort_rows(matches_df.collect()) == sort_rows(expected)


def test_empty_tables(spark):
    assert (
        contamination(documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)).count()
        == 0
    )
    assert drop_contaminated(
        documents(spark, ROWS), benchmark(spark, [])
    ).count() == len(ROWS)


def test_job_matches_reference(spark, small_sample):
    items = spark.read.parquet(f"{small_sample}/benchmark.parquet").collect()
    expected = [
        (
            doc_id,
            num_words,
            num_matched,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            is_contaminated,
        )
        for doc_id, num_words, num_matched, item_ids, is_contaminated in reference_contamination_search(
            sample_rows(spark, small_sample), items
        )
    ]
    assert any(row[-1] for row in expected)
    assert sort_rows(
        jobs.measure_contamination(spark, small_sample).collect()
    ) == sort_rows(expected)
