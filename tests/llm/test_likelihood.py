"""Test lattice sums against enumerated segmentations, and document scores against a count-based reference."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.llm import jobs
from salesmart.llm.corpus import is_held_out, read_table
from salesmart.llm.lattice import Lattice, PieceModel, PieceTrie
from salesmart.llm.likelihood import score_documents
from salesmart.llm.tokens import resolve_tokenizer_path
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    sample_rows,
)

MODEL = PieceModel.of(
    {
        b"a": 9,
        b"k": 4,
        b" ": 3,
        b"ka": 5,
        b" ka": 2,
        b"aa": 3,
        b"aka": 1,
        "á".encode(): 1,
    }
)
PIECE_IDS = {piece: piece_id for piece_id, piece in enumerate(MODEL.pieces)}


def iter_segmentations(remaining):
    if not remaining:
        yield []
    for size in range(1, len(remaining) + 1):
        if remaining[:size] in PIECE_IDS:
            yield from (
                [PIECE_IDS[remaining[:size]], *tail]
                for tail in iter_segmentations(remaining[size:])
            )


def reference_log10_prob(token):
    prefixed, forward_log_probs = b" " + token, [0.0]
    for end in range(1, len(prefixed) + 1):
        starts = [
            start
            for start in range(max(end - 3, 0), end)
            if prefixed[start:end] in PIECE_IDS
        ]
        forward_log_probs.append(
            np.logaddexp.reduce(
                [
                    forward_log_probs[start]
                    + MODEL.log_probs[PIECE_IDS[prefixed[start:end]]]
                    for start in starts
                ]
            )
        )
    return (forward_log_probs[-1] if token else MODEL.log_probs[0]) / math.log(10)


def tokenize(text):
    return [*(text or "").encode().lower().split(), b""]


def reference_count_scores(rows):
    held_out = {
        doc_id: doc_id is not None and zlib.crc32(b"%d" % doc_id) % 10 == 0
        for doc_id, _ in rows
    }
    counts = Counter(
        token
        for doc_id, text in rows
        if not held_out[doc_id]
        for token in tokenize(text)
    )
    total = counts.total()
    for doc_id, text in rows:
        frequencies = [counts[token] for token in tokenize(text)]
        baseline_score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for count in frequencies
        )
        yield doc_id, held_out[doc_id], len(frequencies), sum(
            map(bool, frequencies)
        ), total, pytest.approx(baseline_score)


@settings(deadline=None)
@given(st.lists(st.text("aaaká😀", max_size=8).map(str.encode), min_size=1, max_size=5))
def test_lattice_matches_enumerated_segmentations(words):
    log_likelihoods = []
    expected_counts = np.zeros(len(MODEL.pieces))
    for count, word in enumerate(words):
        paths = list(iter_segmentations(b" " + word)) if word else [[0]]
        path_probs = [math.exp(MODEL.log_probs[path].sum()) for path in paths]
        log_likelihoods.append(math.log(sum(path_probs)))
        for path, prob in zip(paths, path_probs):
            np.add.at(expected_counts, path, count * prob / sum(path_probs))
    lattice = Lattice(pa.array(words), PieceTrie(MODEL.pieces), MODEL.log_probs)
    assert lattice.log_likelihoods() == pytest.approx(log_likelihoods)
    assert lattice.expected_uses(np.arange(len(words))) == pytest.approx(
        expected_counts
    )


@pytest.mark.parametrize("common_tokens", [1, 400, 10**9])
def test_scores_are_independent_of_broadcast_token_count(
    spark, as_if_large, common_tokens
):
    rows = [
        (doc_id, generate_text(doc_id, 30)) for doc_id in range(60)
    ] + make_edge_case_rows()
    scored_df = score_documents(
        documents(spark, rows),
        MODEL,
        is_held_out(10),
        passes=0,
        common_tokens=common_tokens,
    )
    token_log_probs = {
        token: reference_log10_prob(token)
        for token in {token for _, text in rows for token in tokenize(text)}
    }
    lattice_scores = (
        pytest.approx(sum(map(token_log_probs.get, tokenize(text)))) for _, text in rows
    )
    expected = (
        (*counts, score)
        for counts, score in zip(reference_count_scores(rows), lattice_scores)
    )
    assert sort_rows(scored_df.collect()) == sort_rows(expected)


def test_empty_table_and_empty_training_set(spark):
    assert score_documents(documents(spark, []), MODEL, is_held_out(10)).count() == 0
    (row,) = score_documents(
        documents(spark, [(1, "ka")]), MODEL, is_held_out(1)
    ).collect()
    assert row == (
        1,
        True,
        2,
        0,
        0,
        0.0,
        pytest.approx(reference_log10_prob(b"ka") + reference_log10_prob(b"")),
    )


def test_job_matches_reference_counts_and_improves_held_out_likelihood(
    spark, small_sample
):
    scored_rows = jobs.score_likelihood(spark, small_sample).collect()
    assert sort_rows(row[:-1] for row in scored_rows) == sort_rows(
        reference_count_scores(sample_rows(spark, small_sample))
    )
    initial_model = PieceModel.load(resolve_tokenizer_path(jobs.SUBWORD_VOCABULARY))
    baseline_df = score_documents(
        read_table(spark, small_sample, "documents"),
        initial_model,
        is_held_out(10),
        passes=0,
    )
    baseline_score, trained_score = (
        sum(row.score for row in rows if row.held_out)
        for rows in (baseline_df.collect(), scored_rows)
    )
    assert 0.85 * baseline_score < trained_score < 0
