"""Test deduplication of repeated sentence spans."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from salesmart.llm import jobs
from salesmart.llm.sentences import SpanRule, remove_repeated_sentences
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    sample_rows,
)


def run_sentence_deduplication(spark, rows, *args):
    return sort_rows(
        remove_repeated_sentences(documents(spark, rows), *args)
        .select("doc_id", "text")
        .collect()
    )


def test_matches_sequential_deduplication_in_corpus_order(spark, as_if_large):
    rng = random.Random(1)
    sentence_pool = ["One. ", "Two and 2.5! ", "Três?\n", "Four\n", '"Five." ']
    docs = {
        doc_id: rng.choices(sentence_pool, k=rng.randrange(12)) for doc_id in range(60)
    }
    seen, expected = set(), []
    for doc_id, sentences in docs.items():
        duplicate_indices = set()
        for start in range(len(sentences) - 2):
            span = tuple(sentences[start : start + 3])
            duplicate_indices.update(range(start, start + 3) if span in seen else ())
            seen.add(span)
        expected.append(
            (
                doc_id,
                "".join(
                    text
                    for i, text in enumerate(sentences)
                    if i not in duplicate_indices
                ),
            )
        )
    rows = [
        (doc_id, "".join(sentences)) for doc_id, sentences in reversed(docs.items())
    ]
    assert run_sentence_deduplication(
        spark, rows, SpanRule(sentences=3, min_words=1, enough_words=99)
    ) == sort_rows(expected)


def test_keeps_only_first_occurrence_of_passage(spark):
    passage = generate_text(0, 64)
    prefix = generate_text(1, 16)
    suffix = generate_text(2, 16)
    reformatted = passage.replace("Di", "DI").replace(". ", ".\n\n")
    rows = [(2, f"{prefix} {reformatted} {suffix}"), (1, f"{passage} {passage}")]
    rows += [(3, "Yes. No. Why?"), (4, "Yes. No. Why?")]
    assert run_sentence_deduplication(spark, rows) == [
        (1, f"{passage} "),
        (2, f"{prefix} {suffix}"),
        *rows[2:],
    ]


def test_deduplicates_single_long_sentence(spark):
    sentence = generate_text(0, 60).replace(".", "")
    assert run_sentence_deduplication(
        spark, [(1, sentence), (2, f"Own words. {sentence}")]
    ) == [(1, sentence), (2, "Own words. ")]


def punctuated_text_strategy(min_words, max_words):
    word = st.tuples(
        st.text("abé", min_size=1, max_size=3),
        st.sampled_from([" "] * 20 + [". ", "\n", '?" ', "\t"]),
    )
    return st.lists(word.map("".join), min_size=min_words, max_size=max_words).map(
        lambda words: "".join(words).encode()
    )


@given(
    punctuated_text_strategy(50, 50),
    st.lists(
        st.tuples(punctuated_text_strategy(0, 40), punctuated_text_strategy(0, 40)),
        min_size=2,
        max_size=2,
    ),
)
def test_duplicate_passages_share_a_span_regardless_of_context(passage, contexts):
    def get_passage_spans(prefix, suffix):
        text = prefix + passage + suffix
        _, bounds = SpanRule().spans(text)
        return {
            text[start:end]
            for start, end in bounds
            if len(prefix) <= start and end <= len(prefix + passage)
        }

    assert set.intersection(*(get_passage_spans(*context) for context in contexts))


def test_removes_passage_within_long_sentence_and_preserves_surrounding_words(spark):
    passage, *unique_texts = (
        generate_text(seed, 200).replace(".", "") for seed in range(5)
    )
    rows = [
        (1, f"{unique_texts[0]} {passage} {unique_texts[1]}"),
        (2, f"{unique_texts[2]} {passage} {unique_texts[3]}"),
    ]
    first_row, (_, second_text) = run_sentence_deduplication(spark, rows)
    assert (
        first_row == rows[0]
        and second_text.startswith(unique_texts[2])
        and second_text.endswith(unique_texts[3])
    )
    assert len(second_text.split()) <= 400 + 2 * (
        SpanRule.passage_words - SpanRule.part_words
    )


def test_rejects_invalid_span_rule():
    with pytest.raises(ValueError):
        SpanRule(passage_words=10)


def test_edge_case_rows_and_empty_table(spark):
    assert run_sentence_deduplication(spark, make_edge_case_rows()) == sort_rows(
        (doc_id, text or "") for doc_id, text in make_edge_case_rows()
    )
    assert run_sentence_deduplication(spark, []) == []


def test_job_empties_exact_duplicates_and_leaves_most_documents_unchanged(
    spark, small_sample
):
    results_by_id = {
        row.doc_id: row
        for row in jobs.cut_repeated_sentences(spark, small_sample).collect()
    }
    rows = sorted(sample_rows(spark, small_sample))
    first_id_by_text = {}
    long_docs = [(doc_id, text) for doc_id, text in rows if len(text.split()) > 50]
    duplicate_ids = [
        doc_id
        for doc_id, text in long_docs
        if first_id_by_text.setdefault(text, doc_id) != doc_id
    ]
    assert duplicate_ids and all(
        results_by_id[doc_id].text == "" for doc_id in duplicate_ids
    )
    assert sum(results_by_id[doc_id].text == text for doc_id, text in rows) > 0.7 * len(
        rows
    )
