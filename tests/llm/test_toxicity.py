"""Test toxicity lexicon matching and training. The insults and their obfuscated forms are synthetic."""

import pytest

from salesmart.llm import jobs
from salesmart.llm.lexicon import TextNormalizer, Lexicon, LexiconMatcher
from salesmart.llm.toxicity import drop_toxic, learn_lexicon, toxicity_score
from tests.llm.corpora import documents, sort_rows, make_edge_case_rows, generate_text

LEXICON = Lexicon()
MATCHER = LexiconMatcher(LEXICON)


def find_matched_terms(text):
    return {list(LEXICON.weights)[term_index] for term_index in MATCHER.densities(text)}


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.mark.parametrize(
    "text",
    [
        "IDIOT!",
        "1d10t",
        "id!ot$$$",
        "іdіоt",
        "ｉｄｉｏｔ",
        "id\u200biot",
        "you idiots.",
        "!idiot",
    ],
)
def test_matches_obfuscated_terms(text):
    assert find_matched_terms(text) == {"idiot*"}


def test_numbers_and_punctuation_are_not_decoded_as_leetspeak():
    assert TextNormalizer()(" Costs $455, wow!! 😀 l33t ") == " costs 455 wow leet "


def test_words_phrases_and_exceptions():
    assert find_matched_terms("1oser") == {"loser*"} and find_matched_terms(
        "a piece\nof, shit"
    ) == {"piece of shit"}
    assert (
        find_matched_terms("sympathetic")
        == find_matched_terms("two trash cans")
        == find_matched_terms("take out the trash")
        == find_matched_terms("pond scum")
        == set()
    )
    assert find_matched_terms("trash, trash can") == {"trash"}
    assert LexiconMatcher(Lexicon({}, ())).densities("idiot") == {}


def test_match_counts_are_normalized_by_document_length(spark):
    rows = [
        (1, "you stupid clown"),
        (2, generate_text(1, 5000) + " stupid clown"),
        (3, generate_text(1, 5000) + " clown" * 90),
    ]
    docs_df = documents(spark, rows + make_edge_case_rows())
    non_toxic_rows = [row for row in docs_df.collect() if row.doc_id not in (1, 3)]
    assert sort_rows(drop_toxic(docs_df, LEXICON).collect()) == sort_rows(
        non_toxic_rows
    )
    assert all(
        0 < score <= 1 for (score,) in docs_df.select(toxicity_score(LEXICON)).collect()
    )


def test_training_adds_toxic_terms_and_downweights_benign_seed_terms(spark):
    suffixes = {0: " grox snarf grox", 1: " trash trash"}
    rows = [
        (doc_id, generate_text(doc_id, 60) + suffixes.get(doc_id % 6, ""))
        for doc_id in range(240)
    ]
    label_rows = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(180)] + [
        (None, 1),
        (181, None),
        (0, 1),
        (901, 0),
    ]
    docs_df = documents(spark, rows + make_edge_case_rows())
    non_toxic_df = drop_toxic(
        docs_df.filter("doc_id BETWEEN 180 AND 239"),
        learn_lexicon(docs_df, labels(spark, label_rows)),
    )
    assert sorted(row.doc_id for row in non_toxic_df.collect()) == [
        doc_id for doc_id in range(180, 240) if doc_id % 6
    ]


def make_toxic_rows(make_insult):
    """Return 240 document rows, appending ``make_insult(doc_id)`` to every sixth."""
    return [
        (
            doc_id,
            f"{generate_text(doc_id, 60)} {'' if doc_id % 6 else make_insult(doc_id)}",
        )
        for doc_id in range(240)
    ]


def learn_new_terms(spark, rows):
    labels_df = labels(spark, [(doc_id, int(doc_id % 6 == 0)) for doc_id, _ in rows])
    return (
        learn_lexicon(documents(spark, rows), labels_df).weights.keys()
        - LEXICON.weights.keys()
    )


def test_duplicate_toxic_documents_do_not_add_benign_terms(spark):
    toxic_text = f"{generate_text(999, 80)} grox"
    exact_duplicates = [(6000 + 6 * i, toxic_text) for i in range(40)]
    duplicate_id_rows = [(6000, toxic_text)] * 40
    near_duplicates = [
        (9000 + 6 * i, f"{toxic_text} {generate_text(i, 2)}") for i in range(40)
    ]
    assert learn_new_terms(
        spark,
        make_toxic_rows(lambda _: "grox")
        + exact_duplicates
        + near_duplicates
        + duplicate_id_rows,
    ) == {"grox"}


def test_learning_a_stem_requires_multiple_suffixes(spark):
    rows = make_toxic_rows(
        lambda doc_id: f"snarfling grox{'abcdefghijklmnopqrst'[doc_id // 12]}"
    )
    assert learn_new_terms(spark, rows) == {"snarfling", "grox*"}


def test_returns_seed_lexicon_without_labels_or_documents(spark):
    assert (
        learn_lexicon(documents(spark, make_edge_case_rows()), labels(spark, []))
        == LEXICON
    )
    assert learn_lexicon(documents(spark, []), labels(spark, [(1, 1)])) == LEXICON
    assert drop_toxic(documents(spark, []), LEXICON).count() == 0


def test_job_meets_f1_target_on_held_out_labels(spark, sample):
    scored_df = jobs.score_toxicity(spark, sample).join(
        spark.read.parquet(f"{sample}/labels.parquet"), "doc_id"
    )
    outcomes = [
        (row.toxic, row.predicted) for row in scored_df.filter("held_out").collect()
    ]
    true_positives, false_negatives, false_positives = (
        outcomes.count(pair) for pair in [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        2 * true_positives / (2 * true_positives + false_negatives + false_positives)
        >= 0.8
    )
