"""Test PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

import pytest

from salesmart.llm import jobs
from salesmart.llm.pii import pii_spans, redact_pii, train_pii_model
from salesmart.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpora import documents, sort_rows, make_edge_case_rows, sample_rows


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


BASE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return train_pii_model(generate_synthetic_examples(spark))


def redacted(spark, model, texts):
    rows = redact_pii(documents(spark, list(enumerate(texts))), model).collect()
    return [row.text for row in sorted(rows)]


def test_base_spans_match_reference_regexes(spark, model):
    rng = random.Random(1)
    fragments = [
        *"a_@.-+( )\n😀é19",
        "a@b.c",
        "1.2.",
        "255",
        "256",
        "0007",
        "+1 212",
        "4111 1111 1111 1111",
        "555-0123",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(40))))
        for doc_id in range(1500)
    ]
    rows += [
        (-1, " é ".join(f"u{i}@h.org" for i in range(700))),
        *make_edge_case_rows()[:-1],
    ]
    results = documents(spark, rows).select("text", pii_spans(model)).collect()
    assert {span.kind for _, spans in results for span in spans if span.base} == set(
        BASE_PII_RULES
    )
    for text, spans in results:
        assert [span[:3] for span in spans if span.base] == reference_base_spans(text)


def test_context_resolves_ambiguous_formats(spark, model):
    cases = {
        "call 212-555-0147 now": "call [PHONE] now",
        "order 212-555-0147 now": None,
        "card 4111 1111 1111 1112.": "card [CARD].",
        "tracking no. 4111 1111 1111 1112.": None,
        "tracking no. 4111 1111 1111 1111.": "tracking no. [CARD].",
        f'token = "{"9f3a" * 10}"': 'token = "[SECRET]"',
        f"commit {'9f3a' * 10}": None,
        "write to jo.doe [at] mail [dot] com": "write to [EMAIL]",
        "pay DE89 3704 0044 0532 0130 00, ssn 078-05-1120": "pay [IBAN], ssn [NATIONAL_ID]",
        "from 2001:db8:85a3::8a2e at 12:30:45": "from [IP] at 12:30:45",
        "Version 2.0, 2021-03-14, 1999-2004, 12 500 000 people": None,
    }
    assert redacted(spark, model, cases) == [
        expected or text for text, expected in cases.items()
    ]


def test_recall_and_precision_on_held_out_examples(spark, model):
    rows = (
        generate_synthetic_examples(spark, 2000, first=10**6)
        .select("spans", pii_spans(model))
        .collect()
    )
    expected, predicted = (
        {(i, *span[:3]) for i, row in enumerate(rows) for span in row[column]}
        for column in (0, 1)
    )
    assert len(expected & predicted) >= 0.97 * len(expected) and len(
        expected & predicted
    ) >= 0.93 * len(predicted)


def test_untrained_model_redacts_only_rule_validated_spans(spark):
    untrained_model = train_pii_model(generate_synthetic_examples(spark, 0))
    assert redacted(spark, untrained_model, ["call 212-555-0147 or a@b.org"]) == [
        "call 212-555-0147 or [EMAIL]"
    ]


def test_merges_overlapping_spans_and_preserves_surrounding_text(spark, model):
    texts = ["\ufeff😀 x@10.0.0.1 é 10.0.0.2\ufeff!", "a@b.c+1 212 555 0147"]
    assert redacted(spark, model, texts) == [
        "\ufeff😀 [EMAIL] é [IP]\ufeff!",
        "[EMAIL][PHONE]",
    ]


def test_handles_long_runs_and_many_spans(spark, model):
    texts = [
        "a" * 500_000 + " @",
        "1 " * 200_000,
        "a@b" + ".c" * 100_000,
        "é a@b.org " * 20_000,
    ]
    assert redacted(spark, model, texts) == [
        *texts[:2],
        "[EMAIL]",
        "é [EMAIL] " * 20_000,
    ]


def test_preserves_edge_case_rows_without_python_udf_or_shuffle(spark, model):
    docs_df = documents(
        spark, [*make_edge_case_rows(), (1, "to someone@b.org")]
    ).selectExpr("*", "bigint(length(text)) AS n_chars")
    redacted_df = redact_pii(docs_df, model)
    assert not re.search(
        "EvalPython|Arrow|Exchange",
        redacted_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert redacted_df.dtypes == docs_df.dtypes and redacted_df.filter(
        "doc_id = 1"
    ).first().n_chars == len("to [EMAIL]")
    assert sort_rows(redacted_df.filter("NOT doc_id <=> 1").collect()) == sort_rows(
        docs_df.filter("NOT doc_id <=> 1").collect()
    )
    assert redact_pii(docs_df.limit(0), model).count() == 0


def test_job_reports_base_spans(spark, sample):
    results_by_id = {
        row.doc_id: row for row in jobs.find_personal_data(spark, sample).collect()
    }
    for doc_id, text in sample_rows(spark, sample):
        spans = reference_base_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_PII_RULES]
        assert results_by_id[doc_id][1:6] == (
            *counts,
            hashlib.sha256(",".join(serialized_spans).encode()).hexdigest(),
        )
        assert set(serialized_spans) <= set(results_by_id[doc_id].spans.split(","))
