"""Detect and redact PII: regexes generate candidate spans, and boosted trees classify them.

A candidate that passes validation, such as a checksum, is always kept. The others are scored on their format and
context, against a threshold calibrated per generator. The trees are compiled into one SQL expression over the text, so
inference needs neither a shuffle nor a Python UDF.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.boosting import BoostedTrees
from salesmart.llm.corpus import unique_column_name, with_text
from salesmart.llm.pii_candidates import (
    FEATURES,
    GENERATORS,
    PII_KINDS,
    CandidateGenerator,
    candidates_sql,
    let,
)

# Maximum number of labelled candidates used to fit the trees.
MAX_TRAINING_CANDIDATES = 100_000
# Cost of a false negative (missed PII) relative to a false positive (unnecessary redaction).
FALSE_NEGATIVE_COST = 2.0

_HOLDOUT_FOLDS = 3
# Decoding strips a leading BOM, so prepend one to each slice to preserve any BOM in the text itself.
_BYTE_ORDER_MARK = "X'0000FEFF'"


@dataclass(frozen=True)
class PiiModel:
    """PII detection model with one classifier per candidate generator."""

    classifiers: tuple[BoostedTrees, ...]


def train_pii_model(
    examples: DataFrame,
    max_candidates: int = MAX_TRAINING_CANDIDATES,
    false_negative_cost: float = FALSE_NEGATIVE_COST,
) -> PiiModel:
    """Fit a model on ``text`` annotated with ``spans``, an array of ``kind``, ``start`` and ``end`` in code points.

    A candidate is labelled positive if it exactly matches an annotated span. At most ``max_candidates`` are sampled by
    hash, and those from about a third of the texts are held out for calibration. With no examples, the model keeps only
    candidates that pass validation.
    """
    labelled_exprs = (
        f"transform({candidates_sql(generator, 'text')}, found -> named_struct('generator', {generator_idx},"
        f" 'features', found.features, 'label', true <=> exists(spans, true_span -> true_span.kind = '{generator.kind}'"
        " AND true_span.start = found.start AND true_span.end = found.end)))"
        for generator_idx, generator in enumerate(GENERATORS)
    )
    candidates = examples.selectExpr(
        "xxhash64(text) AS lot", f"inline_outer(concat({', '.join(labelled_exprs)}))"
    )
    sample = (
        candidates.filter("generator IS NOT NULL")
        .orderBy(*candidates.columns)
        .take(max_candidates)
    )
    dataset = np.array(
        [[row.lot, row.generator, row.label, *row.features] for row in sample], np.int64
    )
    classifiers = []
    dataset = dataset.reshape(-1, 3 + len(FEATURES))
    for generator_idx in range(len(GENERATORS)):
        rows = dataset[dataset[:, 1] == generator_idx]
        classifiers.append(
            BoostedTrees.fit(
                rows[:, 3:],
                rows[:, 2] == 1,
                rows[:, 0] % _HOLDOUT_FOLDS == 0,
                false_negative_cost,
            )
        )
    return PiiModel(tuple(classifiers))


def _filter_candidates_sql(
    generator: CandidateGenerator, classifier: BoostedTrees
) -> str:
    probability_sql = classifier.sql(
        [f"found.features[{i}]" for i in range(len(FEATURES))]
    )
    span_sql = (
        f"named_struct('start', found.start, 'precedence', {PII_KINDS.index(generator.kind)}, 'end', found.end,"
        f" 'kind', '{generator.kind}', 'base', {generator.base} AND found.proven,"
        f" 'score', if(found.proven, 1D, {probability_sql}))"
    )
    scored_sql = f"transform({candidates_sql(generator, 'whole')}, found -> {span_sql})"
    return f"filter({scored_sql}, span -> span.score >= {classifier.threshold}D)"


def _spans_sql(model: PiiModel, column: str) -> str:
    sorted_sql = f"sort_array(concat({', '.join(map(_filter_candidates_sql, GENERATORS, model.classifiers))}))"
    fields_sql = ", ".join(
        f"'{name}', span.{name}" for name in ("kind", "start", "end", "base", "score")
    )
    return let(
        "whole",
        f"coalesce(string(`{column}`), '')",
        f"transform({sorted_sql}, span -> named_struct({fields_sql}))",
    )


def pii_spans(model: PiiModel, column: str = "text") -> Column:
    """Return the PII spans in a text column as an array of ``kind``, ``start``, ``end``, ``base`` and ``score``.

    Offsets are in code points, and the end is exclusive. Spans may overlap, and are sorted by start and then in the
    order of ``PII_KINDS``. ``base`` marks plain emails, IPv4 addresses, card numbers and international phone numbers
    that pass validation. Null or empty text has no spans.
    """
    return F.expr(_spans_sql(model, column))


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, preserving all rows and columns.

    Overlapping spans are merged and take the kind of the first. Null text stays null, and ``n_chars`` is updated to
    match the redacted text.
    """

    # UTF-32 uses four bytes per code point, so a slice can be located without scanning the preceding text.
    def slice_sql(start: str, end: str) -> str:
        bytes_sql = f"substring(wide, int(4 * {start} + 1), int(4 * ({end} - {start})))"
        return f"decode(concat({_BYTE_ORDER_MARK}, {bytes_sql}), 'UTF-32')"

    replacement_sql = f"concat({slice_sql('covered[place]', 'span.start')}, '[', upper(span.kind), ']')"
    parts_sql = f"transform(spans, (span, place) -> if(span.start >= covered[place], {replacement_sql}, ''))"
    text_sql = f"concat_ws('', {parts_sql}, {slice_sql('element_at(covered, -1)', 'length(wide) DIV 4')})"
    text_sql = let(
        "covered",
        "concat(array(0L), sort_array(transform(spans, span -> span.end)))",
        text_sql,
    )
    text_sql = let("wide", "encode(text, 'UTF-32')", text_sql)
    temp_col = unique_column_name(docs, "redacted")
    redacted = F.expr(
        let(
            "spans", _spans_sql(model, "text"), f"if(size(spans) = 0, text, {text_sql})"
        )
    )
    return with_text(docs.withColumn(temp_col, redacted), F.col(temp_col)).drop(
        temp_col
    )
