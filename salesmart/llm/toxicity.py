"""Score and filter documents for toxicity with a weighted lexicon, and train that lexicon from labels.

The score is a logistic function of the weighted matches per 100 words. It depends only on the text and needs no shuffle.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import replace
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.arrays import parent_indices, run_start_mask
from salesmart.llm.corpus import select_id_and_text, text_or_empty
from salesmart.llm.lexicon import (
    PRIOR_WEIGHT,
    TextNormalizer,
    Lexicon,
    LexiconMatcher,
    logistic,
)
from salesmart.storage.scratch import materialize

# Maximum number of labelled documents used to train a lexicon.
MAX_EXAMPLES = 100_000
THRESHOLD = 0.5

# A word or stem is selected if it is over _MIN_RATIO times as frequent in toxic texts as in non-toxic ones, with a
# G-test statistic of at least _MIN_EVIDENCE.
_MIN_RATIO = 4
_MIN_EVIDENCE = 10
_STEM_LENGTHS = range(3, 10)
# Duplicate examples are detected with MinHash sketches of five-word shingles. Each word position has an odd multiplier.
_MINHASH_SIZE = 15
_SHINGLE_FACTORS = np.random.default_rng(0).integers(1 << 62, size=5) * 2 + 1
# Strength of L2 regularization towards the initial weights, and the number of gradient steps.
_PRIOR_STRENGTH = 0.1
_TRAINING_ITERATIONS = 400


def _minhash_sketch(text: bytes) -> list[int]:
    """Return the bottom-k MinHash sketch of a text's word shingles. The sketch is never empty."""
    shingle_hashes = np.convolve(
        [0, *map(crc32, text.lower().split())], _SHINGLE_FACTORS
    )
    shingle_hashes.sort()
    return shingle_hashes[run_start_mask(shingle_hashes)][:_MINHASH_SIZE].tolist()


def _with_sample_weights(labelled: DataFrame) -> DataFrame:
    """Deduplicate examples by id and add a sample weight, ``vote``, of 1 / the number of exact and near copies.

    Without weighting, every word of a heavily duplicated toxic text would look toxic. The copy count is estimated as
    the median document frequency of the text's sketch hashes, so a shared passage alone does not inflate it.
    """

    @F.arrow_udf("array<long>")
    def sketch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_minhash_sketch(text.as_py()) for text in texts], pa.list_(pa.int64())
        )

    indexed = materialize(labelled.withColumn("row", F.monotonically_increasing_id()))
    sketches = indexed.select(
        "doc_id", sketch(F.col("text").cast("binary")).alias("hashes"), "row"
    )
    deduped = sketches.groupBy("doc_id").agg(
        F.min(F.struct("hashes", "row")).alias("one")
    )
    # There is now one row per sampled label, which bounds the size of the window partitions and the broadcast.
    hashes = deduped.select("one.row", F.explode_outer("one.hashes").alias("hash"))
    hash_counts = hashes.withColumn(
        "holders", F.count("*").over(Window.partitionBy("hash"))
    )
    sample_weights = hash_counts.groupBy("row").agg(
        (1 / F.median("holders")).alias("vote")
    )
    return indexed.join(F.broadcast(materialize(sample_weights)), "row").select(
        "text", "toxic", "vote"
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial sums of each word's weighted document frequency, over all documents and over toxic ones."""
    normalize = TextNormalizer()
    for batch in batches:
        counts_by_group = defaultdict(Counter)
        for text, is_toxic, weight in zip(
            batch["text"], batch["toxic"].to_pylist(), batch["vote"].to_pylist()
        ):
            counts_by_group[is_toxic, weight].update(
                set(normalize(text.as_py()).split())
            )
        for (is_toxic, weight), counts in counts_by_group.items():
            freqs = np.fromiter(counts.values(), float) * weight
            yield pa.record_batch(
                [pa.array(list(counts), pa.string()), freqs, freqs * is_toxic],
                ["word", "uses", "toxic"],
            )


def _sum_weighted_counts() -> list[Column]:
    return [F.sum("uses").alias("uses"), F.sum("toxic").alias("toxic")]


def _aggregate_stems(word_counts: DataFrame) -> DataFrame:
    """Aggregate weighted word counts by stem, excluding the next-letter branch with the highest toxic count.

    A stem therefore needs evidence from several endings: "pathetic" alone does not flag every word starting with "pat".
    """
    exploded = word_counts.withColumn(
        "size", F.explode(F.lit(list(_STEM_LENGTHS)))
    ).filter("length(word) >= size")
    branches = exploded.groupBy(
        F.expr("left(word, size) || '*' AS stem"),
        F.expr("substring(word, size + 1, 1)"),
    )
    top_branch = F.max(F.struct("toxic", "uses")).alias("chief")
    stem_counts = (
        branches.agg(*_sum_weighted_counts())
        .groupBy("stem")
        .agg(*_sum_weighted_counts(), top_branch)
    )
    return stem_counts.selectExpr(
        "stem", "uses - chief.uses AS uses", "toxic - chief.toxic AS toxic"
    )


def _select_toxic_terms(examples: DataFrame) -> list[str]:
    """Return the words and stems that a G-test finds overrepresented in toxic examples."""
    partial_counts = examples.mapInArrow(
        _count_words, "word string, uses double, toxic double"
    )
    word_counts = materialize(
        partial_counts.groupBy("word").agg(*_sum_weighted_counts())
    )
    total_count, toxic_count = word_counts.agg(*_sum_weighted_counts()).first()
    if not toxic_count or toxic_count == total_count:
        return []

    terms = word_counts.union(_aggregate_stems(word_counts)).withColumnRenamed(
        "word", "term"
    )
    min_toxic_rate = (
        _MIN_RATIO
        * toxic_count
        / (_MIN_RATIO * toxic_count + total_count - toxic_count)
    )
    g_toxic = f"toxic * ln(toxic / (uses * {min_toxic_rate}D))"
    g_non_toxic = f"coalesce((uses - toxic) * ln((uses - toxic) / (uses * {1 - min_toxic_rate}D)), 0)"
    significant = terms.filter(
        f"toxic > uses * {min_toxic_rate}D AND 2 * ({g_toxic} + {g_non_toxic}) >= {_MIN_EVIDENCE}"
    )
    return sorted(row.term for row in significant.select("term").collect())


def _fit_weights(examples: DataFrame, prior: Lexicon) -> Lexicon:
    """Fit a logistic regression on term densities, with non-negative weights initialized from ``prior``.

    Each weight is the sum of a per-term and a shared component, so rare terms benefit from the evidence for others.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LexiconMatcher(prior)
        for batch in batches:
            features = [matcher.densities(text.as_py()) for text in batch["text"]]
            terms = pa.array(
                [list(vector) for vector in features], pa.list_(pa.int32())
            )
            densities = pa.array(
                [list(vector.values()) for vector in features], pa.list_(pa.float64())
            )
            yield batch.select(["toxic", "vote"]).append_column(
                "terms", terms
            ).append_column("densities", densities)

    schema = "toxic boolean, vote double, terms array<int>, densities array<double>"
    table = examples.mapInArrow(extract_features, schema).toArrow()
    if not len(table):
        return prior
    labels = table["toxic"].to_numpy()
    sample_weights = table["vote"].to_numpy()
    rows = parent_indices(pc.list_value_length(table["terms"]).to_numpy())
    terms, densities = (
        pc.list_flatten(table[name]).to_numpy() for name in ("terms", "densities")
    )

    initial_params = np.array([*prior.weights.values(), 0, prior.bias])
    params = initial_params.copy()
    squared_grad_sum = np.full(len(initial_params), 1e-2)
    per_term, shared, bias = np.split(params, [-2, -1])
    for _ in range(_TRAINING_ITERATIONS):
        errors = sample_weights * (
            logistic(
                np.bincount(rows, (per_term + shared)[terms] * densities, len(labels))
                + bias
            )
            - labels
        )
        term_grads = np.bincount(terms, errors[rows] * densities, len(per_term))
        gradient = np.append(
            term_grads, [term_grads.sum(), errors.sum()]
        ) + _PRIOR_STRENGTH * (params - initial_params)
        squared_grad_sum += gradient**2
        params -= gradient / np.sqrt(squared_grad_sum)
        np.maximum(per_term, -shared, out=per_term)
    *weights, bias = np.append(per_term + shared, bias).round(6).tolist()
    return replace(prior, weights=dict(zip(prior.weights, weights)), bias=bias)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed: Lexicon = Lexicon(),
    max_examples: int = MAX_EXAMPLES,
) -> Lexicon:
    """Extend the ``seed`` lexicon with terms that indicate toxicity, and fit all weights.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). At most ``max_examples`` labels are sampled, by a hash of the id.
    Null labels are ignored, conflicting labels resolve to toxic, and the seed is returned if there are no labels.
    Duplicate texts share a total sample weight of one. Rows that share an id are deduplicated, with ties broken by text.
    """
    labels_by_doc = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    resolved_labels = labels_by_doc.agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sampled_labels = resolved_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    examples = _with_sample_weights(
        select_id_and_text(docs).join(F.broadcast(sampled_labels), "doc_id")
    )
    weights = dict.fromkeys(_select_toxic_terms(examples), PRIOR_WEIGHT) | dict(
        seed.weights
    )
    return _fit_weights(examples, replace(seed, weights=weights))


def toxicity_score(lexicon: Lexicon, column: str = "text") -> Column:
    """Return the probability that a text is toxic. Null and empty texts score the same as texts with no matches."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(lexicon)
        weights = list(lexicon.weights.values())
        for texts in batches:
            features = (matcher.densities(text.as_py()).items() for text in texts)
            weighted_sums = np.array(
                [
                    sum(weights[term] * density for term, density in vector)
                    for vector in features
                ],
                float,
            )
            yield pa.array(logistic(lexicon.bias + weighted_sums))

    return score(text_or_empty(column))


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns. Each row is scored independently."""
    return docs.filter(toxicity_score(lexicon) < threshold)
