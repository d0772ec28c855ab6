"""Score documents by their likelihood under a subword unigram model, marginalized over all segmentations.

Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token. No piece spans two words,
so a document's lattice factorizes into the lattices of its tokens. Each distinct token in the corpus is therefore
scored once, regardless of frequency, and the token scores are summed per document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.arrays import (
    to_list_array,
    parent_indices,
    iter_batch_slices,
    split_words,
    build_translation_table,
)
from salesmart.llm.corpus import text_or_empty
from salesmart.llm.lattice import Lattice, PieceModel, PieceTrie
from salesmart.operators.joins import join_lookup
from salesmart.storage.scratch import materialize

EM_ITERATIONS = 2
# Additive smoothing constant for the baseline word model.
SMOOTHING = 0.1
# Short tokens with a relative frequency above 1/N are broadcast, which caps the broadcast table at N rows.
MAX_COMMON_TOKENS = 2_000_000

_COMMON_TOKEN_BYTES = 24
_WORD_TRANSLATION_TABLE = build_translation_table(b" \t\n\v\f\r")
_TOKENIZE_BATCH_BYTES = 4 << 20
_LATTICE_BYTES = 128 << 10
_METRIC_TYPES = {"n_known": "long", "base_score": "double", "score": "double"}


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens (end-of-text is the empty one) and each occurrence's token and document indices."""
    words, word_counts = split_words(texts, _WORD_TRANSLATION_TABLE)
    encoded = words.dictionary_encode()
    tokens = pa.concat_arrays([encoded.dictionary, pa.array([b""])])
    return (
        tokens,
        np.insert(encoded.indices.to_numpy(), np.cumsum(word_counts), len(tokens) - 1),
        parent_indices(word_counts + 1),
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_batch_slices(batch["text"], _TOKENIZE_BATCH_BYTES):
            tokens, token_ids, doc_indices = _tokenize(batch["text"][rows])
            is_train = ~batch["held_out"][rows].to_numpy(False)[doc_indices]
            yield pa.record_batch(
                [tokens, np.bincount(token_ids[is_train], minlength=len(tokens))],
                ["token", "uses"],
            )


def token_counts(texts_df: DataFrame) -> DataFrame:
    """Return every distinct ``token`` with its count (``uses``) in the texts that are not ``held_out``."""
    partial_counts_df = texts_df.select("text", "held_out").mapInArrow(
        _count_tokens, "token binary, uses long"
    )
    return partial_counts_df.groupBy("token").agg(F.sum("uses").alias("uses"))


def _compute_expected_counts(
    counts_df: DataFrame, model: PieceModel, trie: PieceTrie
) -> np.ndarray:
    log_probs = model.log_probs

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(log_probs))
        for batch in batches:
            for rows in iter_batch_slices(batch["token"], _LATTICE_BYTES):
                piece_counts += Lattice(
                    batch["token"][rows], trie, log_probs
                ).expected_uses(batch["uses"][rows].to_numpy())
        yield pa.record_batch(
            [np.flatnonzero(piece_counts), piece_counts[piece_counts != 0]],
            ["piece", "uses"],
        )

    piece_counts_df = (
        counts_df.filter("uses > 0")
        .mapInArrow(run_e_step, "piece long, uses double")
        .groupBy("piece")
        .sum("uses")
    )
    counts_by_piece = dict(piece_counts_df.collect())
    return np.array(
        [counts_by_piece.get(piece_id, 0.0) for piece_id in range(len(log_probs))]
    )


def fit_piece_weights(
    counts_df: DataFrame, vocabulary: PieceModel, passes: int = EM_ITERATIONS
) -> PieceModel:
    """Fit piece probabilities to all training tokens by expectation-maximization, keeping the set of pieces fixed."""
    model = vocabulary
    trie = PieceTrie(vocabulary.pieces)
    for _ in range(passes):
        model = vocabulary.reweighted(_compute_expected_counts(counts_df, model, trie))
    return model


def token_log10_likelihood(token: Column, model: PieceModel) -> Column:
    """Compute a token's log10 probability by running the forward algorithm over its lattice."""
    trie = PieceTrie(model.pieces)
    log_probs = model.log_probs

    @F.arrow_udf("double")
    def score_tokens(tokens: pa.Array) -> pa.Array:
        batch_scores = [
            Lattice(tokens[rows], trie, log_probs).log_likelihoods()
            for rows in iter_batch_slices(tokens, _LATTICE_BYTES)
        ]
        return pa.array(np.concatenate(batch_scores) / math.log(10))

    return score_tokens(token)


def _sum_common_token_metrics(texts_df: DataFrame, common_df: DataFrame) -> DataFrame:
    """Sum the metrics of each text's common tokens and collect its remaining tokens in ``rare``."""
    lookup = texts_df.sparkSession.sparkContext.broadcast(
        common_df.toArrow().combine_chunks()
    )

    def sum_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        metrics = {
            name: np.append(lookup.value[name].to_numpy(), 0) for name in _METRIC_TYPES
        }
        for batch in batches:
            for rows in iter_batch_slices(batch["text"], _TOKENIZE_BATCH_BYTES):
                tokens, token_ids, doc_indices = _tokenize(batch["text"][rows])
                lookup_indices = (
                    pc.index_in(tokens, lookup.value["token"].cast(pa.binary()))
                    .fill_null(-1)
                    .to_numpy()[token_ids]
                )
                sums = {
                    name: np.bincount(doc_indices, values[lookup_indices]).astype(
                        values.dtype
                    )
                    for name, values in metrics.items()
                }
                n_tokens = np.bincount(doc_indices)
                is_rare = lookup_indices < 0
                rare_tokens = to_list_array(
                    tokens.take(token_ids[is_rare]),
                    np.bincount(doc_indices[is_rare], minlength=len(n_tokens)),
                )
                passthrough_cols = {
                    name: batch[name][rows] for name in ("doc_id", "held_out")
                }
                yield pa.record_batch(
                    passthrough_cols
                    | {"n_tokens": n_tokens, "rare": rare_tokens}
                    | sums
                )

    metrics_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _METRIC_TYPES.items()
    )
    return texts_df.mapInArrow(
        sum_metrics,
        f"doc_id long, held_out boolean, n_tokens long, rare array<binary>, {metrics_schema}",
    )


def score_documents(
    docs_df: DataFrame,
    vocabulary: PieceModel,
    held_out: Column,
    passes: int = EM_ITERATIONS,
    common_tokens: int = MAX_COMMON_TOKENS,
) -> DataFrame:
    """Score all documents with a model trained on those for which ``held_out`` is not true.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under a smoothed word unigram model) and ``score`` (log10 probability under the
    lattice model). With ``passes=0``, the vocabulary's scores are used unchanged.

    Every row is scored, including duplicates and rows with a null id. Null or empty text has only the end-of-text token.
    Common tokens use a broadcast lookup and only the rest are shuffled, so frequent words do not skew the join.
    """
    held_out_col = F.coalesce(held_out, F.lit(False)).alias("held_out")
    texts_df = docs_df.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        held_out_col,
    )
    counts_df = materialize(token_counts(texts_df))
    total_tokens, distinct_tokens = counts_df.agg(
        F.coalesce(F.sum("uses"), F.lit(0)), F.count_if(F.col("uses") > 0)
    ).first()
    metrics = {
        "n_known": (F.col("uses") > 0).cast("long"),
        "base_score": F.log10(
            (F.col("uses") + SMOOTHING)
            / (total_tokens + SMOOTHING * (distinct_tokens + 1))
        ),
        "score": token_log10_likelihood(
            F.col("token"), fit_piece_weights(counts_df, vocabulary, passes)
        ),
    }
    token_scores_df = materialize(counts_df.withColumns(metrics))

    is_common = (F.col("uses") > total_tokens / common_tokens) & (
        F.length("token") <= _COMMON_TOKEN_BYTES
    )
    partial_sums_df = _sum_common_token_metrics(
        texts_df, token_scores_df.filter(is_common)
    )
    partial_sums_df = materialize(
        partial_sums_df.withColumn("row", F.monotonically_increasing_id())
    )
    rare_df = partial_sums_df.select("row", F.explode("rare").alias("token"))
    rare_df = join_lookup(
        rare_df,
        token_scores_df.filter(~is_common).drop("uses"),
        "token",
        "inner",
        spread_by="row",
    )
    rare_sums_df = rare_df.groupBy("row").agg(
        F.struct(*(F.sum(name).alias(name) for name in _METRIC_TYPES)).alias("rest")
    )
    total_cols = {
        name: F.col(name) + F.coalesce(F.col("rest")[name], F.lit(0))
        for name in _METRIC_TYPES
    }
    totals_df = partial_sums_df.join(rare_sums_df, "row", "left").withColumns(
        total_cols | {"train_tokens": F.lit(total_tokens).cast("long")}
    )
    return totals_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )
