"""Corpus job entry points. Each job applies one operator to full tables in a data directory and returns per-row results.

``data_dir`` contains ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``, ``toxic``), ``benchmark``
(``item_id``, ``text``), ``embeddings`` (``vec_id``, ``embedding``) and ``pages`` (``page_id``, ``url``, ``html``), each
as ``<table>.parquet``. Large outputs are returned as hashes so that runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.corpus import is_held_out, read_table
from salesmart.llm.decontamination import contamination
from salesmart.llm.lattice import PieceModel
from salesmart.llm.likelihood import score_documents
from salesmart.llm.neighbours import nearest_neighbours
from salesmart.llm.pii import pii_spans, train_pii_model
from salesmart.llm.pii_examples import generate_synthetic_examples
from salesmart.llm.repeats import remove_repeats
from salesmart.llm.sentences import remove_repeated_sentences
from salesmart.llm.simhash import near_duplicate_groups
from salesmart.llm.stages import TOXICITY_FOLDS, learn_toxicity_lexicon, pack_sequences
from salesmart.llm.tokens import resolve_tokenizer_path
from salesmart.llm.toxicity import THRESHOLD, toxicity_score
from salesmart.llm.url_filter import Rule, classify_pages

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
# One in N vectors is used as a query, and one in N documents is held out from language model training.
QUERY_EVERY = 20
LANGUAGE_MODEL_FOLDS = 10
SUBWORD_VOCABULARY = "piece_bpe_32k.model"


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII spans in each document, formatted as ``kind:start:end``.

    The counts and hash cover only base spans, which pass their own validation. ``spans`` also includes model detections.
    """
    detected_spans = pii_spans(
        train_pii_model(generate_synthetic_examples(spark))
    ).alias("found")
    base_spans = F.expr("filter(found, span -> span.base)")
    count_cols = (
        F.expr(
            f"bigint(size(filter(found, span -> span.base AND span.kind = '{kind}'))) AS n_{kind}"
        )
        for kind in ("email", "ip", "card", "phone")
    )
    summary_cols = F.sha2(_format_spans(base_spans), 256).alias(
        "base_sha256"
    ), _format_spans(F.col("found")).alias("spans")
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", detected_spans)
        .select("doc_id", *count_cols, *summary_cols)
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's toxicity ``score`` with a lexicon trained on labelled documents not ``held_out``."""
    score = toxicity_score(learn_toxicity_lexicon(spark, data_dir)).alias("score")
    scored_df = read_table(spark, data_dir, "documents").select(
        "doc_id", is_held_out(TOXICITY_FOLDS), score
    )
    return scored_df.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return the position of each document chunk."""
    return pack_sequences(spark, read_table(spark, data_dir, "documents"), data_dir)


def search_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every vector whose id is divisible by 20."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings_df, embeddings_df.filter(F.col("vec_id") % QUERY_EVERY == 0)
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using URL rules, falling back to host reputation."""
    return classify_pages(read_table(spark, data_dir, "pages"), URL_RULES)


def cut_repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sentence sequences that occur earlier in the corpus from each document."""
    return remove_repeated_sentences(read_table(spark, data_dir, "documents"))


def measure_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark, a summary of matched items, and a contamination flag."""
    contamination_df = contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    summary_exprs = (
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
    )
    return contamination_df.selectExpr(
        "doc_id", "n_words", "n_hit", *summary_exprs, "contaminated"
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def score_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a subword lattice model and a word-level baseline."""
    vocabulary = PieceModel.load(resolve_tokenizer_path(SUBWORD_VOCABULARY))
    return score_documents(
        read_table(spark, data_dir, "documents"),
        vocabulary,
        is_held_out(LANGUAGE_MODEL_FOLDS),
    )


def cut_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents and return per-document deduplication statistics."""
    return remove_repeats(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
