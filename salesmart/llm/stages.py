"""Corpus pipeline stages. Each takes a SparkSession, the input documents and the directory of auxiliary tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.corpus import is_held_out, read_table
from salesmart.llm.decontamination import drop_contaminated
from salesmart.llm.lexicon import Lexicon
from salesmart.llm.packing import pack_pieces, tokenize_into_pieces
from salesmart.llm.pii import redact_pii, train_pii_model
from salesmart.llm.pii_examples import generate_synthetic_examples
from salesmart.llm.simhash import drop_near_duplicates
from salesmart.llm.tokens import resolve_tokenizer_path
from salesmart.llm.toxicity import drop_toxic, learn_lexicon

# Number of folds. One fold is held out from training so that the lexicon can be evaluated on it.
TOXICITY_FOLDS = 5
PACKING_TOKENIZER = "byte_bpe_50k.json"


def learn_toxicity_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Train the toxicity lexicon on the labelled documents in ``data_dir``, excluding the held-out fold."""
    train_labels = read_table(spark, data_dir, "labels").filter(
        ~is_held_out(TOXICITY_FOLDS)
    )
    return learn_lexicon(read_table(spark, data_dir, "documents"), train_labels)


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the lexicon classifies as toxic. Null texts, empty texts and duplicate rows are kept."""
    return drop_toxic(docs, learn_toxicity_lexicon(spark, data_dir))


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group.

    All texts without words form one group. Rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def reject_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that overlap with the benchmark. Null texts, empty texts and duplicate rows are kept."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Redact PII in every document. Null texts stay null."""
    return redact_pii(docs, train_pii_model(generate_synthetic_examples(spark)))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack all rows into training sequences, returning each piece's position and token id checksum."""
    pieces = tokenize_into_pieces(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
