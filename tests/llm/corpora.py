"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

SYLLABLES = ("ka", "lo", "mi", "ne", "ru", "sá", "te", "vo", "zü", "Di")

# Column names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "found",
    "start",
    "score",
    "fingerprint",
    "block",
    "hash",
    "row",
    "toxic",
    "first_id",
    "redacted",
    "length",
)


def generate_text(seed, num_words):
    """Generate seeded random text with sentences of about eight words."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )
    return " ".join(word + "." * (i % 8 == 7) for i, word in enumerate(words))


def make_edge_case_rows():
    """Return rows covering null, empty, blank and very long text, a duplicate row, a null ID and special characters."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\n "),
        (904, generate_text(904, 40)),
        (904, generate_text(904, 40)),
        (None, generate_text(905, 40)),
        (-906, "\x00 İ ẞ 😀\u00a0\u2003x\ufeff"),
        (907, generate_text(907, 40_000)),
        (908, "x" * 20_000),
    ]


def documents(spark, rows):
    """Build a multi-partition DataFrame from (``doc_id``, ``text``) rows, adding columns with conflicting names."""
    columns = pa.array([row[0] for row in rows], pa.int64()), pa.array(
        [row[1] for row in rows], pa.string()
    )
    docs_df = spark.createDataFrame(pa.table(columns, ["doc_id", "text"])).coalesce(3)
    return docs_df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def sort_rows(rows):
    """Return the rows as tuples, sorted by ``repr`` so that the sort is null-safe."""
    return sorted(map(tuple, rows), key=repr)


def sample_rows(spark, sample_dir):
    """Read the (``doc_id``, ``text``) rows from a sample directory."""
    return [
        tuple(row)
        for row in spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    ]
