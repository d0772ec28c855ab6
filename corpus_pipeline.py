"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate, redact and pack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.llm import stages
from salesmart.llm.corpus import read_table
from salesmart.storage.scratch import create_scratch_folder, scratch_scope

STAGES = [
    ("toxicity", stages.reject_toxic),
    ("near_duplicates", stages.keep_one_per_group),
    ("decontamination", stages.reject_contaminated),
    ("personal_data", stages.redact_personal_data),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the positions of the packed chunks.

    Each stage's output is checkpointed as Parquet to shared storage, so losing an executor never recomputes an
    earlier stage. A stage's intermediate tables are deleted as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{create_scratch_folder(spark)}/{name}"
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
