"""Shared helpers for corpus operators: column conventions and partition sizing."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a data directory on any supported file system."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(num_folds: int) -> Column:
    """Flag one in ``num_folds`` documents as ``held_out`` by the CRC-32 of the ID string. Null IDs are not held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(0)
        .alias("held_out")
    )


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to a string, replacing null with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so other columns are pruned and cannot collide with an operator's own."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column, preserving nulls. If ``n_chars`` exists, update it where the text changed."""
    updates = {"text": F.when(F.col("text").isNotNull(), text)}
    if "n_chars" in docs.columns:
        new_length = F.length(text).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.when(text != F.col("text"), new_length).otherwise(
            F.col("n_chars")
        )
    return docs.withColumns(updates)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def compute_num_groups(spark: SparkSession, total: float, per_group: float) -> int:
    """Return enough groups to keep each within about ``per_group``, and at least one per shuffle partition."""
    return max(
        math.ceil(total / per_group),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
