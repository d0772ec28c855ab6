"""Clustered Parquet file layouts for data skipping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.numbering import add_row_numbers
from salesmart.storage.scratch import checkpoint

ROWS_PER_FILE = 10_000_000


def write_clustered(
    df: DataFrame,
    path: str,
    by: Sequence[str],
    tie_breaker: str | None = None,
    searched_by: Sequence[str] = (),
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Write a DataFrame to a new directory of Parquet files range-partitioned on ``by``, and read it back.

    Filters on ``by`` can then skip most files using min/max statistics. A secondary sort on ``tie_breaker`` (a row hash
    by default) spreads skewed keys across multiple tasks and adjacent files. A table has only one sort order, so the
    ``searched_by`` columns get Bloom filters, which let point lookups skip non-matching row groups.
    """
    sorted_df = df.orderBy(*by, tie_breaker or F.xxhash64(*df.columns))
    bloom_filters = {
        f"parquet.bloom.filter.enabled#{name}": True for name in searched_by
    }
    sorted_df.write.options(maxRecordsPerFile=rows_per_file, **bloom_filters).parquet(
        path
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def describe_layout(
    df: DataFrame, by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return ``aggregates`` for each value of ``by``, along with the ``first_file`` and ``last_file`` containing it.

    Aggregates must be additive. Files are numbered from 1, ordered by their minimum and then maximum key.
    """
    partials_df = checkpoint(
        df.groupBy(F.col("_metadata.file_path").alias("file"), *by).agg(
            *(aggregate.alias(name) for name, aggregate in aggregates.items())
        )
    )
    ranges_df = partials_df.groupBy("file").agg(
        F.min(F.struct(*by)).alias("lowest"), F.max(F.struct(*by)).alias("highest")
    )
    file_numbers_df = add_row_numbers(
        ranges_df, ["lowest", "highest", "file"], "number"
    ).select("file", "number")
    return (
        partials_df.join(file_numbers_df, "file")
        .groupBy(*by)
        .agg(
            *(F.sum(name).alias(name) for name in aggregates),
            F.min("number").cast("int").alias("first_file"),
            F.max("number").cast("int").alias("last_file"),
        )
    )
