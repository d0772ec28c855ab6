"""Data profiling for text columns. Values are pre-aggregated, so a frequent value costs no more than a rare one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def most_frequent(value_column: str, frequency_column: str) -> Column:
    """Return an aggregate expression for the most frequent non-null value, breaking ties by the lowest value."""
    return F.min_by(
        value_column,
        F.when(
            F.isnotnull(value_column), F.struct(-F.col(frequency_column), value_column)
        ),
    )


def profile_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's null-or-empty count, and the distinct count, length range and mode of its other values."""
    unpivoted = df.unpivot([], list(columns), "column_name", "value")
    value_counts = unpivoted.groupBy(
        "column_name", F.expr("nullif(value, '') AS value")
    ).agg(F.count("*").alias("frequency"))
    # Placeholders give every column an output row, even when the input is empty.
    single_row = df.sparkSession.range(1, numPartitions=1)
    placeholders = single_row.select(
        F.explode(F.lit(list(columns))).alias("column_name")
    )
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.expr("coalesce(sum(frequency) FILTER (WHERE value IS NULL), 0)").alias(
                "missing_count"
            ),
            F.count("value").alias("distinct_count"),
            F.min(F.length("value")).alias("min_length"),
            F.max(F.length("value")).alias("max_length"),
            most_frequent("value", "frequency").alias("top_value"),
            F.expr("max(frequency) FILTER (WHERE value IS NOT NULL)").alias(
                "top_count"
            ),
        )
    )


def find_attribute_conflicts(
    df: DataFrame, key_column: str, attributes: Sequence[str]
) -> DataFrame:
    """Find keys with conflicting values for a functionally dependent text attribute, and the most frequent value."""
    combinations = df.groupBy(F.col(key_column).alias("business_key"), *attributes).agg(
        F.count("*").alias("lines")
    )
    return (
        combinations.unpivot(
            ["business_key", "lines"], list(attributes), "attribute", "value"
        )
        .groupBy("attribute", "business_key", "value")
        .agg(F.sum("lines").alias("lines"))
        .groupBy("attribute", "business_key")
        .agg(
            F.count("*").alias("variants"),
            F.sum("lines").alias("line_count"),
            most_frequent("value", "lines").alias("usual_value"),
        )
        .filter("variants > 1")
    )
