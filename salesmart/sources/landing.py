"""Read source files with lineage columns that trace each row to its file and line number."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.operators.numbering import running_total
from salesmart.storage.scratch import materialize


def add_file_row_numbers(df: DataFrame) -> DataFrame:
    """Add ``file_name``, a per-file ``line_no`` and a global ``position`` in file name order, both starting at 1.

    ``df`` must come directly from a file reader. Large files are still read in parallel splits; only the per-split
    row counts are sorted.
    """
    split_keys = ["file_name", "_split_start"]
    tagged_df = materialize(
        df.selectExpr(
            "*",
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS _split_start",
            "monotonically_increasing_id() AS _read_order",
        )
    )
    counts_df = tagged_df.groupBy(*split_keys).agg(
        F.min("_read_order").alias("_first_read"), F.count("*").alias("rows")
    )
    split_offset = F.col("running_total") - F.col("rows")
    offsets_df = running_total(counts_df, split_keys, "rows").select(
        *split_keys,
        "_first_read",
        split_offset.alias("_before_split"),
        F.min(split_offset).over(Window.partitionBy("file_name")).alias("_before_file"),
    )
    position = F.expr("_before_split + _read_order - _first_read + 1")
    return tagged_df.join(offsets_df, split_keys).select(
        *df.columns,
        "file_name",
        (position - F.col("_before_file")).alias("line_no"),
        position.alias("position"),
    )


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read text files as lines, assigning a sequential ``line_id`` across files in file name order."""
    lines_df = add_file_row_numbers(spark.read.text(paths))
    return lines_df.selectExpr(
        "position AS line_id", "file_name", "line_no", "value AS line_text"
    )
