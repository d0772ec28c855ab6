"""Global row numbers and running totals, without moving the table into a single partition.

The table is range-sorted and checkpointed, which fixes every row's partition and its index within it. One subtotal per
partition is then enough to convert partition-local values into global ones.
"""

from __future__ import annotations

import decimal
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.storage.scratch import checkpoint, materialize

# monotonically_increasing_id() stores the partition ID in the upper 31 bits and the row index in the lower 33.
_PARTITION_ID_EXPR = "int(shiftright(_slot, 33))"
_ROW_INDEX_EXPR = f"_slot & {2**33 - 1}"

# IDs are numbered in blocks of 4,096 consecutive values.
_ID_BLOCK_BITS = 12
# IDs are dense if their bitmap averages at least this many per word.
_DENSE_IDS_PER_WORD = 8


def _sort_with_monotonic_id(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    return checkpoint(
        df.orderBy(*order_by).withColumn("_slot", F.monotonically_increasing_id())
    )


def _compute_partition_offsets(sorted_df: DataFrame, *subtotals: Column) -> list[list]:
    """For each subtotal, return its exclusive prefix sums across partitions, followed by its grand total."""
    by_partition = {
        row[0]: row[1:]
        for row in sorted_df.groupBy(F.expr(_PARTITION_ID_EXPR))
        .agg(*subtotals)
        .collect()
    }
    subtotal_rows = [
        by_partition.get(partition, [0] * len(subtotals))
        for partition in range(max(by_partition, default=0) + 1)
    ]
    with decimal.localcontext(decimal.Context(prec=38)):
        return [
            list(accumulate((value or 0 for value in column), initial=0))
            for column in zip(*subtotal_rows)
        ]


def _partition_offset_expr(offsets: list) -> Column:
    return F.lit(offsets)[F.expr(_PARTITION_ID_EXPR)]


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str, start: int = 1
) -> DataFrame:
    """Prepend a column of consecutive row numbers. The result is deterministic if ``order_by`` has no ties."""
    sorted_df = _sort_with_monotonic_id(df, order_by)
    (row_offsets,) = _compute_partition_offsets(sorted_df, F.count("*"))
    return sorted_df.select(
        (F.expr(_ROW_INDEX_EXPR) + _partition_offset_expr(row_offsets) + start).alias(
            output_column
        ),
        "*",
    ).drop("_slot")


def running_total(
    df: DataFrame, order_by: Sequence[Column | str], value_column: str
) -> DataFrame:
    """Add the 1-based ``position``, the inclusive ``running_total`` of ``value_column``, and the ``grand_total``."""
    sorted_df = _sort_with_monotonic_id(df, order_by)
    row_offsets, sum_offsets = _compute_partition_offsets(
        sorted_df, F.count("*"), F.sum(value_column)
    )
    window = (
        Window.partitionBy(F.expr(_PARTITION_ID_EXPR))
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sorted_df.withColumns(
        {
            "position": F.expr(_ROW_INDEX_EXPR)
            + _partition_offset_expr(row_offsets)
            + 1,
            "running_total": F.coalesce(F.sum(value_column).over(window), F.lit(0))
            + _partition_offset_expr(sum_offsets),
            "grand_total": F.lit(sum_offsets[-1]),
        }
    ).drop("_slot")


def _add_row_numbers_by_bitmap(
    df: DataFrame, ids: DataFrame, output_column: str, start: int
) -> DataFrame | None:
    """Number rows by the set bits below their own in a bitmap of all IDs. Return None unless IDs are dense and unique."""
    (id_column,) = ids.columns
    word_index = F.shiftright(id_column, 6).alias("_word")
    bit_index = f"int(`{id_column}` & 63)"
    bitmap = materialize(
        ids.groupBy(word_index).agg(
            F.expr(f"bit_or(shiftleft(1L, {bit_index})) AS _bits"), F.expr("count(*) n")
        )
    )
    if not bitmap.selectExpr(
        f"every(n <=> bit_count(_bits)) AND avg(n) >= {_DENSE_IDS_PER_WORD}"
    ).first()[0]:
        return None
    word_totals = running_total(bitmap, ["_word"], "n")
    offsets = materialize(
        word_totals.selectExpr("_word", "_bits", "running_total - n AS _before")
    )
    row_number = (
        F.expr(f"_before + bit_count(_bits & ~shiftleft(-1L, {bit_index}))") + start
    )
    return (
        df.select("*", word_index)
        .join(offsets, "_word", "left")
        .select(row_number.alias(output_column), *df.columns)
    )


def add_row_numbers_by_id(
    df: DataFrame, ids: DataFrame, output_column: str, start: int = 1
) -> DataFrame:
    """Number rows by a unique integer ID, like :func:`add_row_numbers` but without sampling or checkpointing them.

    ``ids`` holds only the ID column, taken from wherever it is cheapest to read. Dense IDs are numbered from a bitmap,
    which avoids shuffling ``df`` as long as the bitmap is small enough to broadcast. Sparse IDs are grouped into
    fixed-width blocks of bounded size, so each block is numbered by a small window and only block counts are sorted.
    """
    if (
        numbered := _add_row_numbers_by_bitmap(df, ids, output_column, start)
    ) is not None:
        return numbered
    (id_column,) = ids.columns
    block_id = F.shiftright(id_column, _ID_BLOCK_BITS).alias("_block")
    block_totals = running_total(ids.groupBy(block_id).count(), ["_block"], "count")
    offsets = block_totals.select(
        "_block",
        (F.col("running_total") - F.col("count") + (start - 1)).alias("_before"),
    )
    block_row_number = F.row_number().over(
        Window.partitionBy("_block").orderBy(id_column)
    )
    ranked = (
        df.select("*", block_id)
        .withColumn("_place", block_row_number)
        .join(offsets, "_block")
    )
    return ranked.select(
        (F.col("_before") + F.col("_place")).alias(output_column), *df.columns
    )
