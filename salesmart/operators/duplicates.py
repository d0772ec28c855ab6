"""Duplicate row detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.joins import find_hot_keys

# Maximum size of the duplicates' Bloom filter in 64-bit words, so it can be broadcast regardless of table size.
_FILTER_WORDS = 2**19


def flag_duplicate_candidates(
    rows: DataFrame, key: str, drawn_from: DataFrame | None = None
) -> DataFrame:
    """Add ``may_repeat``: true for rows that equal another in all columns but ``key``, plus a few false positives.

    Only row hashes are shuffled, and the duplicate hashes are broadcast as a Bloom filter. If ``rows`` is a subset
    that is expensive to compute, pass its source table as ``drawn_from`` to build the filter from that instead.
    """
    row_hash = F.xxhash64(*(name for name in rows.columns if name != key)).alias(
        "_code"
    )
    word_index = F.expr(f"pmod(shiftright(_code, 12), {_FILTER_WORDS})").alias("_word")
    bitmask = "(shiftleft(1L, int(_code & 63)) | shiftleft(1L, int(shiftright(_code, 6) & 63)))"
    duplicate_hashes = (
        (rows if drawn_from is None else drawn_from)
        .groupBy(row_hash)
        .count()
        .filter("count > 1")
    )
    bloom_filter = duplicate_hashes.groupBy(word_index).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    probed = (
        rows.select("*", row_hash)
        .select("*", word_index)
        .join(F.broadcast(bloom_filter), "_word", "left")
    )
    return probed.select(
        *rows.columns, F.expr(f"(_bits & {bitmask}) <=> {bitmask} AS may_repeat")
    )


def mark_duplicates(
    rows: DataFrame,
    key: str,
    subset: Sequence[str] | None = None,
    nulls_equal: bool = True,
) -> DataFrame:
    """Add ``duplicate_of``: the minimum ``key`` among rows that match on ``subset``, or null for that first row itself.

    ``subset`` defaults to all other columns and is always compared by value, not just by hash. The table is shuffled
    once. Heavily duplicated rows bypass that shuffle: their minimum keys, at most a few per shuffle partition, are
    aggregated and broadcast back.
    """
    subset = list(subset or (name for name in rows.columns if name != key))

    def add_min_key_by_window(df: DataFrame) -> DataFrame:
        # Leading with the hash lets the window's sort resolve nearly every comparison on one column.
        return df.withColumn(
            "_first", F.min(key).over(Window.partitionBy(F.xxhash64(*subset), *subset))
        )

    def add_min_key_by_broadcast(df: DataFrame) -> DataFrame:
        packed = df.withColumn("_values", F.struct(*subset))
        min_keys = packed.groupBy("_values").agg(F.min(key).alias("_first"))
        return packed.join(F.broadcast(min_keys), "_values").drop("_values")

    (hot_keys,) = find_hot_keys(rows, subset)
    if hot_keys:
        is_hot = F.xxhash64(*subset).isin(list(hot_keys))
        marked = add_min_key_by_window(rows.filter(~is_hot)).unionByName(
            add_min_key_by_broadcast(rows.filter(is_hot))
        )
    else:
        marked = add_min_key_by_window(rows)
    duplicate_conditions = [
        f"_first < `{key}`",
        *(f"`{name}` IS NOT NULL" for name in subset if not nulls_equal),
    ]
    return marked.select(
        *rows.columns,
        F.expr(
            f"if({' AND '.join(duplicate_conditions)}, _first, NULL) AS duplicate_of"
        ),
    )
