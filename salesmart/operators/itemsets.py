"""Exact item co-occurrence counts for baskets of any size.

The input has ``basket`` and ``item`` columns and may contain duplicates. Only lists of bounded length are exploded into
pairs. Oversized baskets are neither truncated nor dropped: they are probed for candidate pairs from other baskets.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import join_lookup, join_lookups
from salesmart.operators.relational import union_all
from salesmart.storage.scratch import checkpoint, materialize

# Bounds how many items of one basket a task expands into pairs at a time.
TILE_SIZE = 256


def _materialize_with_stats(
    basket_items: DataFrame, tile_size: int
) -> tuple[DataFrame, int, int]:
    """Return the materialized input, basket count and maximum basket size, deduplicating if any basket is oversized."""

    def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int, int]:
        df = materialize(df)
        num_baskets, max_size = (
            df.groupBy("basket").count().agg(F.count("*"), F.max("count")).first()
        )
        return df, num_baskets, max_size or 0

    basket_items, num_baskets, max_size = materialize_and_count(
        basket_items.select("basket", "item")
    )
    return (
        materialize_and_count(basket_items.distinct())
        if max_size > tile_size
        else (basket_items, num_baskets, max_size)
    )


def _collect_item_lists(basket_items: DataFrame, *group_by: str) -> DataFrame:
    """Collect the sorted, distinct ``items`` of each group. Groups must be small."""
    return basket_items.groupBy(*group_by).agg(
        F.sort_array(F.collect_set("item")).alias("items")
    )


def _explode_pairs(item_lists: DataFrame) -> DataFrame:
    """Explode each item list into one row per pair ``a`` < ``b``."""
    exploded = item_lists.select("*", F.posexplode("items").alias("index", "a"))
    return exploded.selectExpr(
        "*", "explode(slice(items, index + 2, size(items))) AS b"
    ).drop("items", "index")


def _pairs_by_tile(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Generate each basket's pairs. Large baskets are hashed into chunks, and each chunk pair forms a bounded tile."""
    chunk_counts = (
        basket_items.groupBy("basket")
        .agg(F.ceil(F.count("*") / tile_size).alias("chunks"))
        .filter("chunks > 1")
    )
    chunked = join_lookup(
        basket_items, materialize(chunk_counts), "basket", "left", spread_by="item"
    ).selectExpr(
        "basket",
        "struct(item, pmod(xxhash64(item), coalesce(chunks, 1)) AS chunk) AS item",
        "explode(sequence(0, coalesce(chunks, 1) - 1)) AS other",
    )
    tiles = chunked.selectExpr(
        "basket",
        "item",
        "least(item.chunk, other) AS i",
        "greatest(item.chunk, other) AS j",
    )
    pairs = _explode_pairs(
        checkpoint(_collect_item_lists(tiles, "basket", "i", "j"))
    ).filter("i = j OR a.chunk != b.chunk")
    return pairs.selectExpr("basket", "a.item AS a", "b.item AS b")


def _join_item_tables(pairs: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join pairs to lookup tables on ``a`` and ``b``, allowing for skew: a popular item may pair with every other."""
    return join_lookups(
        pairs.withColumn("pair", F.xxhash64("a", "b")),
        tables,
        "inner",
        spread_by="pair",
    )


def _prefix_filtered_pairs(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Generate candidate pairs by prefix filtering (Chaudhuri et al., ICDE 2006) when some baskets are oversized.

    Each item is excluded from its ``home``, the largest oversized basket containing it, so the largest basket is never
    expanded. A pair that occurs in two baskets is still generated from the smaller one. It can only be missed in the
    smaller of its two ``home`` baskets, which a single lookup checks.
    """
    oversized = materialize(
        basket_items.groupBy("basket").count().filter(F.col("count") > tile_size)
    )
    largest_baskets = join_lookup(
        basket_items, oversized, "basket", "inner", spread_by="item"
    ).groupBy("item")
    largest_baskets = materialize(
        largest_baskets.agg(F.max(F.struct("count", "basket")).alias("home"))
    )
    prefix_items = join_lookup(
        basket_items, largest_baskets, "item", "left", spread_by="basket"
    ).filter("NOT home.basket <=> basket")
    candidates = _pairs_by_tile(prefix_items.select("basket", "item"), tile_size)
    lookups = {
        "a": largest_baskets.toDF("a", "home_a"),
        "b": largest_baskets.toDF("b", "home_b"),
    }
    probes = _join_item_tables(
        materialize(candidates.select("a", "b").distinct()), lookups
    ).selectExpr(
        "least(home_a, home_b).basket AS basket",
        "if(home_a < home_b, b, a) AS item",
        "a",
        "b",
        "pair",
    )
    return candidates.unionByName(
        join_lookup(probes, basket_items, ["basket", "item"], "left_semi", "pair").drop(
            "item", "pair"
        )
    )


def _members_and_pairs(
    basket_items: DataFrame, max_size: int, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct basket items, and the pair occurrences as ``basket``, ``a`` and ``b``.

    Occurrences are complete for every pair found in two or more baskets. Other pairs may also be included.
    """
    if max_size > tile_size:
        return basket_items, _prefix_filtered_pairs(basket_items, tile_size)
    item_lists = checkpoint(_collect_item_lists(basket_items, "basket"))
    return item_lists.select(
        "basket", F.explode("items").alias("item")
    ), _explode_pairs(item_lists)


def pair_lift(basket_items: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Compute ``both``, ``with_a``, ``with_b`` and ``lift`` for each pair ``a`` < ``b`` in two or more baskets."""
    basket_items, num_baskets, max_size = _materialize_with_stats(
        basket_items, tile_size
    )
    basket_items, occurrences = _members_and_pairs(basket_items, max_size, tile_size)
    item_counts = materialize(basket_items.groupBy("item").count())
    pair_counts = materialize(
        occurrences.groupBy("a", "b").agg(F.count("*").alias("both")).filter("both > 1")
    )
    joined = _join_item_tables(
        pair_counts,
        {"a": item_counts.toDF("a", "with_a"), "b": item_counts.toDF("b", "with_b")},
    )
    lift = f"double(both) * {num_baskets} / (double(with_a) * with_b) AS lift"
    return joined.selectExpr("a", "b", "both", "with_a", "with_b", lift)


def find_frequent_itemsets(
    basket_items: DataFrame,
    min_baskets: int,
    min_support: Fraction,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Find all sets of two or more ``items`` whose ``baskets`` count meets both ``min_baskets`` and ``min_support``.

    Itemsets grow by one item per level. Within a basket, the frequent itemsets that differ only in their last item
    form a new basket, whose frequent pairs are the next level's itemsets. Every step is a shuffle that can spill to
    disk, whereas FP-growth would hold all baskets containing an item in the memory of one task.
    """
    if min_baskets < 2:
        raise ValueError("A frequent set must lie in at least two baskets.")
    basket_items, num_baskets, max_size = _materialize_with_stats(
        basket_items, tile_size
    )
    is_frequent = F.col("count") >= max(
        min_baskets, math.ceil(num_baskets * min_support)
    )

    frequent_items = materialize(
        basket_items.groupBy("item").count().filter(is_frequent).select("item")
    )
    basket_items = join_lookup(
        basket_items, frequent_items, "item", "left_semi", spread_by="basket"
    ).withColumn("item", F.array("item"))
    merged_itemset = F.array_append("a", F.element_at("b", -1))
    levels = []
    while True:
        _, occurrences = _members_and_pairs(basket_items, max_size, tile_size)
        frequent_pairs = materialize(
            occurrences.groupBy("a", "b").count().filter(is_frequent)
        )
        levels.append(
            frequent_pairs.select(
                merged_itemset.alias("items"), F.col("count").alias("baskets")
            )
        )
        if frequent_pairs.groupBy("a").count().filter("count > 1").isEmpty():
            return union_all(levels)
        frequent_occurrences = join_lookup(
            occurrences, frequent_pairs, ["a", "b"], "left_semi", spread_by="basket"
        )
        basket_items = frequent_occurrences.select(
            F.struct("basket", "a").alias("basket"), merged_itemset.alias("item")
        )
        if max_size > tile_size:
            basket_items, _, max_size = _materialize_with_stats(basket_items, tile_size)
