"""Tests comparing generic operators with brute-force results, using large-table query plans."""

import math
import random
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from salesmart.operators import constraints, itemsets
from salesmart.operators.components import connected_components
from salesmart.operators.duplicates import mark_duplicates
from salesmart.operators.joins import is_small, join_lookup, join_lookups
from salesmart.operators.keys import assign_surrogate_keys
from salesmart.operators.numbering import (
    add_row_numbers_by_id,
    add_row_numbers,
    running_total,
)
from salesmart.operators.quantiles import exact_quantiles, approx_percentiles
from tests.compare import collect_sorted_rows, settings

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_independent_of_partitioning(spark, partitions):
    words = [
        None,
        "",
        "B",
        "a",
        "a ",
        "é",
        "Ａ",
        "\U0001f600",
        *(f"\U0001f601{n:03}" for n in range(300)),
    ]
    df = spark.createDataFrame(
        [(word,) for word in reversed(words)], "word string"
    ).repartition(partitions)
    assert collect_sorted_rows(
        add_row_numbers(df, ["word"], "n", start=2**40)
    ) == list(enumerate(words, 2**40))


def test_row_numbers_by_id_handle_dense_sparse_and_extreme_ids(spark):
    ids = sorted(
        {
            -(2**63),
            2**63 - 1,
            *range(-20, 20),
            *range(16_380, 16_390),
            *range(0, 10**12, 10**10),
        }
    )
    df = spark.createDataFrame([(value,) for value in reversed(ids)], "id long")
    assert collect_sorted_rows(add_row_numbers_by_id(df, df, "n", start=5)) == list(
        enumerate(ids, 5)
    )


def test_running_total_is_exact_beyond_28_digits(spark):
    unscaled_values = [10**30 + n for n in range(200, 0, -1)]
    df = spark.createDataFrame(
        [(Decimal(f"{value}E-4"),) for value in unscaled_values], "amount decimal(38,4)"
    )
    ranked_rows = (
        running_total(df, [F.desc("amount")], "amount").orderBy("position").collect()
    )
    assert [row.position for row in ranked_rows] == list(range(1, 201))
    assert [Fraction(row.running_total) * 10**4 for row in ranked_rows] == list(
        accumulate(unscaled_values)
    )
    assert {Fraction(row.grand_total) * 10**4 for row in ranked_rows} == {
        sum(unscaled_values)
    }


def test_surrogate_keys_are_reused_and_new_keys_continue_from_max(spark):
    existing_df = spark.createDataFrame(
        [(9, "a", None), (4, "a", None), (2, "z", "1")],
        "key long, city string, zip string",
    )
    df = spark.createDataFrame(
        [("b", "1"), ("a", None), ("b", None), ("b", "1")], "city string, zip string"
    )
    assert collect_sorted_rows(
        assign_surrogate_keys(df, ["city", "zip"], "key", existing_df)
    ) == [
        ("a", None, 4, False),
        ("b", None, 10, True),
        ("b", "1", 11, True),
    ]
    assert [
        row[2]
        for row in collect_sorted_rows(
            assign_surrogate_keys(df, ["city", "zip"], "key")
        )
    ] == [1, 2, 3]


@pytest.mark.parametrize(
    "broadcast_limit", ["-1", "8k", "10m"], ids=["salted", "cut down", "broadcast"]
)
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_every_lookup_strategy_matches_plain_join(spark, how, broadcast_limit):
    df = spark.range(600).selectExpr(
        "array(1, NULL, -1, id * 9)[int(id % 4)] AS key", "id"
    )
    lookup_df = spark.range(3000).selectExpr("int(id) AS key", "id * 2 AS double")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert (is_small(df), is_small(lookup_df)) == (
            broadcast_limit != "-1",
            broadcast_limit == "10m",
        )
        assert collect_sorted_rows(
            join_lookup(df, lookup_df, "key", how, spread_by="id")
        ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_null_safe_salted_lookup_matches_skewed_null_keys(spark):
    df = spark.range(100).selectExpr(
        "id", "if(id < 50, NULL, 'x') AS a", "if(id < 50, 'x', NULL) AS b"
    )
    lookup_df = spark.createDataFrame(
        [(None, "x", 1), ("x", None, 2)], "a string, b string, found int"
    )
    joined_df = join_lookups(
        df, {("a", "b"): lookup_df}, "left", spread_by="id", nulls_match=True
    )
    assert collect_sorted_rows(joined_df.select("id", "found")) == [
        (n, 1 if n < 50 else 2) for n in range(100)
    ]


@pytest.mark.parametrize("nulls_equal", [True, False])
def test_duplicates_are_distinguished_from_hash_collisions(spark, nulls_equal):
    # Spark's hash skips nulls, so (null, 5) and (5, null) collide.
    values = [(None, 5), (5, None), (1, 1)] * 10 + [
        (None, 6),
        (6, None),
        (2, 2),
        (2, 2),
        (3, 3),
    ]
    df = spark.createDataFrame(
        [(key, *pair) for key, pair in enumerate(values)], "key long, a long, b long"
    )
    expected = [
        (
            key,
            *pair,
            (
                values.index(pair)
                if values.index(pair) < key and (nulls_equal or None not in pair)
                else None
            ),
        )
        for key, pair in enumerate(values)
    ]
    assert (
        collect_sorted_rows(mark_duplicates(df, "key", nulls_equal=nulls_equal))
        == expected
    )


def test_constraint_checks_follow_sql_null_semantics(spark):
    df = spark.createDataFrame(
        [(1, None), (1, None), (2, "x"), (2, "x"), (None, ""), (3, "y")],
        "a int, b string",
    )
    assert collect_sorted_rows(constraints.check_not_null(df, ["a", "b"])) == [
        ("a", 1),
        ("b", 3),
    ]
    assert collect_sorted_rows(constraints.check_primary_key(df, ["a"])) == [
        (None, 1),
        (1, 2),
        (2, 2),
    ]
    assert collect_sorted_rows(constraints.check_unique(df, ["a", "b"])) == [
        (2, "x", 2)
    ]
    rules = {"it's small": "a < 2", "is x": F.col("b") == "x"}
    assert collect_sorted_rows(constraints.check_value_rules(df, rules)) == [
        ("is x", 2),
        ("it's small", 3),
    ]
    assert collect_sorted_rows(
        constraints.check_foreign_keys(df, {"a": spark.range(3)}, keep=["b"])
    ) == [("y", "a", 3)]


def make_decimal_groups():
    rng = random.Random(3)
    return {
        "single": [Decimal(7)],
        "pair": [Decimal(1), Decimal(2)],
        "ties": [Decimal(rng.choice([-1, 0, 0, 0, 5])) for _ in range(500)],
        "one double": [
            Decimal(50_000) + Decimal(f"{rng.randrange(900)}E-16") for _ in range(3000)
        ],
        "spread": [
            Decimal(f"{rng.randrange(-(10**20), 10**20)}E-16") for _ in range(20_000)
        ],
    }


def make_groups_df(spark, groups):
    rows = [(name, value) for name, values in groups.items() for value in values]
    return spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)],
        "id long, name string, x decimal(21,16)",
    )


@pytest.mark.parametrize(
    "broadcast_limit", ["-1", "10m"], ids=["long histogram", "short histogram"]
)
def test_exact_quantiles(spark, broadcast_limit):
    groups, probabilities = make_decimal_groups(), {
        "low": Fraction(1, 4),
        "mid": Fraction(1, 2),
        "top": Fraction(1),
    }
    probabilities |= {
        "bottom": Fraction(1, 10**6),
        "next_to_mid": Fraction(5001, 10_000),
    }
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        actual = collect_sorted_rows(
            exact_quantiles(
                make_groups_df(spark, groups), "id", ["name"], "x", probabilities
            )
        )
    assert actual == sorted(
        (
            name,
            *(
                sorted(values)[math.ceil(len(values) * p) - 1]
                for p in probabilities.values()
            ),
        )
        for name, values in groups.items()
    )


@pytest.mark.parametrize("order", ["id", "999999 - id", "id * 7919 % 1000000"])
def test_quantiles_stay_exact_when_many_sketches_are_merged(spark, order):
    df = spark.range(1_000_000, numPartitions=64).selectExpr(
        "id", "'all' AS name", f"{order} + 1 AS x"
    )
    probabilities = {f"seventh_{n}": Fraction(n, 7) for n in range(1, 8)}
    expected = ("all", *(math.ceil(1_000_000 * p) for p in probabilities.values()))
    assert collect_sorted_rows(
        exact_quantiles(df, "id", ["name"], "x", probabilities)
    ) == [expected]


def test_approx_percentiles_return_input_values_within_rank_tolerance(spark):
    groups = make_decimal_groups()
    actual = collect_sorted_rows(
        approx_percentiles(
            make_groups_df(spark, groups), "id", ["name"], "x", [1, 50, 99]
        )
    )
    assert [row[:3] for row in actual] == [
        (name, p, len(groups[name])) for name in sorted(groups) for p in (1, 50, 99)
    ]
    for name, percentile, n, value in actual:
        ranks = [
            rank
            for rank, candidate in enumerate(sorted(groups[name]), 1)
            if candidate == value
        ]
        assert min(abs(rank - n * percentile / 100) for rank in ranks) <= n / 2000 + 1


def test_connected_components_on_long_chains_hubs_and_random_edges(spark):
    rng = random.Random(5)
    chain = rng.sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, n) for n in range(4000, 4100)),
        (9, 9),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(180)
    ]
    components = defaultdict(set)
    for a, b in edges:
        merged = components[a] | components[b] | {a, b}
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        collect_sorted_rows(
            connected_components(spark.createDataFrame(edges, "a long, b long"))
        )
        == expected
    )


@pytest.fixture
def baskets():
    rng = random.Random(11)
    sizes = [1, 2, 3, 3, 4] * 12 + [7, 7, 9, 12, 16]
    return [set(rng.sample(range(16 if size > 4 else 9), size)) for size in sizes]


def make_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return spark.createDataFrame(rows + rows[:25], "basket int, item int")


@pytest.mark.parametrize("tile", [4, 256])
def test_pair_lift_is_exact_regardless_of_tile_size(spark, baskets, tile):
    item_counts = Counter(item for items in baskets for item in items)
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    assert collect_sorted_rows(
        itemsets.pair_lift(make_basket_items_df(spark, baskets), tile)
    ) == sorted(
        (
            a,
            b,
            count,
            item_counts[a],
            item_counts[b],
            pytest.approx(count * len(baskets) / item_counts[a] / item_counts[b]),
        )
        for (a, b), count in pair_counts.items()
        if count > 1
    )


@pytest.mark.parametrize("tile", [6, 256])
def test_frequent_itemsets_are_exact_regardless_of_tile_size(spark, baskets, tile):
    counts = Counter(
        itemset
        for items in baskets
        for size in range(2, len(items) + 1)
        for itemset in combinations(sorted(items), size)
    )
    expected = sorted(
        (list(itemset), count) for itemset, count in counts.items() if count >= 5
    )
    assert max(len(itemset) for itemset, _ in expected) > 2
    assert (
        collect_sorted_rows(
            itemsets.find_frequent_itemsets(
                make_basket_items_df(spark, baskets), 2, Fraction(1, 13), tile
            )
        )
        == expected
    )


def test_pair_lift_handles_large_basket_without_generating_all_pairs(spark):
    large_basket_df = spark.range(100_000).selectExpr("0 AS basket", "int(id) AS item")
    items_df = large_basket_df.union(
        spark.createDataFrame([(1, 5), (1, 99_999), (1, -1)], large_basket_df.schema)
    )
    assert [row[:5] for row in collect_sorted_rows(itemsets.pair_lift(items_df))] == [
        (5, 99_999, 2, 2, 2)
    ]
