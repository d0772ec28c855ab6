"""Test tree-based approximate nearest neighbour search against exact search."""

from collections import defaultdict

import numpy as np
import pytest

from salesmart.llm import jobs
from salesmart.llm.neighbours import SearchSettings, TreeIndex, nearest_neighbours


def table(spark, rows):
    rows = [(vec_id, vector, "extra", "extra") for vec_id, vector in rows]
    return spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, leaf string, score string"
    )


def exact_search(rows, k=20):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows])
    neighbours = {}
    for query_id, query in zip(ids[ids % 20 == 0], vectors[ids % 20 == 0]):
        scores = np.cumsum(vectors * query, axis=1)[:, -1]
        neighbours[query_id] = [
            (ids[i], scores[i])
            for i in np.lexsort([ids, -scores])
            if ids[i] != query_id
        ][:k]
    return neighbours


def collect_neighbours(result_df):
    neighbours = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(result_df.collect()):
        neighbours[query_id].append((vec_id, score))
        assert rank == len(neighbours[query_id])
    assert all(
        hits == sorted(hits, key=lambda hit: (-hit[1], hit[0]))
        for hits in neighbours.values()
    )
    return neighbours


def recall(actual, expected):
    assert {query: len(hits) for query, hits in actual.items()} == {
        query: len(hits) for query, hits in expected.items()
    }
    return sum(
        len(set(actual[query]) & set(hits)) for query, hits in expected.items()
    ) / sum(map(len, expected.values()))


def make_clustered_vectors(count):
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(30, 12))[rng.integers(30, size=count)]
        + rng.normal(size=(count, 12)) * 0.3
    )
    return list(enumerate((vectors * rng.uniform(0.5, 2, size=(count, 1))).tolist()))


def test_recall_generalizes_beyond_calibration_sample_with_few_leaf_visits(spark):
    rows = make_clustered_vectors(6000)
    embeddings_df = table(spark, rows)
    settings = SearchSettings(
        calibration_queries=100, sample_rows=1500, tile_rows=64, tile_queries=8
    )
    index = TreeIndex(embeddings_df, settings)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    assert index.rows.count() == len(rows)
    assert (
        recall(collect_neighbours(index.search(queries_df)), exact_search(rows)) >= 0.9
    )
    assert (
        recall(
            collect_neighbours(
                index.search(queries_df, visits=index.tree.leaf_count // 8)
            ),
            exact_search(rows),
        )
        >= 0.9
    )


def test_ties_between_duplicate_vectors_break_by_smallest_id(spark, as_if_large):
    rows = [
        (vec_id, vector if vec_id % 3 else [9.1] * 12)
        for vec_id, vector in make_clustered_vectors(900)
    ]
    embeddings_df = table(spark, rows)
    actual = collect_neighbours(
        nearest_neighbours(embeddings_df, embeddings_df.filter("vec_id % 20 = 0"))
    )
    expected = exact_search(rows)
    assert (
        actual[0] == expected[0]
        and actual[840] == expected[840]
        and recall(actual, expected) >= 0.9
    )


def test_ignores_invalid_vectors(spark):
    valid_rows = [(0, [1.0, 2.0]), (1, [3.0]), (1, [3.0]), (2, [-1.0, 0.5])]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    embeddings_df = table(
        spark,
        [
            *valid_rows,
            (None, [5.0, 5.0]),
            *((20 * i + 20, vector) for i, vector in enumerate(invalid_vectors)),
        ],
    )
    assert collect_neighbours(
        nearest_neighbours(embeddings_df, embeddings_df.filter("vec_id % 20 = 0"))
    ) == {0: [(1, 3.0), (2, 0.0)]}


@pytest.mark.parametrize(
    "rows, queries",
    [([], []), ([(1, [1.0])], []), ([], [(1, [1.0])]), ([(1, [1.0])],) * 2],
)
def test_returns_no_rows_without_queries_or_candidates(spark, rows, queries):
    assert nearest_neighbours(table(spark, rows), table(spark, queries)).count() == 0


def test_job_meets_recall_target(spark, small_sample):
    rows = spark.read.parquet(f"{small_sample}/embeddings.parquet").collect()
    assert (
        recall(
            collect_neighbours(jobs.search_neighbours(spark, small_sample)),
            exact_search(rows),
        )
        >= 0.95
    )
