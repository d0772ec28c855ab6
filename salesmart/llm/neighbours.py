"""Approximate nearest neighbour search by inner product, using a k-means tree with leaves sharded across the cluster.

The tree is fitted on a bounded sample, and every row is then assigned to a leaf. Each query traverses the tree in
best-bin-first order and is routed only to the tasks that hold its leaves. The number of leaves to probe is calibrated
against an exact search on a sample of the queries.

Rows are excluded if the id is null or the vector is null, zero, or has a null or non-finite component. Duplicate rows
are dropped, and shorter vectors are zero-padded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    find_runs,
)
from salesmart.llm.corpus import compute_num_groups
from salesmart.llm.kmeans_tree import KMeansTree
from salesmart.storage.scratch import materialize

_HITS_SCHEMA = "query_id long, vec_id long, leaf int, score double"
_QUERY_BATCH_SIZE = 256
_MIN_LEAF_SAMPLE = 4


@dataclass(frozen=True)
class SearchSettings:
    """Quality targets and size limits for a nearest neighbour search."""

    k: int = 20
    # Target recall, and the maximum number of queries used to measure it.
    recall: float = 0.95
    calibration_queries: int = 512
    # Maximum number of rows used to fit the tree, and the target rows per leaf if the sample size allows.
    sample_rows: int = 65_536
    leaf_rows: int = 48
    # Approximate limits on the number of rows and queries compared in one task.
    tile_rows: int = 8192
    tile_queries: int = 8192


def _filter_valid_vectors(rows: DataFrame, id_col: str) -> DataFrame:
    vectors_df = rows.selectExpr(
        f"bigint(vec_id) AS {id_col}", "cast(embedding AS array<double>) AS vector"
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return vectors_df.filter(
        f"{id_col} IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    ).distinct()


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``dim``. Inner products with indexed vectors are unaffected."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(dim, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :dim]


def _top_k_hits(hits_df: DataFrame, k: int, *partition_cols: Column) -> DataFrame:
    window = Window.partitionBy("query_id", *partition_cols).orderBy(
        F.desc("score"), "vec_id"
    )
    return hits_df.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )


class _IndexedRows:
    """An in-memory batch of indexed rows, sorted by leaf."""

    def __init__(self, rows: pa.Table | pa.RecordBatch, dim: int):
        rows = rows.sort_by("leaf")
        self.ids = rows["vec_id"].to_numpy()
        self.leaves = rows["leaf"].to_numpy()
        self.vectors = _to_matrix(rows["vector"], dim)

    def _scores_in_leaves(
        self, queries: np.ndarray, visits: pa.ChunkedArray
    ) -> np.ndarray:
        scores = np.full((len(queries), len(self.ids)), -np.inf)
        leaves = pc.list_flatten(visits).to_numpy()
        query_indices = parent_indices(pc.list_value_length(visits).to_numpy())
        order = np.argsort(leaves)
        run_starts, _ = find_runs(leaves[order])
        starts, ends = (
            np.searchsorted(self.leaves, leaves[order[run_starts]], side)
            for side in ("left", "right")
        )
        for group, start, end in zip(
            np.split(query_indices[order], run_starts[1:]), starts, ends
        ):
            scores[group, start:end] = queries[group] @ self.vectors[start:end].T
        return scores

    def best(self, queries: pa.Table, k: int) -> pa.Table:
        """Return the top ``k`` rows per query, restricted to its ``leaves`` if given and excluding its own id."""
        query_ids = queries["query_id"].to_numpy()
        query_vectors = _to_matrix(queries["vector"], self.vectors.shape[1])
        has_leaves = "leaves" in queries.column_names
        scores = (
            self._scores_in_leaves(query_vectors, queries["leaves"])
            if has_leaves
            else query_vectors @ self.vectors.T
        )
        scores[query_ids[:, None] == self.ids] = -np.inf
        # Matrix product rounding depends on position, so rescore candidates in or near the top k, summing left to right.
        kth_scores = (
            np.partition(scores, -k, axis=1)[:, -k]
            if len(self.ids) > k
            else np.full(len(query_ids), -np.inf)
        )
        tolerance = (
            1e-12
            * np.abs(query_vectors).sum(axis=1)
            * np.abs(self.vectors).max(initial=0)
        )
        query_indices, row_indices = np.nonzero(
            (scores >= (kth_scores - tolerance)[:, None]) & (scores > -np.inf)
        )
        exact_scores = np.zeros(len(query_indices))
        for query_component, row_component in zip(query_vectors.T, self.vectors.T):
            exact_scores += query_component[query_indices] * row_component[row_indices]
        order = np.lexsort([self.ids[row_indices], -exact_scores, query_indices])
        order = order[concat_ranges(0, np.bincount(query_indices)) < k]
        columns = [
            query_ids[query_indices[order]],
            self.ids[row_indices[order]],
            self.leaves[row_indices[order]],
            exact_scores[order],
        ]
        return pa.table(columns, ["query_id", "vec_id", "leaf", "score"])

    def best_for_many(self, queries: pa.Table, k: int) -> pa.Table:
        starts = range(0, max(len(queries), 1), _QUERY_BATCH_SIZE)
        return pa.concat_tables(
            self.best(queries.slice(start, _QUERY_BATCH_SIZE), k) for start in starts
        )


def _select_leaves_to_probe(
    tree: KMeansTree, query: np.ndarray, visits: int, leaf_sizes: list[int], k: int
) -> list[int]:
    """Select the query's top ``visits`` leaves, adding more until they hold ``k`` rows besides the query itself."""
    leaves, num_rows = [], 0
    for leaf in tree.best_bins(query):
        if len(leaves) >= visits and num_rows > k:
            break
        leaves.append(leaf)
        num_rows += leaf_sizes[leaf]
    return sorted(leaves)


class TreeIndex:
    """An index that assigns each valid (``vec_id``, ``embedding``) row to a leaf of a k-means tree."""

    def __init__(
        self, embeddings_df: DataFrame, settings: SearchSettings = SearchSettings()
    ):
        self.settings = settings
        # Ties are broken by smallest id, so only the first k + 1 duplicates of a vector can appear in a result. Spark
        # also applies this limit before the shuffle, so a very frequent vector does not cause skew.
        duplicate_rank = F.row_number().over(
            Window.partitionBy("vector").orderBy("vec_id")
        )
        candidates_df = (
            _filter_valid_vectors(embeddings_df, "vec_id")
            .withColumn("copy", duplicate_rank)
            .filter(F.col("copy") <= settings.k + 1)
        )
        vectors_df = materialize(candidates_df.drop("copy"))
        self.size, dim = vectors_df.agg(F.count("*"), F.max(F.size("vector"))).first()
        self.width = dim = dim or 1

        sample = _to_matrix(
            self._sample(vectors_df, "vec_id", self.size, settings.sample_rows)[
                "vector"
            ],
            dim,
        )
        leaf_size = max(
            settings.leaf_rows * len(sample) // max(self.size, 1), _MIN_LEAF_SAMPLE
        )
        self.tree = tree = KMeansTree(sample, leaf_size)

        @F.arrow_udf("int")
        def assign_leaves(vectors: pa.Array) -> pa.Array:
            return pa.array(tree.leaves_of(_to_matrix(vectors, dim)))

        self.rows = materialize(vectors_df.withColumn("leaf", assign_leaves("vector")))
        counts_by_leaf = dict(self.rows.groupBy("leaf").count().collect())
        self.leaf_sizes = [
            counts_by_leaf.get(leaf, 0) for leaf in range(tree.leaf_count)
        ]

    @staticmethod
    def _sample(
        rows: DataFrame, id_col: str, total_rows: int, max_rows: int
    ) -> pa.Table:
        id_hash = F.pmod(F.xxhash64(id_col), F.lit(1 << 62))
        oversampled_df = rows.filter(
            id_hash < min(2 * max_rows / max(total_rows, 1), 1) * float(1 << 62)
        )
        return oversampled_df.orderBy(id_hash).limit(max_rows).toArrow()

    def exact_neighbours(self, queries: pa.Table) -> DataFrame:
        """Find the exact neighbours of a small set of queries (``query_id``, ``vector``) in a single full scan."""
        k = self.settings.k
        dim = self.width
        tile_rows = self.settings.tile_rows

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), tile_rows):
                    yield from _IndexedRows(
                        batch.slice(start, tile_rows), dim
                    ).best_for_many(queries, k).to_batches()

        return _top_k_hits(
            _top_k_hits(
                self.rows.mapInArrow(scan_partition, _HITS_SCHEMA),
                k,
                F.pmod("vec_id", F.lit(61)),
            ),
            k,
        )

    def calibrate(self, queries_df: DataFrame) -> int:
        """Return the minimum number of leaves to probe to reach the target recall on a sample of the queries."""
        sample = self._sample(
            queries_df,
            "query_id",
            queries_df.count(),
            self.settings.calibration_queries,
        )
        true_leaves = dict(
            self.exact_neighbours(sample)
            .groupBy("query_id")
            .agg(F.collect_list("leaf"))
            .collect()
        )
        hits_by_rank = np.zeros(self.tree.leaf_count, np.int64)
        for query_id, query in zip(
            sample["query_id"].to_pylist(), _to_matrix(sample["vector"], self.width)
        ):
            leaf_ranks = np.argsort(np.fromiter(self.tree.best_bins(query), np.int32))
            np.add.at(hits_by_rank, leaf_ranks[true_leaves.get(query_id, [])], 1)
        return (
            int(
                np.searchsorted(
                    np.cumsum(hits_by_rank), self.settings.recall * hits_by_rank.sum()
                )
            )
            + 1
        )

    def _shards(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each leaf's shard id and each shard's part count. Small leaves share a shard; large ones are split."""
        leaf_sizes = np.array(self.leaf_sizes)
        max_rows = self.settings.tile_rows
        target_rows = math.ceil(
            self.size / compute_num_groups(self.rows.sparkSession, self.size, max_rows)
        )
        leaf_to_shard = (
            np.cumsum(
                run_start_mask(
                    lengths_to_offsets(leaf_sizes)[:-1]
                    // max(target_rows, max_rows // 8, 1)
                )
                | (leaf_sizes > max_rows)
            )
            - 1
        )
        return leaf_to_shard.astype(np.int32), np.maximum(
            np.bincount(leaf_to_shard, leaf_sizes) // max_rows, 1
        ).astype(np.int64)

    def _probes(
        self, queries_df: DataFrame, visits: int, leaf_to_shard: np.ndarray
    ) -> DataFrame:
        """Return one row per query and probed shard, listing the leaves to probe in that shard."""
        tree = self.tree
        leaf_sizes = self.leaf_sizes
        k = self.settings.k
        dim = self.width

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in batched(range(len(batch)), _QUERY_BATCH_SIZE):
                    chunk = batch.take(list(rows))
                    leaves_per_query = [
                        _select_leaves_to_probe(tree, query, visits, leaf_sizes, k)
                        for query in _to_matrix(chunk["vector"], dim)
                    ]
                    leaves = np.concatenate(leaves_per_query).astype(np.int32)
                    query_indices = parent_indices(
                        np.array(list(map(len, leaves_per_query)))
                    )
                    run_starts, run_lengths = find_runs(
                        query_indices, leaf_to_shard[leaves]
                    )
                    probes = [
                        leaf_to_shard[leaves[run_starts]],
                        to_list_array(leaves, run_lengths),
                    ]
                    probes = pa.StructArray.from_arrays(probes, ["shard", "leaves"])
                    yield chunk.append_column(
                        "stops",
                        to_list_array(probes, np.bincount(query_indices[run_starts])),
                    )

        schema = "query_id long, vector array<double>, stops array<struct<shard: int, leaves: array<int>>>"
        repartitioned_df = queries_df.repartition(
            compute_num_groups(queries_df.sparkSession, queries_df.count(), 1 << 16),
            "query_id",
        )
        return materialize(
            repartitioned_df.mapInArrow(route_queries, schema)
        ).selectExpr("query_id", "vector", "inline(stops)")

    def search(self, queries_df: DataFrame, visits: int | None = None) -> DataFrame:
        """See :func:`nearest_neighbours`. If ``visits`` (leaves to probe) is omitted, it is calibrated on the queries."""
        queries_df = materialize(_filter_valid_vectors(queries_df, "query_id"))
        leaf_to_shard, part_counts = self._shards()
        probes_df = self._probes(
            queries_df, visits or self.calibrate(queries_df), leaf_to_shard
        )

        # A tile pairs one part of a shard's rows with one block of the queries routed to that shard.
        blocks_by_shard = dict(
            probes_df.groupBy("shard")
            .agg(F.ceil(F.count("*") / self.settings.tile_queries))
            .collect()
        )
        block_counts = [
            blocks_by_shard.get(shard, 0) for shard in leaf_to_shard.tolist()
        ]
        layout = {
            "leaf": np.arange(len(leaf_to_shard)),
            "shard": leaf_to_shard,
            "parts": part_counts[leaf_to_shard],
            "blocks": block_counts,
        }
        # Safe to broadcast: there is one row per leaf, and the leaf count is bounded by the sample size.
        layout_df = queries_df.sparkSession.createDataFrame(pa.table(layout)).filter(
            "blocks > 0"
        )
        tiled_rows_df = self.rows.join(F.broadcast(layout_df), "leaf").selectExpr(
            "*",
            "pmod(xxhash64(vec_id), parts) AS part",
            "explode(sequence(0L, blocks - 1)) AS block",
        )
        tiled_queries_df = probes_df.join(
            F.broadcast(layout_df.drop("leaf").distinct()), "shard"
        ).selectExpr(
            "*",
            "explode(sequence(0L, parts - 1)) AS part",
            "pmod(xxhash64(query_id), blocks) AS block",
        )
        k = self.settings.k
        dim = self.width
        tile_keys = ["shard", "part", "block"]
        tiles = (
            tiled_rows_df.drop("parts", "blocks")
            .groupBy(*tile_keys)
            .cogroup(tiled_queries_df.drop("parts", "blocks").groupBy(*tile_keys))
        )
        hits_df = tiles.applyInArrow(
            lambda rows, queries: _IndexedRows(rows, dim).best_for_many(queries, k),
            _HITS_SCHEMA,
        )
        return _top_k_hits(hits_df, k).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(
    embeddings_df: DataFrame,
    queries_df: DataFrame,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find each query's approximate top ``k`` neighbours by inner product, or all candidates if there are fewer.

    Both inputs have ``vec_id`` and ``embedding``, and the row with the query's own id is excluded. Returns
    ``query_id``, ``rank`` (1-based), ``vec_id`` and the exact double-precision ``score``. Ties are broken by smallest id.
    """
    return TreeIndex(embeddings_df, settings).search(queries_df)
