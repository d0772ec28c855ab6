"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges never grows,
and the number of steps is polylogarithmic in the length of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import join_lookup
from salesmart.storage.scratch import materialize


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``lowest`` to each edge: the minimum of its node and all of that node's neighbours."""
    min_neighbours = edges.groupBy("node").agg(
        F.least(F.min("neighbour"), "node").alias("lowest")
    )
    return join_lookup(edges, min_neighbours, "node", "inner", spread_by="neighbour")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        "neighbour > node"
    )
    return larger_neighbours.selectExpr("neighbour AS node", "lowest AS neighbour")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    return _with_min_neighbour(edges).selectExpr(
        "if(neighbour = lowest, node, neighbour) AS node", "lowest AS neighbour"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("lowest"), F.count("*").alias("degree"))
    )
    return node_stats.filter("lowest < node AND degree > 1").isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, the minimum node it is connected to.

    The minimum node of each component has no row of its own.
    """
    pairs = edge_list.toDF("a", "b").filter("a != b")
    edges = materialize(
        pairs.selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS neighbour"
        ).distinct()
    )
    while not _is_star_forest(edges):
        for step in _large_star, _small_star:
            edges = materialize(step(edges).distinct())
    return edges.withColumnRenamed("neighbour", "component")
