"""Hierarchical k-means tree with best-bin-first search.

Based on Muja and Lowe, "Scalable Nearest Neighbor Algorithms for High Dimensional Data" (TPAMI 2014), with branches
ranked by the estimated maximum inner product of their points with the query.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np

BRANCHING_FACTOR = 16

_LLOYD_ITERATIONS = 10
# A branch's priority is the inner product with its centroid plus this many standard deviations of its points.
_EXPLORATION_FACTOR = 4.0


def _assign_clusters(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)


def _fit_kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit up to ``num_clusters`` centroids, dropping empty clusters."""
    centroids = points[rng.choice(len(points), num_clusters, replace=False)]
    for _ in range(_LLOYD_ITERATIONS):
        labels = _assign_clusters(points, centroids)
        centroids = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in np.unique(labels)]
        )
    return centroids[np.unique(_assign_clusters(points, centroids))]


class KMeansTree:
    """A k-means tree built by recursively splitting a sample until each leaf has at most ``leaf_size`` points.

    Leaves are numbered depth-first, so leaves with adjacent ids are spatially close. A node id is either the index of
    an internal node or the bitwise complement of a leaf id.
    """

    def __init__(
        self,
        sample: np.ndarray,
        leaf_size: int,
        branching_factor: int = BRANCHING_FACTOR,
        seed: int = 0,
    ):
        self.leaf_count = 0
        self._nodes: list[tuple[np.ndarray, np.ndarray, list[int]]] = []
        self._root = self._grow(
            sample, leaf_size, branching_factor, np.random.default_rng(seed)
        )

    def _grow(
        self,
        points: np.ndarray,
        leaf_size: int,
        branching_factor: int,
        rng: np.random.Generator,
    ) -> int:
        num_clusters = min(branching_factor, math.ceil(len(points) / leaf_size))
        centroids = _fit_kmeans(points, num_clusters, rng) if num_clusters > 1 else ()
        if len(centroids) < 2:
            self.leaf_count += 1
            return ~(self.leaf_count - 1)
        labels = _assign_clusters(points, centroids)
        squared_errors = ((points - centroids[labels]) ** 2).mean(axis=1)
        # Small clusters underestimate their variance, so shrink each estimate towards that of the parent node.
        pooled_errors = (
            np.bincount(labels, squared_errors) + 2 * points.var(axis=0).mean()
        )
        std_devs = np.sqrt(pooled_errors / (np.bincount(labels) + 1))
        children = [
            self._grow(points[labels == cluster], leaf_size, branching_factor, rng)
            for cluster in range(len(centroids))
        ]
        # Internal nodes get extra margin for their best sub-cluster, so they are expanded before comparable leaves.
        margins = (
            _EXPLORATION_FACTOR * std_devs * np.where(np.array(children) < 0, 1, 1.25)
        )
        self._nodes.append((centroids, margins, children))
        return len(self._nodes) - 1

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by following the nearest centroid at every level."""
        leaves = np.empty(len(points), np.int32)
        stack = [(self._root, np.arange(len(points)))]
        while stack:
            node_id, indices = stack.pop()
            if node_id < 0:
                leaves[indices] = ~node_id
            else:
                centroids, _, children = self._nodes[node_id]
                labels = _assign_clusters(points[indices], centroids)
                stack += [
                    (children[cluster], indices[labels == cluster])
                    for cluster in np.unique(labels)
                ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-bin-first order, expanding nodes lazily from a priority queue."""
        query_norm = np.linalg.norm(query)
        queue = [(0.0, self._root)]
        while queue:
            _, node_id = heapq.heappop(queue)
            if node_id < 0:
                yield ~node_id
            else:
                centroids, margins, children = self._nodes[node_id]
                for entry in zip(
                    (-(centroids @ query + query_norm * margins)).tolist(), children
                ):
                    heapq.heappush(queue, entry)
