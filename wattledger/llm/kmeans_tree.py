"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2014)."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

_LLOYD_ITERATIONS = 10


@dataclass(frozen=True)
class Node:
    """An internal node with its `children` (nodes or leaf ids) and their centroids (`centres`).

    `reaches` holds each child's radius: how far its furthest member is expected to lie beyond its
    centroid in any one direction. Adding it makes scores of large and small subtrees comparable.
    """

    centres: np.ndarray
    reaches: np.ndarray
    children: tuple["Node | int", ...]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the id of the leaf that each vector belongs to."""
        assignments = _nearest_centroids(vectors, self.centres)
        leaf_ids = np.empty(len(vectors), np.int32)
        for cluster_id in np.unique(assignments):
            child = self.children[cluster_id]
            mask = assignments == cluster_id
            leaf_ids[mask] = (
                child if isinstance(child, int) else child.leaves_of(vectors[mask])
            )
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids best-first, by estimated inner product with unit vector `query`."""
        queue, tie_breaker = [(0.0, 0, self)], count(1)
        while queue:
            node = heapq.heappop(queue)[2]
            if isinstance(node, int):
                yield node
                continue
            priorities = -(node.centres @ query + node.reaches)
            for entry in zip(priorities.tolist(), tie_breaker, node.children):
                heapq.heappush(queue, entry)


def fit_tree(sample: np.ndarray, branching_factor: int, leaf_size: int) -> Node:
    """Split `sample` into leaves of at most `leaf_size` distinct rows, numbered from 0."""
    rng, leaf_ids = np.random.default_rng(0), count()

    def build_node(rows: np.ndarray) -> Node:
        centroids = _kmeans(
            rows, min(branching_factor, -(-2 * len(rows) // leaf_size)), rng
        )
        assignments = _nearest_centroids(rows, centroids)
        cluster_ids = np.unique(assignments)
        clusters = [rows[assignments == cluster_id] for cluster_id in cluster_ids]
        radii = [
            _estimate_radius(cluster, centroid)
            for cluster, centroid in zip(clusters, centroids[cluster_ids])
        ]
        children = [
            (
                build_node(cluster)
                if leaf_size < len(cluster) < len(rows)
                else next(leaf_ids)
            )
            for cluster in clusters
        ]
        return Node(centroids[cluster_ids], np.array(radii), tuple(children))

    return build_node(np.unique(sample, axis=0))


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (2 * vectors @ centroids.T - (centroids**2).sum(axis=1)).argmax(axis=1)


def _kmeans(rows: np.ndarray, n_clusters: int, rng: np.random.Generator) -> np.ndarray:
    centroids = rows[rng.permutation(len(rows))[:n_clusters]]
    for _ in range(_LLOYD_ITERATIONS):
        assignments = _nearest_centroids(rows, centroids)
        centroids = np.array(
            [rows[assignments == i].mean(axis=0) for i in np.unique(assignments)]
        )
    return centroids


def _estimate_radius(members: np.ndarray, centroid: np.ndarray) -> float:
    """Estimate the radius in one direction as the expected max of `len(members)` normal samples."""
    return float(np.sqrt(((members - centroid) ** 2).mean() * 2 * np.log(len(members))))
