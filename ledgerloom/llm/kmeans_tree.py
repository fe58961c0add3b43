"""Hierarchical spherical k-means tree with best-bin-first traversal (Muja and Lowe, 2009)."""

import heapq
import math
from collections import deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_LLOYD_ITERATIONS = 10


class Tree(NamedTuple):
    """Array-backed tree rooted at node 0. A node's children are the nodes in ``[first_child, end_child)``."""

    centroids: np.ndarray
    first_child: np.ndarray
    end_child: np.ndarray

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            start = self.first_child[node]
            end = self.end_child[node]
            if start < end:
                leaves[rows] = start + (
                    vectors[rows] @ self.centroids[start:end].T
                ).argmax(axis=1)
                stack += [
                    (child, rows[leaves[rows] == child])
                    for child in np.unique(leaves[rows])
                ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order.

        Descend to the nearest child at each level, queue its siblings, and resume from the nearest queued branch.
        """
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while (start := self.first_child[node]) < (end := self.end_child[node]):
                distances = -(self.centroids[start:end] @ query)
                (_, node), *siblings = sorted(
                    zip(distances.tolist(), range(start, end), strict=True)
                )
                for sibling in siblings:
                    heapq.heappush(queue, sibling)
            yield node

    def grafted(self, subtrees: Mapping[int, "Tree"]) -> "Tree":
        """Return a new tree in which each given leaf is the root of its subtree. Existing node ids are preserved."""
        base_tree = Tree(self.centroids, self.first_child.copy(), self.end_child.copy())
        parts = [base_tree]
        offset = len(self.centroids) - 1
        for leaf, (centroids, first_child, end_child) in subtrees.items():
            base_tree.first_child[leaf], base_tree.end_child[leaf] = (
                offset + first_child[0],
                offset + end_child[0],
            )
            parts.append(
                Tree(centroids[1:], offset + first_child[1:], offset + end_child[1:])
            )
            offset += len(centroids) - 1
        return Tree(*map(np.concatenate, zip(*parts, strict=True)))


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to unit length, leaving zero vectors unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def fit_tree(sample: np.ndarray, branching_factor: int, leaf_size: float) -> Tree:
    """Split the sample by spherical k-means until each leaf has at most ``leaf_size`` vectors or only duplicates."""
    sample = l2_normalize(sample)
    rng = np.random.default_rng(0)
    centroids = [np.zeros(sample.shape[1])]
    child_ranges = []
    queue = deque([np.arange(len(sample))])
    while queue:
        rows, first_child = queue.popleft(), len(centroids)
        if len(rows) > leaf_size:
            child_centroids, labels = _k_means(
                sample[rows],
                min(branching_factor, math.ceil(len(rows) / leaf_size)),
                rng,
            )
            if len(nonempty_clusters := np.unique(labels)) > 1:
                centroids += list(child_centroids[nonempty_clusters])
                queue += [rows[labels == cluster] for cluster in nonempty_clusters]
        child_ranges.append((first_child, len(centroids)))
    return Tree(np.array(centroids), *np.array(child_ranges).T)


def _k_means(
    vectors: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Run spherical k-means with k-means++-style seeding, and return the centroids and each vector's cluster label."""
    seeds, distances = [], np.ones(len(vectors))
    while len(seeds) < k and distances.max() > 1e-12:
        seeds.append(vectors[rng.choice(len(vectors), p=distances / distances.sum())])
        distances = np.minimum(distances, np.maximum(1 - vectors @ seeds[-1], 0))
    centroids = np.array(seeds)
    for _ in range(_LLOYD_ITERATIONS):
        labels = (vectors @ centroids.T).argmax(axis=1)
        centroids = l2_normalize(np.eye(len(centroids))[labels].T @ vectors)
    return centroids, (vectors @ centroids.T).argmax(axis=1)
