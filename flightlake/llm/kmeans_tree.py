"""A hierarchical k-means tree over unit vectors, with best-bin-first traversal.

See Muja and Lowe, "Scalable Nearest Neighbor Algorithms for High Dimensional Data", 2014.
"""

from __future__ import annotations

import heapq
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_KMEANS_PASSES = 10


@dataclass(frozen=True)
class KMeansTree:
    """The unit centroid and children of each node. Node 0 is the root; leaves have no children."""

    centres: np.ndarray
    children: list[range]

    @classmethod
    def fit(cls, vectors: np.ndarray, branching: int, leaf_size: int) -> KMeansTree:
        """Build a tree by recursively clustering unit vectors with k-means.

        A node becomes a leaf if it has at most ``leaf_size`` distinct vectors or cannot be split.
        """
        rng = np.random.default_rng(0)
        centres = [np.zeros(vectors.shape[1])]
        children = []
        queue = deque([np.unique(vectors, axis=0)])
        while queue:
            members = queue.popleft()
            clusters = _split_node(
                members, min(branching, -(-len(members) // leaf_size)), rng
            )
            children.append(range(len(centres), len(centres) + len(clusters)))
            for centre, cluster in clusters:
                centres.append(centre)
                queue.append(cluster)
        return cls(np.array(centres), children)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            if len(rows) and (children := self.children[node]):
                nearest = (vectors[rows] @ self.centres[children].T).argmax(axis=1)
                stack += [
                    (child, rows[nearest == index])
                    for index, child in enumerate(children)
                ]
        return leaves

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves, starting with those most likely to contain the query's neighbours.

        Each descent follows the nearest child and pushes its siblings onto a priority queue keyed
        by distance. The next descent starts from the closest queued branch.
        """
        distances = (-(self.centres @ query)).tolist()
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while children := self.children[node]:
                node = min(children, key=distances.__getitem__)
                for child in children:
                    if child != node:
                        heapq.heappush(queue, (distances[child], child))
            yield node


def _split_node(
    members: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Run spherical k-means and return ``(centre, members)`` for each non-empty cluster.

    Returns an empty list if there are fewer than two such clusters.
    """
    if num_clusters < 2:
        return []
    centres = members[rng.choice(len(members), num_clusters, replace=False)]
    for _ in range(_KMEANS_PASSES):
        labels = (members @ centres.T).argmax(axis=1)
        sums = (labels == np.arange(num_clusters)[:, None]) @ members
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.divide(sums, norms, out=centres, where=norms > 0)
    clusters = [
        (centres[label], members[labels == label]) for label in np.unique(labels)
    ]
    return clusters if len(clusters) > 1 else []
