"""A random projection forest that ranks its leaves for maximum inner product search."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Complete binary trees of hyperplanes. In each, node 1 is the root and node n has children 2n and 2n + 1.

    Indexed vectors are scaled by the maximum norm, ``radius``, and lifted onto the unit sphere with an extra
    coordinate (Bachrach et al., 2014). This reduces maximum inner product search to nearest neighbour search.
    """

    normals: np.ndarray
    thresholds: np.ndarray
    radius: float

    @classmethod
    def grow(
        cls, sample: np.ndarray, radius: float, n_trees: int, depth: int, seed: int
    ) -> "Forest":
        """Build a forest from a sample, splitting each node at the median along a line through two random points."""
        rng = np.random.default_rng(seed)
        points = _lift_to_unit_sphere(sample, radius)
        normals = np.zeros((n_trees, 2**depth, points.shape[1]))
        thresholds = np.zeros((n_trees, 2**depth))
        for tree in range(n_trees):
            points_by_node = {1: points}
            for node in range(1, 2**depth):
                node_points = points_by_node.pop(node)
                direction = (
                    np.subtract(*rng.choice(node_points, 2, replace=False))
                    if len(node_points) > 1
                    else 0
                )
                direction = (
                    direction
                    if np.linalg.norm(direction)
                    else rng.normal(size=points.shape[1])
                )
                normals[tree, node] = direction / np.linalg.norm(direction)
                projections = node_points @ normals[tree, node]
                thresholds[tree, node] = (
                    np.median(projections) if len(node_points) else 0
                )
                is_right = projections > thresholds[tree, node]
                points_by_node[2 * node], points_by_node[2 * node + 1] = (
                    node_points[~is_right],
                    node_points[is_right],
                )
        return cls(normals, thresholds, radius)

    @property
    def n_trees(self) -> int:
        """Number of trees, which is also the number of leaves each vector is assigned to."""
        return self.thresholds.shape[0]

    @property
    def leaves_per_tree(self) -> int:
        """Number of leaves per tree. Leaf ids are consecutive across the forest, in tree order."""
        return self.thresholds.shape[1]

    def first(self, n_trees: int) -> "Forest":
        """Return a forest of the first ``n_trees`` trees, preserving leaf ids."""
        return Forest(self.normals[:n_trees], self.thresholds[:n_trees], self.radius)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector in each tree."""
        points = _lift_to_unit_sphere(vectors, self.radius)
        leaves = []
        for tree in range(self.n_trees):
            nodes = np.ones(len(points), np.int32)
            for _ in range(self.leaves_per_tree.bit_length() - 1):
                projections = np.einsum("ij,ij->i", points, self.normals[tree, nodes])
                nodes = 2 * nodes + (projections > self.thresholds[tree, nodes])
            leaves.append(nodes + (tree - 1) * self.leaves_per_tree)
        return np.column_stack(leaves)

    def search(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-first order, using one priority queue across all trees.

        A branch's cost is the sum of the query's distances to the hyperplanes that must be crossed to reach it.
        """
        point = np.append(query / np.linalg.norm(query), 0)
        leaf_offset = self.leaves_per_tree
        queue = [(0.0, tree, 1) for tree in range(self.n_trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < leaf_offset:
                margin = float(
                    self.normals[tree, node] @ point - self.thresholds[tree, node]
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + abs(margin), tree, node ^ 1))
            yield node + (tree - 1) * leaf_offset


def _lift_to_unit_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(0, 1 - np.square(scaled).sum(axis=1)))]
    )
