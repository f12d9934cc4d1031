"""Hierarchical k-means tree over unit vectors, with best-bin-first search (Muja and Lowe, 2009)."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from emberfit.llm.vectors import row_norms

LLOYD_STEPS = 10


@dataclass(frozen=True)
class KMeansTree:
    """A tree storing the unit-length ``centres`` of each internal node's ``children``.

    The root is node 0. A child is either an internal node index or ``~leaf``. Leaves are numbered
    depth first, so leaves with nearby indices are close in space.
    """

    centres: list[np.ndarray]
    children: list[list[int]]
    leaves: int

    @classmethod
    def fit(
        cls, unit_vectors: np.ndarray, leaf_rows: float, branching: int, seed: int
    ) -> KMeansTree:
        """Recursively cluster the vectors until each leaf has about ``leaf_rows`` rows."""
        rng = np.random.default_rng(seed)
        centres, children, num_leaves = [], [], 0

        def build_node(rows: np.ndarray) -> int:
            nonlocal num_leaves
            node = len(centres)
            centres.append(
                _spherical_kmeans(
                    rows, min(branching, math.ceil(len(rows) / leaf_rows)), rng
                )
            )
            children.append([])
            non_empty, labels = np.unique_inverse(
                (rows @ centres[node].T).argmax(axis=1)
            )
            centres[node] = centres[node][non_empty]
            for cluster in range(len(centres[node])):
                members = rows[labels == cluster]
                if 1.5 * leaf_rows < len(members) < len(rows):
                    children[node].append(build_node(members))
                else:
                    children[node].append(~num_leaves)
                    num_leaves += 1
            return node

        build_node(np.unique(unit_vectors, axis=0))
        return cls(centres, children, num_leaves)

    @cached_property
    def leaf_centres(self) -> np.ndarray:
        children = np.hstack(self.children)
        return np.vstack(self.centres)[children < 0][
            np.argsort(~children[children < 0])
        ]

    def assign(self, unit_vectors: np.ndarray, node: int = 0) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest centre."""
        labels = (unit_vectors @ self.centres[node].T).argmax(axis=1)
        leaves = np.empty(len(unit_vectors), np.int64)
        for cluster in np.unique(labels):
            child = self.children[node][cluster]
            mask = labels == cluster
            leaves[mask] = (
                ~child if child < 0 else self.assign(unit_vectors[mask], child)
            )
        return leaves

    def best_bins_first(self, unit_vector: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, expanding the nearest centre seen so far.

        The first leaf is the one ``assign`` returns, which holds any duplicates of the vector.
        """
        queue, node, is_first_descent = [], 0, True
        while True:
            if node < 0:
                yield ~node
                if not queue:
                    return
                node = heapq.heappop(queue)[1]
                is_first_descent = False
                continue
            distances = (1 - self.centres[node] @ unit_vector).tolist()
            nearest, *siblings = sorted(zip(distances, self.children[node]))
            for branch in siblings:
                heapq.heappush(queue, branch)
            node = (nearest if is_first_descent else heapq.heappushpop(queue, nearest))[
                1
            ]


def _spherical_kmeans(
    unit_vectors: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run spherical k-means seeded with random rows. Empty clusters keep their previous centre."""
    centres = unit_vectors[rng.choice(len(unit_vectors), k, replace=False)]
    for _ in range(LLOYD_STEPS):
        sums = np.eye(k)[(unit_vectors @ centres.T).argmax(axis=1)].T @ unit_vectors
        norms = row_norms(sums)[:, None]
        centres = np.divide(sums, norms, out=centres, where=norms > 0)
    return centres
