"""A vantage-point tree for batched nearest-neighbour search by cosine similarity.

The metric is the Euclidean distance between unit vectors, which decreases as cosine similarity increases.
The tree is stored implicitly in the vector order: a node is an index range that starts with the vantage
point, followed by the inner subtree (the nearer half) and then the outer subtree (the farther half).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Tolerances that keep floating-point error from pruning a subtree or skipping a tie.
_DISTANCE_TOLERANCE = 1e-6
_COSINE_TOLERANCE = 1e-10


def cosine_similarities(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute row-wise cosine similarity. Unlike a matrix product, this guarantees equal results for equal pairs."""
    return (a * b).sum(axis=1) / (
        np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1))
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow when squaring. Cosine similarities are unchanged."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _to_distances(similarities: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * similarities, 0))


def _split_range(start: int, stop: int) -> tuple[tuple[int, int], tuple[int, int]]:
    middle = (start + 1 + stop) // 2
    return (start + 1, middle), (middle, stop)


@dataclass(frozen=True)
class VantagePointTree:
    """Ids and vectors in tree order. ``radii`` holds the split radius at the index of each vantage point."""

    ids: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    leaf_size: int

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int
    ) -> VantagePointTree:
        """Build the tree, splitting by rank rather than value so it stays balanced even if all vectors are equal."""
        vectors = _rescale_vectors(vectors)
        unit_vectors = _units(vectors)
        order = np.argsort(ids, kind="stable")
        radii = np.zeros(len(ids))
        stack = [(0, len(ids))]
        while stack:
            start, stop = stack.pop()
            if stop - start > leaf_size:
                members = order[start:stop]
                # A vantage point at the edge of the node gives the widest spread of distances.
                vantage_index = np.argmin(
                    unit_vectors[members] @ unit_vectors[members[0]]
                )
                members[[0, vantage_index]] = members[[vantage_index, 0]]
                distances = _to_distances(
                    unit_vectors[members[1:]] @ unit_vectors[members[0]]
                )
                distance_order = np.argsort(distances, kind="stable")
                members[1:] = members[1:][distance_order]
                inner, outer = _split_range(start, stop)
                radii[start] = distances[distance_order[outer[0] - inner[0]]]
                stack += [inner, outer]
        return cls(ids[order], vectors[order], radii, leaf_size)


class KnnSearch:
    """A search for the ``k`` nearest neighbours of each query.

    Results are stored best first in ``ids`` and ``scores``, with a score of -inf for unfilled slots.
    By the triangle inequality, a query's distance to a subtree's boundary is a lower bound on its distance
    to any vector inside. The subtree is pruned if that bound, times ``relaxation``, exceeds the distance
    to the current k-th nearest neighbour. ``compared`` counts the similarities computed.
    """

    def __init__(
        self,
        tree: VantagePointTree,
        ids: np.ndarray,
        vectors: np.ndarray,
        k: int,
        relaxation: float,
    ) -> None:
        self._tree = tree
        self._tree_units = _units(tree.vectors)
        self._query_ids = ids
        self._vectors = _rescale_vectors(vectors)
        self._units = _units(self._vectors)
        self._relaxation = relaxation
        self.ids = np.zeros((len(ids), k), np.int64)
        self.scores = np.full((len(ids), k), -np.inf)
        self.compared = 0
        self._homes = np.zeros(len(ids), np.int64)
        self._go_home(0, len(tree.ids), np.arange(len(ids)))
        self._walk(0, len(tree.ids), np.arange(len(ids)), np.zeros(len(ids)))

    def _go_home(self, start: int, stop: int, queries: np.ndarray) -> None:
        """Descend greedily to each query's leaf, so the full traversal starts with a tight pruning bound."""
        if start < stop and len(queries):
            self._homes[queries] = start
            for child, margins in self._visit(start, stop, queries, queries):
                self._go_home(*child, queries[np.signbit(margins)])

    def _walk(
        self, start: int, stop: int, queries: np.ndarray, lower_bounds: np.ndarray
    ) -> None:
        """Search a subtree, pruning queries by the lower bound on their distance to it."""
        is_active = (
            lower_bounds - _DISTANCE_TOLERANCE
        ) * self._relaxation <= _to_distances(self.scores[queries, -1])
        queries = queries[is_active]
        lower_bounds = lower_bounds[is_active]
        if start < stop and len(queries):
            leaf_starts = self._homes[queries]
            for child, margins in self._visit(
                start,
                stop,
                queries,
                queries[(leaf_starts < start) | (leaf_starts >= stop)],
            ):
                self._walk(*child, queries, np.maximum(lower_bounds, margins))

    def _visit(
        self, start: int, stop: int, queries: np.ndarray, unscored_queries: np.ndarray
    ) -> list[tuple]:
        """Score the node's vantage point, or all its vectors if it is a leaf, against ``unscored_queries``.

        Return each child's range with every query's signed distance to its boundary (positive outside).
        """
        if stop - start <= self._tree.leaf_size:
            self._offer(unscored_queries, start, stop)
            return []
        self._offer(unscored_queries, start, start + 1)
        margins = (
            _to_distances(self._units[queries] @ self._tree_units[start])
            - self._tree.radii[start]
        )
        return list(zip(_split_range(start, stop), (margins, -margins), strict=True))

    def _offer(self, queries: np.ndarray, start: int, stop: int) -> None:
        """Merge a range of vectors into each query's top k. Only candidates that may qualify are scored exactly."""
        k = self.ids.shape[1]
        approx_scores = self._units[queries] @ self._tree_units[start:stop].T
        self.compared += approx_scores.size
        not_self = self._query_ids[queries, None] != self._tree.ids[start:stop]
        rows, offsets = np.nonzero(
            not_self & (approx_scores >= self.scores[queries, -1:] - _COSINE_TOLERANCE)
        )
        if not len(rows):
            return
        candidate_queries = queries[rows]
        candidate_points = start + offsets
        updated_queries = np.unique(candidate_queries)
        query_indices = np.concatenate(
            [np.repeat(updated_queries, k), candidate_queries]
        )
        ids = np.concatenate(
            [self.ids[updated_queries].ravel(), self._tree.ids[candidate_points]]
        )
        exact_scores = cosine_similarities(
            self._vectors[candidate_queries], self._tree.vectors[candidate_points]
        )
        scores = np.concatenate([self.scores[updated_queries].ravel(), exact_scores])
        order = np.lexsort((ids, -scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], updated_queries)[:, None]
            + np.arange(k)
        ]
        self.ids[updated_queries], self.scores[updated_queries] = (
            ids[top_k],
            scores[top_k],
        )
