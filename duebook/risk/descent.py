"""Vectorized decision tree traversal using bitmasks, with 64 rows packed into each machine word."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark import cloudpickle

# Pickle by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The number of masks doubles per level. Beyond this depth they exceed the CPU cache and per-row lookups are faster.
_MASKED_LEVELS = 7


def node_order_by_level(depth: int) -> list[np.ndarray]:
    """Return each level's node IDs in ``TreeTraversal`` order: all left children, then all right children."""
    orders = [np.array([1])]
    while len(orders) < depth:
        orders.append(np.concatenate([2 * orders[-1], 2 * orders[-1] + 1]))
    return orders[:depth]


class TreeTraversal:
    """Precomputed split results for a batch of rows, reusable across any number of trees of the given ``depth``.

    ``split_results`` are (splits, rows) matrices, true where the row goes right. Split IDs run across all matrices.
    """

    def __init__(
        self, split_results: Iterable[np.ndarray], num_rows: int, depth: int
    ) -> None:
        bits = np.concatenate([np.packbits(matrix, axis=1) for matrix in split_results])
        self._answers = np.pad(bits, [(0, 0), (0, -bits.shape[1] % 8)]).view(np.uint64)
        self._members = np.empty(
            (2 ** min(depth, _MASKED_LEVELS), self._answers.shape[1]), np.uint64
        )
        self._from_left = [
            order.argsort() for order in node_order_by_level(depth)[_MASKED_LEVELS:]
        ]
        self._starts = np.arange(len(bits)) * 8 * self._answers.shape[1]
        self._bytes = np.arange(num_rows) >> 3
        self._bits = (128 >> (np.arange(num_rows) & 7)).astype(np.uint8)
        self._rows = num_rows

    def places(self, splits: Sequence[np.ndarray]) -> np.ndarray:
        """Return each row's leaf index (left to right), given a tree's split IDs in ``node_order_by_level`` order."""
        node_indices = self._masked_places(splits[:_MASKED_LEVELS])
        result_bytes = self._answers.view(np.uint8)
        for level_splits, order in zip(splits[_MASKED_LEVELS:], self._from_left):
            offsets = self._starts[level_splits[order]].take(node_indices, mode="clip")
            offsets += self._bytes
            node_indices = node_indices.astype(
                np.min_scalar_type(2 * len(level_splits) - 1), copy=False
            )
            node_indices += node_indices
            node_indices += (
                result_bytes.take(offsets, mode="clip") & self._bits != 0
            ).view(np.uint8)
        return node_indices

    def _masked_places(self, splits: Sequence[np.ndarray]) -> np.ndarray:
        node_indices = np.zeros(self._rows, np.uint8)
        self._members[0] = 2**64 - 1
        for level, level_splits in enumerate(splits, start=1):
            left = self._members[: len(level_splits)]
            right = self._members[len(level_splits) : 2 * len(level_splits)]
            self._answers.take(level_splits, axis=0, out=right, mode="wrap")
            right &= left
            if level < len(splits):
                left ^= right
            node_indices += node_indices
            node_indices += np.unpackbits(
                np.bitwise_or.reduce(right).view(np.uint8), count=self._rows
            )
        return node_indices
