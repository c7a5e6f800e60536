"""Canonical, length-limited Huffman codes for token ids."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from duebook.llm.workers import lengths_to_offsets

# Limits the size of the decoding table, which has 2^n entries when the longest code is n bits.
MAX_CODE_BITS = 24

_ID_BATCH_SIZE = 1 << 17


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return the optimal code length for each id, limited to ``max_bits``.

    Uses the package-merge algorithm of Larmore and Hirschberg. Unused ids get length 0. If only one id is
    used, it gets length 1. When counts are tied, the smaller id never gets the shorter code.
    """
    used_ids = np.flatnonzero(counts)
    if not 0 < max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(f"cannot code {len(used_ids)} ids in at most {max_bits} bits")
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    lengths = np.zeros(len(counts), np.uint8)
    if len(used_ids) < 2:
        lengths[used_ids] = 1
        return lengths

    levels = []
    packages = np.empty(0, np.int64)
    for _ in range(max_bits):
        weights = np.concatenate([counts[used_ids], packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(used_ids))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    n_selected = 2 * len(used_ids) - 2
    for is_leaf in reversed(levels):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class CanonicalCode:
    """Canonical Huffman code built from code lengths, with codes assigned in ascending (length, id) order.

    An encoded stream is an array of 32-bit words, packed most significant bit first.
    """

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths
        self._longest = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._ids = used_ids[np.argsort(lengths[used_ids], kind="stable")].astype(
            np.uint32
        )
        self._table_entries = 1 << (self._longest - lengths[self._ids].astype(np.int64))

    @cached_property
    def _codes(self) -> np.ndarray:
        """The code for each id, left-aligned in 64 bits."""
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._ids] = lengths_to_offsets(self._table_entries)[:-1].astype(
            np.uint64
        ) << (64 - self._longest)
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table that maps each bit string of the maximum code length to the id whose code is its prefix."""
        return np.repeat(self._ids, self._table_entries)

    def encode(self, ids: np.ndarray, block_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the encoded stream and its checkpoints, the bit offsets of each block of ``block_size`` ids."""
        lengths = self.lengths[ids]
        if not lengths.all():
            raise ValueError("an id has no code")
        words = np.zeros(int(lengths.sum(dtype=np.int64)) // 32 + 2, np.uint32)
        checkpoints = [np.empty(0, np.int64)]
        position = 0
        for start in range(0, len(ids), _ID_BATCH_SIZE):
            batch = slice(start, start + _ID_BATCH_SIZE)
            bounds = position + lengths_to_offsets(lengths[batch])
            offsets, position = bounds[:-1], bounds[-1]
            checkpoints.append(offsets[-start % block_size :: block_size].copy())
            # Pack codes that start in the same word into 64 bits, since they may overflow into the next word.
            word_idx = offsets >> 5
            group_starts = np.flatnonzero(np.diff(word_idx, prepend=-1))
            packed = np.bitwise_or.reduceat(
                self._codes[ids[batch]] >> (offsets & 31).view(np.uint64), group_starts
            )
            words[word_idx[group_starts]] |= (packed >> 32).astype(np.uint32)
            words[word_idx[group_starts] + 1] |= packed.astype(np.uint32)
        return words, np.concatenate(checkpoints)

    def decode(
        self, words: np.ndarray, checkpoints: np.ndarray, block_size: int
    ) -> np.ndarray:
        """Decode ``block_size`` ids from each checkpoint. Ids past the end of the stream are undefined.

        Blocks are independent, so each vectorized table lookup decodes one id from every block.
        """
        ids = np.empty((block_size, len(checkpoints)), np.uint32)
        offsets = checkpoints.astype(np.int64)
        for step in range(block_size):
            word_idx = offsets >> 5
            window = words.take(word_idx, mode="clip").astype(
                np.uint64
            ) << 32 | words.take(word_idx + 1, mode="clip")
            prefixes = (window << (offsets & 31).view(np.uint64)) >> (
                64 - self._longest
            )
            ids[step] = self._table.take(prefixes.view(np.int64), mode="clip")
            offsets += self.lengths[ids[step]]
        return ids.T.ravel()
