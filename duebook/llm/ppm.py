"""Byte-level prediction by partial matching (PPM) with a static model (escape method C, with exclusions).

An n-gram is a byte and its preceding bytes, packed into an integer with the last byte least significant.
Dropping that byte gives its context, and dropping the most significant byte gives the next lower-order n-gram.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MAX_ORDER = 6

# This byte never occurs in UTF-8, so it can safely pad the context at the start of a text.
_START_PADDING = 0xFF


def extract_ngrams(data: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Pack each byte with its ``order`` preceding bytes, without crossing the text boundaries in ``offsets``."""
    ngrams = data.astype(np.int64)
    shifted = data
    starts = offsets[offsets < len(data)]
    for lag in range(1, order + 1):
        shifted = np.roll(shifted, 1)
        shifted[starts] = _START_PADDING
        ngrams |= shifted.astype(np.int64) << 8 * lag
    return ngrams


def _truncate_ngrams(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & ((1 << 8 * (order + 1)) - 1)


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, lookup_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Search the sorted ``keys`` for ``lookup_keys`` and return a match mask and the values (0 if missing)."""
    indices = np.minimum(np.searchsorted(keys, lookup_keys), len(keys) - 1)
    is_match = keys[indices] == lookup_keys
    return is_match, np.where(is_match, values[indices], 0)


@dataclass(frozen=True)
class _TreeLevel:
    """One level of the context tree, with code lengths for each observed n-gram and each context's escape."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


class ContextTree:
    """A PPM model with contexts of 0 to ``order`` bytes, built from distinct n-grams and their counts.

    In a context followed by ``total`` bytes with ``n_symbols`` distinct values, a byte has probability
    ``count / (total + n_symbols)``. The remaining mass is the probability of escaping to the next shorter context,
    which excludes bytes seen in the longer one. Exclusion only rescales the shorter context's probabilities,
    so the correction is included in the escape cost. Below order 0, all unseen bytes are equally likely.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int) -> None:
        self._depths: list[_TreeLevel] = []
        prev_ngrams = np.arange(256)
        prev_probs = np.full(256, 1 / 256)
        for depth in range(order + 1):
            level_ngrams, ngram_indices = np.unique(
                _truncate_ngrams(ngrams, depth), return_inverse=True
            )
            level_counts = np.bincount(ngram_indices, counts)
            contexts, context_indices, n_symbols = np.unique(
                level_ngrams >> 8, return_inverse=True, return_counts=True
            )
            denominators = np.bincount(context_indices, level_counts) + n_symbols
            excluded_mass = np.bincount(
                context_indices,
                prev_probs[
                    np.searchsorted(
                        prev_ngrams, _truncate_ngrams(level_ngrams, max(depth - 1, 0))
                    )
                ],
            )
            probs = level_counts / denominators[context_indices]
            self._depths.append(
                _TreeLevel(
                    level_ngrams,
                    -np.log2(probs),
                    contexts,
                    -np.log2(n_symbols / denominators / (1 - excluded_mass)),
                )
            )
            prev_ngrams, prev_probs = level_ngrams, probs

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the exact bit cost of each n-gram's last byte given its context. Unseen contexts add no escape cost."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for depth, level in reversed(list(enumerate(self._depths))):
            lookup_keys = _truncate_ngrams(ngrams[pending], depth)
            is_match, symbol_bits = _lookup_sorted(
                level.grams, level.gram_bits, lookup_keys
            )
            bits[pending] += symbol_bits
            pending = pending[~is_match]
            bits[pending] += _lookup_sorted(
                level.contexts, level.escape_bits, lookup_keys[~is_match] >> 8
            )[1]
        bits[pending] += 8
        return bits
