"""Deterministic hash-based sampling.

Values are derived from a hash of the seed and the row key. Unlike ``rand`` and ``randomSplit``, they are
guaranteed to be stable across row order, partitioning and task retries.
"""

from __future__ import annotations

TEST_FRACTION = 0.3
_RESOLUTION = 1_000_000


def hash_bucket(key: str, num_buckets: int, seed: int) -> str:
    """Hash the key to a uniformly distributed bucket from 0 to ``num_buckets - 1``."""
    return f"int(pmod(xxhash64({seed}, {key}), {num_buckets}))"


def held_out(key: str, seed: int, test_fraction: float = TEST_FRACTION) -> str:
    """Check whether the key belongs to the test set."""
    return f"({hash_bucket(key, _RESOLUTION, seed)} < {round(test_fraction * _RESOLUTION)})"
