"""Join helpers that handle data skew caused by hot keys."""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc

from duebook.defaults import SEED
from duebook.functions.sql import is_in
from duebook.session import SHUFFLE_SETTING

# Tens of megabytes for narrow rows (an ID and a few short values).
MAX_BROADCAST_ROWS = 500_000

# Approximate row count at which a key is hot. Only the most frequent hot keys are salted; AQE handles the rest.
HOT_KEY_ROWS = 100_000
_MAX_HOT_KEYS = 200
_SAMPLE_FRACTION = 0.001
_SALT_BUCKETS = 512

_SKEW_SETTINGS = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")


def fits_broadcast(row_count: int) -> bool:
    """Check whether a narrow lookup table with ``row_count`` rows is small enough to broadcast."""
    return row_count <= MAX_BROADCAST_ROWS


def broadcast_if_small(lookup_df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow lookup table if its upper bound ``max_rows`` is within the broadcast limit.

    Without the hint, Spark only learns a derived lookup's size after it has shuffled the other side.
    """
    return broadcast(lookup_df) if fits_broadcast(max_rows) else lookup_df


def shuffle_hash_if_large(lookup_df: DataFrame, max_rows: int) -> DataFrame:
    """Add a shuffle hash hint to a narrow lookup of up to ``max_rows`` distinct keys if it is too large to broadcast.

    This streams the fact table instead of sorting it. A hash table cannot spill, so the hint is only
    added if the lookup's rows per shuffle partition are within the broadcast limit.
    """
    partition_rows = max_rows // int(lookup_df.sparkSession.conf.get(SHUFFLE_SETTING))
    return (
        lookup_df.hint("shuffle_hash")
        if fits_broadcast(partition_rows) and not fits_broadcast(max_rows)
        else lookup_df
    )


def lookup_join(
    facts_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``facts_df``, which may have hot keys, to a ``lookup_df`` of any size.

    Adaptive query execution (AQE) broadcasts the lookup if it is small at runtime, and otherwise splits
    skewed fact partitions across tasks. It only splits them when both sides are shuffled specifically
    for this join and no downstream step reuses the partitioning, which rules out a lookup produced
    directly by ``groupBy(keys)``. Adding a hash of the keys as an extra join key gives the join its
    own partitioning, so the skew join optimization is always allowed.
    """
    if not all(
        facts_df.sparkSession.conf.get(setting) == "true" for setting in _SKEW_SETTINGS
    ):
        warnings.warn(
            f"hot keys are only split if {' and '.join(_SKEW_SETTINGS)} are on",
            stacklevel=2,
        )
    key_hash = f"hash({', '.join(keys)}) AS _key_hash"
    joined_df = facts_df.selectExpr("*", key_hash).join(
        lookup_df.selectExpr("*", key_hash), ["_key_hash", *keys], how
    )
    return joined_df.drop("_key_hash")


def detect_hot_keys(facts_df: DataFrame, key: str) -> list[int]:
    """Sample for hot keys and return their hashes for ``salted_join``. They affect load balance, never join results."""
    counts_df = (
        facts_df.select(key)
        .sample(_SAMPLE_FRACTION, SEED)
        .groupBy(F.hash(key).alias("hashed"))
        .count()
    )
    hot_keys_df = counts_df.filter(
        f"count >= {HOT_KEY_ROWS * _SAMPLE_FRACTION}"
    ).orderBy(desc("count"), "hashed")
    return [row.hashed for row in hot_keys_df.take(_MAX_HOT_KEYS)]


def salted_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot_key_hashes: Sequence[int],
    salt_col: str,
    how: str = "inner",
) -> DataFrame:
    """Run a ``lookup_join``, salting hot keys with a hash of ``salt_col`` to distribute their rows across tasks.

    AQE only splits partitions of hundreds of compressed megabytes, which take gigabytes to sort.
    Here the lookup rows for each hot key are replicated once per salt bucket.
    """
    if not hot_key_hashes:
        return lookup_join(facts_df, lookup_df, [key], how)
    bucket_count = f"if({is_in(f'hash({key})', hot_key_hashes)}, {_SALT_BUCKETS}, 1)"
    salted_df = facts_df.selectExpr(
        "*", f"int(pmod(xxhash64({salt_col}), {bucket_count})) AS _slice"
    )
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {bucket_count} - 1)) AS _slice"
    )
    return lookup_join(salted_df, replicated_df, [key, "_slice"], how).drop("_slice")
