"""Backward as-of join of a large fact table to an effective-dated history table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from duebook.operators.joins import broadcast_if_small
from duebook.operators.lineage import checkpoint

# Dates outside these years are clamped to the first or last bucket. They still match, but more slowly.
_FIRST_BUCKET = 4 * 1990
_LAST_BUCKET = 4 * 2060

# For broadcast sizing, this many value columns count as one additional narrow row per range.
_VALUES_PER_ROW = 4


def _bucket(date_col: str) -> str:
    return f"least(greatest(4 * year({date_col}) + quarter({date_col}), {_FIRST_BUCKET}), {_LAST_BUCKET})"


def asof_join(
    facts_df: DataFrame, history_df: DataFrame, date_col: str, keys: Sequence[str]
) -> DataFrame:
    """Join each fact to the history row with the same ``keys`` that was effective on ``date_col``.

    ``history_df`` must have one row per key and ``valid_from`` date. Facts that predate all history
    rows for their key are kept, with nulls.

    Each history row becomes a validity range that ends where the next begins, exploded into one row
    per calendar quarter it overlaps. This allows an equi-join on key and quarter with at most one
    match per fact. Facts are neither sorted nor duplicated, and are not shuffled if the history is
    small enough to broadcast. The ranges are counted instead of relying on Spark's size estimate,
    because a shuffle would send all facts for a key and quarter to a single task.
    """
    value_cols = [
        name for name in history_df.columns if name not in (*keys, "valid_from")
    ]
    next_valid_from = (
        f"lead(valid_from) OVER (PARTITION BY {', '.join(keys)} ORDER BY valid_from)"
    )
    ranges_df = history_df.selectExpr(
        *(f"{name} AS _by_{name}" for name in keys),
        "valid_from AS _first_day",
        f"coalesce(date_sub({next_valid_from}, 1), DATE'9999-12-31') AS _last_day",
        *value_cols,
    ).selectExpr(
        "*",
        f"explode(sequence({_bucket('_first_day')}, {_bucket('_last_day')})) AS _bucket",
    )
    ranges_df = checkpoint(ranges_df)
    ranges_df = broadcast_if_small(
        ranges_df, ranges_df.count() * (1 + len(value_cols) // _VALUES_PER_ROW)
    )
    conditions = [
        *(f"{name} = _by_{name}" for name in keys),
        f"{_bucket(date_col)} = _bucket",
        f"{date_col} BETWEEN _first_day AND _last_day",
    ]
    return facts_df.join(ranges_df, expr(" AND ".join(conditions)), "left").selectExpr(
        *facts_df.columns, *value_cols
    )
