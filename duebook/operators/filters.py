"""Filtering on columns that are expensive to compute."""

from __future__ import annotations

from pyspark.sql import DataFrame


def filter_computed(df: DataFrame, condition: str) -> DataFrame:
    """Filter like ``where``, but evaluate the columns in ``condition`` only once.

    Predicate pushdown inlines upstream projections into the filter, which repeats expensive work such
    as date parsing or random forest scoring. Exploding an array of zero or one elements gives the
    same result and is not pushed down.
    """
    return df.selectExpr(
        "*", f"explode(array_repeat(true, int({condition}))) AS _kept"
    ).drop("_kept")
