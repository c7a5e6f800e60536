"""Deterministic, size-bounded stratified sampling of labelled rows for training classifiers."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame

from duebook.functions.sql import columns, map_lookup

# One model is trained per stratum, so a higher cardinality indicates that the wrong column was passed.
MAX_STRATA = 2000

# Number of hash tiers over which the fraction of rows per tier doubles.
_TIERS_PER_DOUBLING = 8


def bounded_sample(
    df: DataFrame, key: str, budget: int, weight: str = "1", stratum: str = "''"
) -> DataFrame:
    """Sample whole rows by a hash of ``key``, up to a total ``weight`` of ``budget``.

    ``key``, ``weight`` and ``stratum`` are SQL expressions. Each non-null stratum gets an equal share of the
    budget and is kept in full if it fits. Its first non-empty tier is included even if over budget, so that
    every stratum is represented. Raises ``ValueError`` if there are more than ``MAX_STRATA`` strata.

    Hashes are bucketed into a few hundred tiers of geometrically increasing width. One aggregation sums the weight
    per tier, then a filter keeps the narrowest tiers that fit the budget. Input rows are not sorted or shuffled.
    """
    tier_expr = f"int({_TIERS_PER_DOUBLING} * log2(shiftrightunsigned(xxhash64({key}), 1) + 1D))"
    strata = (
        df.select(*columns(stratum=stratum, tier=tier_expr, weight=weight))
        .filter("stratum IS NOT NULL")
        .groupBy("stratum", "tier")
        .agg(*columns(weight="sum(weight)"))
        .groupBy("stratum")
        .agg(*columns(tiers="sort_array(collect_list(struct(tier, weight)))"))
        .take(MAX_STRATA + 1)
    )
    if len(strata) > MAX_STRATA:
        raise ValueError(f"{stratum} has more than {MAX_STRATA} values")
    max_tier_by_stratum = {}
    for name, tiers in strata:
        n_within_budget = sum(
            running_total * len(strata) <= budget
            for running_total in accumulate(row.weight for row in tiers)
        )
        max_tier_by_stratum[name] = tiers[max(n_within_budget - 1, 0)].tier
    return df.filter(
        f"{tier_expr} <= {map_lookup(stratum, max_tier_by_stratum)}"
        if strata
        else "false"
    )
