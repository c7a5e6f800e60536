"""Standard scaling by the population standard deviation (Spark ML's scaler uses the sample standard deviation)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from duebook.functions.sql import literal


def describe_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Compute each feature's null count, min, max, mean and standard deviation in a single pass.

    Returns one row per feature. Nulls are counted, then treated as 0. A constant feature gets its exact
    value as the mean, regardless of floating-point error, and a ``divisor`` of 1.
    """
    stats_exprs = []
    for name in feature_cols:
        value = f"coalesce(double({name}), 0D)"
        stats_exprs.append(
            f"struct({literal(name)} AS feature, count(*) - count({name}) AS null_count, min({value}) AS min_value,"
            f" max({value}) AS max_value, avg({value}) AS mean, stddev_pop({value}) AS deviation)"
        )
    return (
        df.selectExpr(f"inline(array({', '.join(stats_exprs)}))")
        .filter("min_value IS NOT NULL")
        .selectExpr(
            "* EXCEPT (mean, deviation)",
            "if(min_value = max_value, min_value, mean) AS mean_value",
            "if(min_value = max_value, 0, deviation) AS std_value",
            "if(min_value = max_value, 1, deviation) AS divisor",
        )
    )


@dataclass(frozen=True)
class FeatureScaler:
    """Standard scaler holding the mean and standard deviation of each feature."""

    means: Mapping[str, float]
    deviations: Mapping[str, float]

    @classmethod
    def fit(cls, df: DataFrame, feature_cols: Sequence[str]) -> FeatureScaler:
        """Fit a scaler that gives each feature zero mean and unit variance. Empty input yields an identity scaler."""
        means = dict.fromkeys(feature_cols, 0.0)
        deviations = dict.fromkeys(feature_cols, 1.0)
        for stats in describe_features(df, feature_cols).collect():
            means[stats.feature], deviations[stats.feature] = (
                stats.mean_value,
                stats.std_value,
            )
        return cls(means, deviations)

    def zscore(self, feature: str) -> str:
        """Build a SQL expression for the feature's z-score, treating nulls as 0 and a zero standard deviation as 1."""
        mean = literal(self.means[feature])
        divisor = literal(self.deviations[feature] or 1.0)
        return f"((coalesce(double({feature}), 0D) - {mean}) / {divisor})"
