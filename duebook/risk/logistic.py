"""Logistic regression on standardized features, as an interpretable complement to the forest model."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from duebook.functions.sql import columns
from duebook.operators.parallel import run_in_parallel
from duebook.operators.scaling import FeatureScaler
from duebook.operators.small import create_local_df
from duebook.operators.training import balanced_weight, class_counts
from duebook.risk.features import available_features

# L2 regularization strength: the weight of the sum of squared coefficients in the loss.
PENALTY = 0.0005


def odds_ratios(df: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Fit the model and return each feature's odds ratio of default per standard deviation, plus the intercept.

    Class weights are balanced. The result is empty unless both classes are present. ``df`` is scanned several times.
    """
    features = available_features(df)
    label_counts, scaler = run_in_parallel(
        lambda: class_counts(df, "target"), lambda: FeatureScaler.fit(df, features)
    )
    terms = []
    if len(label_counts) == 2:
        train_df = df.select(
            array_to_vector(
                expr(f"array({', '.join(map(scaler.zscore, features))})")
            ).alias("features"),
            *columns(label="target", weight=balanced_weight("target", label_counts)),
        )
        # Spark ML scales the L2 term by 1/2, so double the penalty to compensate.
        estimator = LogisticRegression(
            regParam=2 * penalty,
            standardization=False,
            weightCol="weight",
            maxIter=500,
            tol=1e-8,
        )
        model = estimator.fit(train_df)
        terms = [
            *zip(features, model.coefficients.toArray().tolist()),
            ("intercept", model.intercept),
        ]
    coefficients = create_local_df(
        df.sparkSession, terms, "term string, coefficient double"
    )
    return coefficients.selectExpr("*", "exp(coefficient) AS odds_ratio")
