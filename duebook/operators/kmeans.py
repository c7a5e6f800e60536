"""K-means clustering on DataFrames with one column per feature."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from duebook.functions.sql import columns, literal
from duebook.operators.lineage import cached
from duebook.operators.parallel import run_in_parallel
from duebook.operators.training import TrainingParallelism

Centres = list[list[float]]

MAX_ITERATIONS = 300

# A run has converged when no centre moves further than this, in standard deviations.
TOLERANCE = 1e-3


def _nearest_centre_expr(feature_cols: Sequence[str], centres_expr: str, k: int) -> str:
    def squared_distance(cluster_id: int) -> str:
        return " + ".join(
            f"pow({name} - {centres_expr}[{cluster_id}][{i}], 2)"
            for i, name in enumerate(feature_cols)
        )

    distances = f"array({', '.join(map(squared_distance, range(k)))})"
    return f"int(array_position({distances}, array_min({distances})) - 1)"


def nearest_centre(feature_cols: Sequence[str], centres: Centres) -> str:
    """Build a SQL expression for the zero-based index of the nearest centre. Ties go to the lowest index."""
    return _nearest_centre_expr(feature_cols, literal(centres), len(centres))


def fit_centres(
    df: DataFrame, key: str, feature_cols: Sequence[str], k: int, n_init: int, seed: int
) -> Centres:
    """Run k-means ``n_init`` times and return the sorted centres of the run with the lowest squared error.

    If there are at most ``k`` distinct points, those points are returned as the centres.
    """
    distinct_points = df.select(*feature_cols).distinct().take(k + 1)
    if len(distinct_points) <= k:
        return sorted(map(list, distinct_points))
    parallelism = TrainingParallelism.of(
        df.count(), df.sparkSession.sparkContext.defaultParallelism
    )
    vectors_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(parallelism.arrange(df, key))
    with cached(vectors_df.select("features")) as features_df:
        features_df.count()
        estimators = (
            KMeans(k=k, seed=seed + i, maxIter=MAX_ITERATIONS, tol=TOLERANCE)
            for i in range(n_init)
        )
        fit_actions = (partial(estimator.fit, features_df) for estimator in estimators)
        models = run_in_parallel(*fit_actions, at_once=parallelism.fits_at_once)
        best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centre.tolist() for centre in best_model.clusterCenters())


def refine_centres(
    df: DataFrame,
    feature_cols: Sequence[str],
    centres: Centres,
    max_iterations: int = MAX_ITERATIONS,
) -> tuple[Centres, Centres]:
    """Run Lloyd's algorithm from ``centres`` until no point changes cluster or ``max_iterations`` is reached.

    Spark ML does not support custom initial centres. Returns the centres used for the last assignment
    and the centres recomputed from it. Empty clusters keep their centre. ``df`` is scanned once per iteration.
    """
    prev_centres = centres
    for iteration in range(max_iterations):
        # Pass the centres as generated rows instead of constants so every iteration reuses the compiled code.
        assigned_df = df.selectExpr(
            *feature_cols,
            f"inline(array(struct({literal(centres)} AS _now, {literal(prev_centres)} AS _before)))",
        ).selectExpr(
            *feature_cols,
            f"{_nearest_centre_expr(feature_cols, '_now', len(centres))} AS cluster",
            f"{_nearest_centre_expr(feature_cols, '_before', len(centres))} AS former",
        )
        mean_expr = f"array({', '.join(f'avg({name})' for name in feature_cols)})"
        stats = (
            assigned_df.groupBy("cluster")
            .agg(*columns(mean=mean_expr, gained="any(cluster <> former)"))
            .collect()
        )
        means = {row.cluster: row.mean for row in stats}
        prev_centres, centres = centres, [
            means.get(cluster_id, centre) for cluster_id, centre in enumerate(centres)
        ]
        if iteration and not any(row.gained for row in stats):
            break
    return prev_centres, centres
