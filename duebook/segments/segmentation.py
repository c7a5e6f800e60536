"""Payer segmentation and anomaly detection. All functions scan ``profiles`` several times."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from duebook.functions.numbers import money_sum
from duebook.functions.sql import literal
from duebook.operators.density import DensityGrid
from duebook.operators.kmeans import nearest_centre, refine_centres
from duebook.operators.parallel import run_in_parallel
from duebook.segments.model import ZSCORES, SegmentModel
from duebook.segments.naming import (
    MEAN_COLUMNS,
    SEGMENT_NAMES,
    SHORT_SEGMENT_NAMES,
    name_clusters,
    compute_naming_thresholds,
    summarize_clusters,
)
from duebook.segments.profiles import FREQUENCY

# DBSCAN parameters: the neighbourhood radius in z-score space, and the minimum neighbour count for a core point.
ANOMALY_RADIUS = 6.0
MIN_NEIGHBOURS = 15
ANOMALY_SUFFIX = " [ALERTA ANOMALIA]"


def payer_density(zscores: DataFrame, radius: float = ANOMALY_RADIUS) -> DensityGrid:
    return DensityGrid(zscores, "id_pagador", ZSCORES, radius, MIN_NEIGHBOURS)


def with_anomalies(zscores: DataFrame) -> DataFrame:
    """Add the DBSCAN ``role``, and ``flag_anomalia`` to mark noise points."""
    return (
        payer_density(zscores)
        .with_roles()
        .selectExpr("*", "int(role = 'noise') AS flag_anomalia")
    )


def _cluster_names(clustered_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return a lookup of segment names, one row per cluster, with a broadcast hint."""
    segments_df = name_clusters(
        summarize_clusters(clustered_df), compute_naming_thresholds(clustered_df), names
    )
    return broadcast(segments_df.select("nr_cluster", "ds_perfil"))


def segment_payers(profiles: DataFrame, model: SegmentModel) -> DataFrame:
    """Return each payer's cluster, anomaly flag and segment name."""
    clustered_df = model.assign(profiles)
    flagged_df, names_df = run_in_parallel(
        lambda: with_anomalies(clustered_df),
        lambda: _cluster_names(clustered_df, SEGMENT_NAMES),
    )
    return flagged_df.join(names_df, "nr_cluster").selectExpr(
        "id_pagador",
        "nr_cluster",
        f"ds_perfil || if(flag_anomalia = 1, {literal(ANOMALY_SUFFIX)}, '') AS ds_perfil",
        "flag_anomalia",
    )


def describe_segments(profiles: DataFrame, model: SegmentModel) -> DataFrame:
    """Return each cluster's name, size and feature means."""
    size_exprs = {
        "payers": "count(*)",
        "receivables": f"sum({FREQUENCY})",
        "volume": money_sum("volume"),
    }
    segments_df = name_clusters(
        summarize_clusters(model.assign(profiles), **size_exprs),
        compute_naming_thresholds(profiles),
    )
    return segments_df.selectExpr(
        "nr_cluster", "ds_perfil", *size_exprs, *MEAN_COLUMNS.values()
    )


def project_payers_pca(profiles: DataFrame, model: SegmentModel) -> DataFrame:
    """Project payer z-scores onto the first two principal components, including the z-scores and short segment name."""
    clustered_df = model.assign(profiles)
    covariance_df = clustered_df.selectExpr(
        *(f"coalesce(covar_pop({a}, {b}), 0)" for a in ZSCORES for b in ZSCORES)
    )
    covariance, names_df = run_in_parallel(
        covariance_df.collect, lambda: _cluster_names(clustered_df, SHORT_SEGMENT_NAMES)
    )
    components = np.linalg.eigh(
        np.reshape(covariance, (len(ZSCORES), len(ZSCORES)))
    ).eigenvectors.T[::-1]
    c1, c2 = (
        " + ".join(f"{literal(weight)} * {z}" for weight, z in zip(component, ZSCORES))
        for component in components[:2]
    )
    return clustered_df.join(names_df, "nr_cluster").selectExpr(
        "id_pagador",
        f"{c1} AS c1",
        f"{c2} AS c2",
        "nr_cluster",
        "ds_perfil AS perfil",
        *ZSCORES,
    )


def refit(profiles: DataFrame, model: SegmentModel) -> tuple[SegmentModel, DataFrame]:
    """Warm-start k-means on ``profiles`` from the model's centres, keeping the scaler and the cluster IDs.

    Returns the updated model, and each payer's old and new cluster with the new cluster's feature means.
    """
    old_assignments = model.assign(profiles).withColumnRenamed(
        "nr_cluster", "old_cluster"
    )
    assignment_centres, updated_centres = refine_centres(
        old_assignments, ZSCORES, model.centres
    )
    new_assignments = old_assignments.selectExpr(
        "*", f"{nearest_centre(ZSCORES, assignment_centres)} AS nr_cluster"
    )
    transitions = new_assignments.join(
        broadcast(summarize_clusters(new_assignments)), "nr_cluster"
    ).selectExpr(
        "id_pagador", "old_cluster", "nr_cluster AS new_cluster", *MEAN_COLUMNS.values()
    )
    return replace(model, centres=updated_centres), transitions
