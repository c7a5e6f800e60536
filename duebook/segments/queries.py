"""Predefined queries on payers. Each takes the path to the raw input folder."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from duebook.functions.sql import literal
from duebook.operators.lineage import materialize_to_parquet
from duebook.operators.parallel import run_in_parallel
from duebook.plans.book import RawBook, start_of_day
from duebook.segments import naming, segmentation
from duebook.segments.model import ZSCORES, SegmentModel, with_zscores
from duebook.segments.profiles import (
    HISTORY_COLUMNS,
    HISTORY_INPUTS,
    PROFILE_INPUTS,
    profile_payers,
    publish_profiles,
    with_profile_at_issue,
)
from duebook.sources.warehouse import Warehouse

CLUSTER_RADII = {"wide": segmentation.ANOMALY_RADIUS, "fine": 0.6}


def payer_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the segmentation view: each payer's frequency, mean amount, mean days late and largest receivable."""
    return publish_profiles(RawBook(spark, folder).profiles)


def payer_profile_at_issue(spark: SparkSession, folder: str) -> DataFrame:
    """Return each receivable with its payer's profile as of the issue date, for scoring without data leakage."""
    receivables = materialize_to_parquet(
        RawBook(spark, folder).receivables.select("id_boleto", *HISTORY_INPUTS)
    )
    return with_profile_at_issue(receivables).select(
        "id_boleto", "id_pagador", *HISTORY_COLUMNS
    )


def payer_zscores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three behaviour features, standardized over all payers."""
    return with_zscores(RawBook(spark, folder).pin("profiles").profiles).select(
        "id_pagador", *ZSCORES
    )


def payer_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact quantile thresholds used to name segments."""
    profiles = RawBook(spark, folder).pin("profiles").profiles
    thresholds = naming.compute_naming_thresholds(profiles)
    return profiles.selectExpr(
        "count(*) AS payers",
        *(
            f"double({literal(thresholds[f])}) AS {name}"
            for f, name in naming.THRESHOLD_COLUMNS.items()
        ),
    )


def payer_limits_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate segment naming thresholds for each state and for the whole portfolio."""
    return naming.approx_thresholds_by_state(
        profile_payers(RawBook(spark, folder).portfolio, "sg_uf")
    )


def payer_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each payer's DBSCAN role, flagging noise points as anomalies."""
    return segmentation.with_anomalies(payer_zscores(spark, folder)).select(
        "id_pagador", "role", "flag_anomalia"
    )


def payer_density_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster payers with DBSCAN, at the anomaly radius and at a smaller one."""
    zscores = payer_zscores(spark, folder)

    def cluster_at_radius(radius_name: str, radius: float) -> DataFrame:
        clustered_df = segmentation.payer_density(zscores, radius).with_clusters()
        return clustered_df.selectExpr(
            f"{literal(radius_name)} AS radius_name",
            "id_pagador",
            "is_core",
            "cluster_label",
        )

    return reduce(
        DataFrame.union,
        run_in_parallel(
            *(partial(cluster_at_radius, *item) for item in CLUSTER_RADII.items())
        ),
    )


def segment_summary_saved(spark: SparkSession, folder: str) -> DataFrame:
    """Return the name, size and feature means of each pretrained segment on the current portfolio."""
    book = RawBook(spark, folder).pin("profiles")
    return segmentation.describe_segments(book.profiles, book.segment_model)


def segment_refit_saved(spark: SparkSession, folder: str) -> DataFrame:
    """Refit the pretrained centres on the current payers, save them, and return each payer's old and new cluster."""
    book = RawBook(spark, folder).pin("profiles")
    model, transitions = segmentation.refit(book.profiles, book.segment_model)
    model.save(Warehouse.scratch(spark))
    return transitions
