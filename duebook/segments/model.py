"""The segmentation model: a scaler for the three behaviour features, and four k-means centres."""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame

from duebook import tables
from duebook.defaults import SEED
from duebook.functions.sql import is_in
from duebook.operators.kmeans import Centres, fit_centres, nearest_centre
from duebook.operators.scaling import FeatureScaler
from duebook.operators.small import collect_bounded, create_local_df
from duebook.operators.validation import require_columns
from duebook.segments.profiles import BEHAVIOUR
from duebook.sources.warehouse import StagedWrite, Warehouse

ZSCORES = ("z_frequency", "z_ticket", "z_late")
CLUSTERS = 4
STARTS = 10


def with_zscores(profiles: DataFrame, scaler: FeatureScaler | None = None) -> DataFrame:
    """Add the standardized features, fitting a scaler on ``profiles`` if none is given."""
    scaler = scaler or FeatureScaler.fit(profiles, BEHAVIOUR)
    return profiles.selectExpr(
        "*", *(f"{scaler.zscore(f)} AS {name}" for f, name in zip(BEHAVIOUR, ZSCORES))
    )


@dataclass(frozen=True)
class SegmentModel:
    scaling: FeatureScaler
    centres: Centres

    @classmethod
    def fit(cls, profiles: DataFrame, seed: int = SEED) -> SegmentModel:
        """Fit k-means, keeping the best of ten runs. ``profiles`` is scanned several times and must not be empty."""
        scaler = FeatureScaler.fit(profiles, BEHAVIOUR)
        zscores = with_zscores(profiles, scaler)
        return cls(
            scaler, fit_centres(zscores, "id_pagador", ZSCORES, CLUSTERS, STARTS, seed)
        )

    @classmethod
    def from_table(cls, model_df: DataFrame) -> SegmentModel:
        """Load a pretrained model from a table with one row per feature."""
        arrow_table = collect_bounded(
            model_df.filter(is_in("feature", BEHAVIOUR)),
            len(BEHAVIOUR),
            "the segment model",
        )
        rows = {row["feature"]: row for row in arrow_table.to_pylist()}
        require_columns(rows, BEHAVIOUR, "the segment model")
        scaler = FeatureScaler(
            {f: rows[f]["mean_value"] for f in BEHAVIOUR},
            {f: rows[f]["std_value"] for f in BEHAVIOUR},
        )
        return cls(
            scaler,
            [[rows[f][f"centre_{k}"] for f in BEHAVIOUR] for k in range(CLUSTERS)],
        )

    @classmethod
    def load(cls, warehouse: Warehouse) -> SegmentModel | None:
        """Load the latest saved model, or return None if there is none."""
        table = warehouse.table(tables.SEGMENT_MODEL)
        if not table.exists():
            return None
        rows = sorted(
            table.read().collect(), key=lambda row: BEHAVIOUR.index(row.feature)
        )
        _, means, stddevs, coordinates = zip(*rows)
        scaler = FeatureScaler(
            dict(zip(BEHAVIOUR, means)), dict(zip(BEHAVIOUR, stddevs))
        )
        return cls(scaler, [list(centre) for centre in zip(*coordinates)])

    def draft(self, warehouse: Warehouse) -> StagedWrite:
        """Stage the model as one row per feature, without publishing it."""
        means, stddevs = astuple(self.scaling)
        rows = [
            (f, means[f], stddevs[f], list(coordinates))
            for f, coordinates in zip(BEHAVIOUR, zip(*self.centres))
        ]
        table = warehouse.table(tables.SEGMENT_MODEL)
        return table.draft(create_local_df(warehouse.spark, rows, table.spec.schema))

    def save(self, warehouse: Warehouse) -> None:
        """Write and publish the model for use by later runs."""
        self.draft(warehouse).publish()

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add the z-scores and ``nr_cluster``, the index of the nearest centre."""
        zscores = with_zscores(profiles, self.scaling)
        return zscores.selectExpr(
            "*", f"{nearest_centre(ZSCORES, self.centres)} AS nr_cluster"
        )
