"""Name clusters by comparing their feature means with quantiles over all payers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from duebook.functions.sql import columns, case_when, literal
from duebook.operators.quantiles import exact_quantiles
from duebook.segments.profiles import DAYS_LATE, FREQUENCY, TICKET

# The quantile over all payers that a cluster's mean must exceed, in evaluation order, and the
# corresponding segment names. The last name is the default for clusters that exceed no threshold.
THRESHOLD_QUANTILES = {TICKET: 0.9375, DAYS_LATE: 0.95, FREQUENCY: 0.80}
SEGMENT_NAMES = (
    "Cliente VIP (Ticket Alto)",
    "Perfil Devedor/Atrasado",
    "Cliente Recorrente/Fiel",
    "Cliente Padrão/Esporádico",
)
SHORT_SEGMENT_NAMES = (
    "VIP (Ticket Alto)",
    "Devedor/Atrasado",
    "Recorrente/Fiel",
    "Padrão/Esporádico",
)

THRESHOLD_COLUMNS = {
    TICKET: "limit_vip",
    DAYS_LATE: "limit_late",
    FREQUENCY: "limit_loyal",
}
MEAN_COLUMNS = {
    FREQUENCY: "mean_frequency",
    TICKET: "mean_ticket",
    DAYS_LATE: "mean_days_late",
}

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2000


def compute_naming_thresholds(profiles: DataFrame) -> dict[str, float | None]:
    """Return the exact quantile threshold for each feature."""
    return exact_quantiles(profiles, THRESHOLD_QUANTILES)


def approx_thresholds_by_state(profiles: DataFrame) -> DataFrame:
    """Approximate the thresholds per ``sg_uf`` and overall ('ALL') in a single pass, using mergeable sketches."""
    quantile_exprs = {
        THRESHOLD_COLUMNS[
            feature
        ]: f"percentile_approx(double({feature}), {quantile}, {SKETCH_ACCURACY})"
        for feature, quantile in THRESHOLD_QUANTILES.items()
    }
    return (
        profiles.rollup("sg_uf")
        .agg(*columns(payers="count(*)", **quantile_exprs))
        .fillna({"sg_uf": "ALL"})
    )


def summarize_clusters(clustered_df: DataFrame, **agg_exprs: str) -> DataFrame:
    """Compute feature means per ``nr_cluster``, weighting payers equally, plus any extra ``agg_exprs``."""
    # Cap the mean at the max, so rounding error can't push the mean of identical values above a threshold they equal.
    means = {
        name: f"least(avg({feature}), max({feature}))"
        for feature, name in MEAN_COLUMNS.items()
    }
    return clustered_df.groupBy("nr_cluster").agg(*columns(**agg_exprs, **means))


def name_clusters(
    summary: DataFrame,
    thresholds: Mapping[str, float | None],
    names: Sequence[str] = SEGMENT_NAMES,
) -> DataFrame:
    """Add the segment name ``ds_perfil`` to a cluster summary. Several clusters may get the same name."""
    conditions = (
        f"{MEAN_COLUMNS[feature]} > {literal(thresholds[feature])}"
        for feature in THRESHOLD_QUANTILES
    )
    return summary.selectExpr(
        "*", f"{case_when(dict(zip(names, conditions)), names[-1])} AS ds_perfil"
    )
