"""Risk score drift relative to a baseline period."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from duebook.functions.sql import columns, literal
from duebook.operators.lineage import checkpoint
from duebook.operators.small import create_local_df
from duebook.risk.scoring import SCORE

BINS = 10
# Lower bound on a bin's share, to avoid log(0) for empty bins.
MIN_BIN_SHARE = 0.0001

# Scores have four decimal places, so there are at most _STEPS + 1 distinct values regardless of row count.
_STEPS = 10_000


def score_drift(scored: DataFrame, cutoff: date) -> DataFrame:
    """Compare each due month's score distribution with the baseline of receivables due before ``cutoff``.

    ``psi`` is the population stability index over the baseline's deciles, and ``ks_distance`` is the
    Kolmogorov-Smirnov statistic (the largest gap between the two CDFs). Both are exact, and null without a baseline.
    """
    group_keys = columns(
        due_month="trunc(dt_vencimento, 'month')",
        step=f"int({SCORE} * {_STEPS})",
        is_baseline=f"dt_vencimento < {literal(cutoff)}",
    )
    counts = checkpoint(scored.groupBy(*group_keys).agg(*columns(n="count(*)")))
    baseline = np.zeros(_STEPS + 1, np.int64)
    for step, n in counts.filter("is_baseline").groupBy("step").sum("n").collect():
        baseline[step] = n
    steps = np.arange(_STEPS + 1)
    cumulative = baseline.cumsum()
    total = max(int(baseline.sum()), 1)
    edges = np.searchsorted(BINS * cumulative, total * np.arange(1, BINS))
    bins = np.searchsorted(edges, steps)
    baseline_cdf = create_local_df(
        scored.sparkSession,
        zip(
            steps.tolist(),
            bins.tolist(),
            (cumulative - baseline) / total,
            cumulative / total,
            strict=True,
        ),
        "step int, bin int, baseline_below double, baseline_at_most double",
    )

    psi_terms = []
    for bin_index, share in enumerate(np.bincount(bins, baseline, BINS) / total):
        p = f"greatest(sum(if(bin = {bin_index}, n, 0)) / sum(n), {literal(MIN_BIN_SHARE)})"
        q = literal(max(share, MIN_BIN_SHARE))
        psi_terms.append(f"({p} - {q}) * ln({p} / {q})")
    # A month's CDF is flat between its observed scores, so the largest gap occurs at or just below one of them.
    cdf_gap = "greatest(abs(at_most / total - baseline_at_most), abs((at_most - n) / total - baseline_below))"
    drift_metrics = {
        "baseline_mean_score": literal(int(steps @ baseline) / (total * _STEPS))
    }
    drift_metrics |= {"psi": " + ".join(psi_terms), "ks_distance": f"max({cdf_gap})"}
    return (
        counts.groupBy("due_month", "step")
        .agg(*columns(n="sum(n)"))
        .join(broadcast(baseline_cdf), "step")
        .selectExpr(
            "*",
            "sum(n) OVER (PARTITION BY due_month ORDER BY step) AS at_most",
            "sum(n) OVER (PARTITION BY due_month) AS total",
        )
        .groupBy("due_month")
        .agg(
            *columns(
                receivables="sum(n)", mean_score=f"sum(step * n) / (sum(n) * {_STEPS})"
            ),
            *columns(
                **(
                    drift_metrics
                    if baseline.any()
                    else dict.fromkeys(drift_metrics, "double(NULL)")
                )
            ),
        )
    )
