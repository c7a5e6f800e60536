"""Binary classification metrics for rows with a ``target`` (0 or 1) and a ``score``.

Scores have four decimal places. Metrics that use window functions first aggregate by score, so the
windows process at most 10,001 rows per group regardless of input size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from duebook.functions.numbers import mean_score
from duebook.functions.sql import columns, literal, struct

PREDICTED = "int(score > 0.5)"
METRIC_COLUMNS = ("precision_score", "recall_score", "f1_score")


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def accuracy(scored_df: DataFrame) -> float | None:
    """Return the fraction of correctly classified rows, or None for empty input."""
    return scored_df.selectExpr(f"avg(int({PREDICTED} = target))").collect()[0][0]


def _class_metrics(name: str, label: int) -> str:
    """Build an aggregate expression that returns one class's counts and metrics as a struct."""
    support = f"count_if(target = {label})"
    pred_count = f"count_if(predicted = {label})"
    pred_0, pred_1 = counts = [
        f"count_if(target = {label} AND predicted = {pred})" for pred in (0, 1)
    ]
    tp = counts[label]
    return (
        f"struct({literal(name)} AS line, {support} AS support, {pred_0} AS predicted_0, {pred_1} AS predicted_1,"
        f" {_safe_divide(tp, pred_count)} AS precision_score, {_safe_divide(tp, support)} AS recall_score,"
        f" {_safe_divide(f'2 * {tp}', f'{pred_count} + {support}')} AS f1_score)"
    )


def _average_metrics(name: str, weight_a: str, weight_b: str) -> str:
    """Combine the per-class structs ``a`` and ``b`` by summing counts and taking a weighted average of metrics."""
    counts = [
        f"a.{count_col} + b.{count_col} AS {count_col}"
        for count_col in ("support", "predicted_0", "predicted_1")
    ]
    total_weight = f"{weight_a} + {weight_b}"
    means = [
        f"{_safe_divide(f'a.{m} * {weight_a} + b.{m} * {weight_b}', total_weight)} AS {m}"
        for m in METRIC_COLUMNS
    ]
    return struct([f"{literal(name)} AS line", *counts, *means])


def classification_report(
    scored_df: DataFrame, class_names: Sequence[str]
) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 per class, plus macro and weighted averages."""
    metrics_df = scored_df.selectExpr("target", f"{PREDICTED} AS predicted").agg(
        *columns(
            a=_class_metrics(class_names[0], 0),
            b=_class_metrics(class_names[1], 1),
            accuracy=_safe_divide("count_if(target = predicted)", "count(*)"),
        )
    )
    macro = _average_metrics("macro avg", "1", "1")
    weighted = _average_metrics("weighted avg", "a.support", "b.support")
    return metrics_df.selectExpr(
        f"inline(array(a, b, {macro}, {weighted}))", "accuracy"
    )


def confusion_and_auc(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix and exact ROC AUC per group. Tied scores get half credit."""
    partition_clause = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    return (
        scored_df.groupBy(*group_cols, "score")
        .agg(
            *columns(positives="count_if(target = 1)", negatives="count_if(target = 0)")
        )
        .selectExpr(
            "*",
            f"sum(negatives) OVER ({partition_clause} ORDER BY score) - negatives / 2 AS outranked",
        )
        .groupBy(*group_cols)
        .agg(
            *columns(
                true_positive=f"sum(positives * {PREDICTED})",
                false_positive=f"sum(negatives * {PREDICTED})",
                false_negative=f"sum(positives * (1 - {PREDICTED}))",
                true_negative=f"sum(negatives * (1 - {PREDICTED}))",
                auc="try_divide(sum(positives * outranked), double(sum(positives)) * sum(negatives))",
            )
        )
    )


def threshold_curve(scored_df: DataFrame, amount_col: str) -> DataFrame:
    """Compute metrics and the total ``amount_col`` for rows flagged at or above each score threshold."""
    cumulative_window = "OVER (ORDER BY score DESC)"
    return (
        scored_df.groupBy("score")
        .agg(
            *columns(
                positives="count_if(target = 1)",
                negatives="count_if(target = 0)",
                volume=f"sum({amount_col})",
            )
        )
        .select(
            *columns(
                cutoff="score",
                true_positive=f"sum(positives) {cumulative_window}",
                false_positive=f"sum(negatives) {cumulative_window}",
                flagged_volume=f"cast(sum(volume) {cumulative_window} AS decimal(25,2))",
            )
        )
        .select(
            "*",
            *columns(
                recall_score="try_divide(true_positive, max(true_positive) OVER ())",
                false_alarm_rate="try_divide(false_positive, max(false_positive) OVER ())",
                precision_score="true_positive / (true_positive + false_positive)",
            ),
        )
    )


def calibration(scored_df: DataFrame) -> DataFrame:
    """Compare the mean score with the observed positive rate in ten equal-width score bins."""
    return scored_df.groupBy(
        *columns(score_from="cast(least(floor(10 * score), 9) / 10 AS decimal(2,1))")
    ).agg(
        *columns(
            cases="count(*)",
            mean_score=mean_score("score"),
            observed="avg(target)",
            brier_score="avg(pow(score - target, 2))",
        )
    )
