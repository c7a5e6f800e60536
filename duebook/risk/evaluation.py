"""Evaluate risk scores against observed outcomes."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Row

from duebook import tables
from duebook.functions.numbers import money_sum
from duebook.functions.sql import columns, literal
from duebook.operators.lineage import checkpoint, materialize_to_parquet
from duebook.operators.metrics import METRIC_COLUMNS, classification_report
from duebook.risk.forest import ForestSettings, fit_forest, holdout_scores
from duebook.risk.scoring import REASON_SEPARATOR, with_scores
from duebook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CLASS_NAMES = ("0 (Em Dia)", "1 (Inadimplente)")
REPORTS_NAME = "risk_reports"


def format_report(rows: Sequence[Row]) -> str:
    """Format the rows of a classification report as a text table."""
    lines = [f"{'':>18}{'precision':>11}{'recall':>11}{'f1-score':>11}{'support':>14}"]
    lines += [
        f"{row.line:>18}{''.join(f'{row[m]:>11.2f}' for m in METRIC_COLUMNS)}{row.support:>14}"
        for row in rows
    ]
    lines.append(f"{'accuracy':>18}{rows[0].accuracy:>33.2f}{rows[-1].support:>14}")
    return "\n".join(["Default-risk forest on held-out receivables", "", *lines, ""])


def holdout_report(
    features: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Train on 70% of the rows and return the classification report for the holdout set."""
    return checkpoint(
        classification_report(
            holdout_scores(materialize_to_parquet(features), settings), CLASS_NAMES
        )
    )


def benchmark_forest(
    warehouse: Warehouse,
    features: DataFrame,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return the ``holdout_report`` and save it to the warehouse as a text file and a confusion matrix table."""
    report = holdout_report(features, settings)
    journal = warehouse.journal(REPORTS_NAME)
    report_path = f"{journal.folder.new_subfolder()[0]}/classification_report.txt"
    journal.folder.create_text(report_path, format_report(report.collect()))
    journal.add({"file": report_path})
    log.info("wrote %s/%s", journal.folder.path, report_path)
    warehouse.table(tables.CONFUSION).replace(report)
    return report


def forecast(
    features: DataFrame,
    cutoff: date,
    as_of: date,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Score receivables due on or after ``cutoff`` with a forest trained only on those due before it.

    ``outcome`` is the default flag for receivables due before ``as_of``, and null otherwise.
    """
    features = materialize_to_parquet(features)
    train_filter = f"dt_vencimento < {literal(cutoff)}"
    scored = with_scores(
        features.filter(f"NOT {train_filter}"),
        fit_forest(features.filter(train_filter), settings),
    )
    return scored.selectExpr(
        "*", f"if(dt_vencimento < {literal(as_of)}, target, NULL) AS outcome"
    )


def reason_summary(scored: DataFrame) -> DataFrame:
    """Return receivable and payer counts, volume and default rate per risk band and individual reason."""
    reasons = f"split(trim(TRAILING '.' FROM ds_principal), {literal(re.escape(REASON_SEPARATOR))})"
    return (
        scored.selectExpr("*", f"explode({reasons}) AS reason")
        .groupBy("st_faixa_risco", "reason")
        .agg(
            *columns(
                receivables="count(*)",
                payers="count(DISTINCT id_pagador)",
                volume=money_sum("vl_nominal"),
                default_rate="avg(vl_inadimplencia)",
            )
        )
    )
