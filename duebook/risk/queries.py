"""Predefined queries on default risk. Each takes the path to the raw input folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.defaults import UPDATE_DATE
from duebook.functions.sql import literal
from duebook.ledger.receivables import with_payer
from duebook.operators import metrics
from duebook.operators.lineage import materialize_to_parquet
from duebook.operators.parallel import run_in_parallel
from duebook.operators.scaling import describe_features
from duebook.plans.book import RawBook, start_of_day
from duebook.risk import evaluation
from duebook.risk.drift import score_drift
from duebook.risk.features import (
    FEATURES,
    VIEW_COLUMNS,
    publish_features,
    with_features,
)
from duebook.risk.logistic import odds_ratios
from duebook.risk.scoring import SCORE, SCORE_COLUMNS
from duebook.sources.warehouse import Warehouse

# The forecast model is trained on receivables due before this date.
FORECAST_CUTOFF = date(2025, 7, 1)


def _scored_receivables(book: RawBook) -> DataFrame:
    return book.scored.withColumnRenamed(SCORE, "score")


def _matured_receivables(book: RawBook) -> DataFrame:
    return _scored_receivables(book).filter(f"dt_vencimento < {literal(book.as_of)}")


def risk_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training view: receivables with company data, point-in-time indicators and sector news sentiment."""
    return publish_features(RawBook(spark, folder).features)


def risk_feature_scaling(spark: SparkSession, folder: str) -> DataFrame:
    """Return the null count, range and standardization statistics of each model feature."""
    return describe_features(RawBook(spark, folder).features, FEATURES)


def risk_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Train a forest and return its confusion matrix and classification report on held-out receivables."""
    features_df = RawBook(spark, folder).features.selectExpr(*VIEW_COLUMNS)
    return evaluation.benchmark_forest(Warehouse.scratch(spark), features_df)


def risk_forecast_open(spark: SparkSession, folder: str) -> DataFrame:
    """Score post-cutoff and still-open receivables with a forest trained only on earlier due dates."""
    book = RawBook(spark, folder)
    features_df = book.features.selectExpr(*VIEW_COLUMNS, "dt_vencimento")
    forecast = evaluation.forecast(features_df, FORECAST_CUTOFF, book.as_of)
    return forecast.select(
        "id_boleto", "dt_vencimento", "outcome", SCORE, "st_faixa_risco"
    )


def risk_logistic_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a logistic regression and return each feature's coefficient and odds ratio."""
    return odds_ratios(
        materialize_to_parquet(
            RawBook(spark, folder).features.selectExpr(*FEATURES, "target")
        )
    )


def risk_report_saved(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pretrained forest's confusion matrix and classification report on the whole portfolio."""
    return metrics.classification_report(
        _scored_receivables(RawBook(spark, folder)), evaluation.CLASS_NAMES
    )


def risk_confusion_by_sector(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pretrained forest's confusion matrix and AUC by sector and state, on matured receivables."""
    return metrics.confusion_and_auc(
        _matured_receivables(RawBook(spark, folder)), ["ds_setor", "sg_uf"]
    )


def risk_threshold_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return true positives, false positives and flagged volume at each score threshold, on matured receivables."""
    return metrics.threshold_curve(
        _matured_receivables(RawBook(spark, folder)), "vl_nominal"
    )


def risk_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the mean score with the default rate in ten equal-width score bins, on matured receivables."""
    calibration_df = metrics.calibration(_matured_receivables(RawBook(spark, folder)))
    return calibration_df.withColumnsRenamed(
        {"cases": "receivables", "observed": "default_rate"}
    )


def risk_score_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pretrained forest's score drift per due month, relative to the training period."""
    return score_drift(RawBook(spark, folder).scored, FORECAST_CUTOFF)


def risk_score_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each receivable's score and feature contributions from the pretrained forest."""
    book = RawBook(spark, folder)
    contribution_cols = (
        f"from_{name}"
        for name in sorted(FEATURES, key=lambda name: name == "vl_setor_macro")
    )
    return book.forest.with_contributions(book.scored).select(
        "id_boleto", SCORE, "base_score", *contribution_cols
    )


def risk_reason_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the frequency and payment outcomes of each reason per risk band."""
    return evaluation.reason_summary(RawBook(spark, folder).scored)
