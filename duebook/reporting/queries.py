"""Predefined report and dashboard queries. Each takes the raw input folder."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from duebook import tables
from duebook.defaults import UPDATE_DATE
from duebook.ledger.companies import COMPANY_VALUE_COLUMNS, with_sector
from duebook.ledger.receivables import with_payer
from duebook.operators.lineage import checkpoint, scratch_path
from duebook.operators.parallel import run_in_parallel
from duebook.plans.book import RawBook
from duebook.reporting import portfolio, trends
from duebook.reporting.arrears import roll_rates
from duebook.reporting.jobs import publish_dashboard_tables, published_totals
from duebook.segments.profiles import PROFILE_INPUTS
from duebook.sources.warehouse import Warehouse, publish_view

# Receivable columns required for the report, including scoring and segmentation.
_REPORT_INPUTS = (
    *PROFILE_INPUTS,
    "dt_emissao",
    "dt_vencimento",
    "vl_inadimplencia",
    *COMPANY_VALUE_COLUMNS,
)


def portfolio_roll_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return how much of the open portfolio was paid, stayed in its band or rolled forward after each month end."""
    book = RawBook(spark, folder)
    return roll_rates(book.receivables, book.as_of)


def dash_default_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the default rate per state for the heat map."""
    return portfolio.default_by_state(RawBook(spark, folder).portfolio)


def dash_monthly_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean days late and the default rate by due month."""
    return portfolio.monthly_lateness(RawBook(spark, folder).receivables)


def dash_ageing(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate unpaid receivables by sector and ageing band."""
    return portfolio.ageing(RawBook(spark, folder).portfolio)


def dash_payee_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Return payer concentration metrics for each payee."""
    return portfolio.payee_concentration(RawBook(spark, folder).receivables)


def dash_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the metrics for every combination of state, sector and due month."""
    metrics = portfolio.drilldown(RawBook(spark, folder).portfolio)
    return Warehouse.scratch(spark).table(tables.DRILLDOWN).replace(metrics)


def dash_distinct_payers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct total and defaulted payers per state and due month."""
    return portfolio.approx_payer_counts(RawBook(spark, folder).portfolio)


def dash_risk_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Return the portfolio's distribution across the three risk bands."""
    return portfolio.risk_bands(RawBook(spark, folder).scored)


def dash_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the volume, mean risk score, default rate and sentiment index of the whole portfolio."""
    return portfolio.key_figures(RawBook(spark, folder).scored)


def dash_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    """Return credit origination opportunities by sector and state."""
    return portfolio.opportunities(RawBook(spark, folder).scored)


def dash_payer_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return all payers ranked by risk, with their open and overdue amounts."""
    return portfolio.payer_risk(RawBook(spark, folder).scored)


def dash_payer_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each payer's alert panel data: risk score, news sentiment and the period's rates."""
    book = RawBook(spark, folder)
    return portfolio.payer_alerts(book.scored, book.timeline)


def dash_sector_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank sectors by news sentiment."""
    return trends.sector_ranking(RawBook(spark, folder).news)


def dash_trend_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sector's 50 most frequent headline terms."""
    book = RawBook(spark, folder)
    return trends.trend_terms(book.news, book.word_lists.stop)


def dash_trend_terms_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each month's most frequent headline terms."""
    book = RawBook(spark, folder)
    return trends.approx_frequent_terms(book.news, book.word_lists.stop)
