"""Predefined economic indicator queries. Each takes the raw input folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from duebook import tables
from duebook.functions.sql import literal
from duebook.macro import lookups
from duebook.macro.indicators import (
    aggregate_monthly_selic,
    parse_responses,
    get_indicators_by_run,
)
from duebook.macro.responses import (
    failed_responses,
    parse_bank_series,
    parse_statistics,
)
from duebook.operators.lineage import checkpoint
from duebook.operators.small import collect_bounded
from duebook.plans.book import RawBook
from duebook.sources.raw import RawInputs
from duebook.sources.warehouse import Warehouse

MAX_REPLAYED_RUNS = 100_000


def _read_responses(spark: SparkSession, folder: str) -> DataFrame:
    return RawInputs(spark, folder).read("macro_responses")


def _collect_run_times(responses: DataFrame) -> list[str]:
    """Return the sorted start times of the collection runs as SQL literals."""
    runs = collect_bounded(
        responses.select("run_at").distinct(),
        MAX_REPLAYED_RUNS,
        "the list of collection runs",
    )
    return [literal(run_at) for run_at in sorted(runs["run_at"].to_pylist())]


def _parse_service(
    responses: DataFrame, api: str, parser: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    parsed_df = checkpoint(parser(responses))
    failed_df = failed_responses(responses.filter(f"api = {literal(api)}"), parsed_df)
    Warehouse.scratch(responses.sparkSession).table(tables.FAILED_RESPONSES).replace(
        failed_df
    )
    return parsed_df


def bank_series_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Parse central bank responses into dated rows, recording those that yield none in ``FAILED_RESPONSES``."""
    return _parse_service(_read_responses(spark, folder), "bank", parse_bank_series)


def statistics_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Parse statistics office responses into rows by state and month.

    Responses that yield no rows are recorded in ``FAILED_RESPONSES``.
    """
    return _parse_service(
        _read_responses(spark, folder), "statistics", parse_statistics
    )


def selic_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly means of the daily policy rate, including months without data."""
    return aggregate_monthly_selic(parse_bank_series(_read_responses(spark, folder)))


def asof_national_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the four national indicators and their reference dates as of each receivable's due date."""
    book = RawBook(spark, folder)
    return lookups.with_national_rates(book.receivables, book.timeline).selectExpr(
        "id_boleto",
        "dt_vencimento",
        "tax_selic",
        "tax_selic_date AS dt_selic",
        "tax_dolar",
        "tax_dolar_date AS dt_dolar",
        "tax_desemprego",
        "tax_desemprego_date AS dt_desemprego",
        "indice_pib",
        "indice_pib_date AS dt_pib",
    )


def asof_state_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many receivables get a state value, a fallback or no value, by state and index."""
    book = RawBook(spark, folder)
    return lookups.summarise_state_coverage(book.portfolio, book.timeline)


def asof_state_no_lookahead(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five state indices per receivable, excluding data after the due date from fallbacks."""
    book = RawBook(spark, folder)
    timeline = lookups.build_indicator_timeline(book.indicators, lookahead=False)
    return lookups.with_indicators(book.portfolio, timeline).select(
        "id_boleto", "sg_uf", *lookups.STATE_INDICES
    )


def asof_known_at_issue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the national indicators as known on each receivable's issue date, for backtesting."""
    indicators_by_run = get_indicators_by_run(
        parse_responses(_read_responses(spark, folder))
    )
    enriched_df = lookups.with_rates_known_at_issue(
        RawBook(spark, folder).receivables, indicators_by_run
    )
    return enriched_df.select("id_boleto", "dt_emissao", *lookups.NATIONAL_RATES)
