"""Build the indicator table from parsed API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame

from duebook.functions.numbers import exact_mean
from duebook.functions.places import NATIONAL_CODE
from duebook.functions.sql import columns, literal
from duebook.macro.responses import SELIC, parse_bank_series, parse_statistics

INDICATOR_COLUMNS = ("sg_uf", "dt_referencia", "nm_indicador", "vl_indicador")
HAS_REFERENCE_DATE = "dt_referencia IS NOT NULL"

_IS_SELIC = f"nm_indicador = {literal(SELIC)}"


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse both services' responses into a common schema. Central bank rows are national and have no period text."""
    bank_series = parse_bank_series(responses).selectExpr(
        "*", f"{literal(NATIONAL_CODE)} AS sg_uf"
    )
    return parse_statistics(responses).unionByName(
        bank_series, allowMissingColumns=True
    )


def get_indicators_by_run(parsed: DataFrame) -> DataFrame:
    """Return each ingestion run's rows that have a reference date, aggregating daily SELIC to monthly means."""
    # Each non-SELIC row gets a unique grouping key, so one aggregation handles both kinds of row.
    group_keys = columns(
        dt_referencia=f"if({_IS_SELIC}, trunc(dt_referencia, 'month'), dt_referencia)",
        element=f"if({_IS_SELIC}, NULL, struct(response_id, pos))",
    )
    return (
        parsed.filter(HAS_REFERENCE_DATE)
        .groupBy("run_at", "sg_uf", "nm_indicador", *group_keys)
        .agg(
            *columns(vl_indicador="cast(sum(vl_indicador) / count(*) AS decimal(20,6))")
        )
        .selectExpr(*INDICATOR_COLUMNS, "run_at")
    )


def get_latest_run(parsed: DataFrame) -> DataFrame:
    """Return the parsed rows of the latest ingestion run that has at least one row with a reference date."""
    latest_run_at = (
        parsed.filter(HAS_REFERENCE_DATE).selectExpr("max(run_at)").collect()[0][0]
    )
    return parsed.filter(f"run_at = {literal(latest_run_at)}")


def get_current_indicators(responses: DataFrame) -> DataFrame:
    """Return the current indicator table. Each run is a full refresh, and runs with no indicators are ignored."""
    return get_indicators_by_run(get_latest_run(parse_responses(responses))).drop(
        "run_at"
    )


def aggregate_monthly_selic(bank_series: DataFrame) -> DataFrame:
    """Compute the mean SELIC per response and month. Gaps between observed months get rows with a null mean."""
    monthly_rates = (
        bank_series.filter(_IS_SELIC)
        .groupBy("response_id", *columns(observed="trunc(dt_referencia, 'month')"))
        .agg(*columns(observations="count(*)", mean_rate=exact_mean("vl_indicador", 6)))
        .selectExpr(
            "*",
            "lead(observed) OVER (PARTITION BY response_id ORDER BY observed) AS following",
        )
    )
    gap_months = "coalesce(12 * (year(following) - year(observed)) + month(following) - month(observed) - 1, 0)"
    return monthly_rates.selectExpr(
        "*", f"explode(sequence(0, {gap_months})) AS step"
    ).select(
        "response_id",
        *columns(
            month_start="add_months(observed, step)",
            observations="if(step = 0, observations, 0)",
            mean_rate="if(step = 0, mean_rate, NULL)",
        ),
    )
