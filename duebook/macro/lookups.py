"""As-of lookups of economic indicators.

All indicators are first merged into one timeline per state, with the fallbacks already applied.
The receivables then need a single as-of join instead of one per indicator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from duebook.functions.numbers import exact_ratio
from duebook.functions.places import NATIONAL_CODE, LOCATION_CODES
from duebook.functions.sql import columns, case_when, literal, is_in
from duebook.operators.asof import asof_join

# Feature column names mapped to their source indicators.
NATIONAL_RATES = {
    "tax_selic": "SELIC",
    "tax_dolar": "DOLAR",
    "tax_desemprego": "TAX_DESEMPREGO",
    "indice_pib": "IBC-BR",
}
STATE_INDICES = {
    "var_varejo": "IND_VAREJO",
    "var_industria": "IND_INDUSTRIA",
    "var_servicos": "IND_SERVICOS",
    "var_agro": "IND_AGRO",
    "var_pecuaria": "IND_PECUARIA",
}

# When a state has no value, this index falls back to the national value; the others use their mean.
NATIONAL_FALLBACK = "var_industria"

_CUMULATIVE_WINDOW = (
    "OVER (PARTITION BY sg_uf ORDER BY valid_from ROWS UNBOUNDED PRECEDING)"
)
_UNBOUNDED_WINDOW = "OVER (PARTITION BY sg_uf ORDER BY valid_from ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"


def _indicator_value(indicator: str, location: str | None = None) -> str:
    location_filter = f" AND measured_in = {location}" if location else ""
    return (
        f"if(nm_indicador = {literal(indicator)}{location_filter}, vl_indicador, NULL)"
    )


def build_indicator_timeline(
    indicators: DataFrame, lookahead: bool = True
) -> DataFrame:
    """Build a forward-filled feature timeline keyed by ``sg_uf`` and ``valid_from``.

    Each feature has a ``_date`` column, and state indices also have an ``_origin`` column. If a date
    has multiple values, the maximum is used. With ``lookahead``, fallback means cover all dates;
    otherwise they only cover dates up to and including ``valid_from``.
    """
    value_exprs = {
        name: _indicator_value(indicator, literal(NATIONAL_CODE))
        for name, indicator in NATIONAL_RATES.items()
    }
    value_exprs |= {
        name: _indicator_value(indicator, "sg_uf")
        for name, indicator in STATE_INDICES.items()
    }
    value_exprs[f"{NATIONAL_FALLBACK}_fallback"] = _indicator_value(
        STATE_INDICES[NATIONAL_FALLBACK], literal(NATIONAL_CODE)
    )

    daily_aggs, window_exprs = {}, {}
    for name, value in value_exprs.items():
        daily_aggs[name] = f"max({value})"
        window_exprs[name] = f"last({name}, true) {_CUMULATIVE_WINDOW}"
        window_exprs[f"{name}_date"] = (
            f"max(if({name} IS NULL, NULL, valid_from)) {_CUMULATIVE_WINDOW}"
        )
    mean_window = _UNBOUNDED_WINDOW if lookahead else _CUMULATIVE_WINDOW
    for name, indicator in STATE_INDICES.items():
        if name != NATIONAL_FALLBACK:
            daily_aggs[f"{name}_sum"] = f"sum({_indicator_value(indicator)})"
            daily_aggs[f"{name}_count"] = f"count({_indicator_value(indicator)})"
            window_exprs[f"{name}_fallback"] = exact_ratio(
                f"sum({name}_sum) {mean_window}", f"sum({name}_count) {mean_window}", 6
            )

    # A sentinel row at the minimum date provides fallbacks for dates before the first observation.
    sentinel_df = indicators.sparkSession.sql(
        "SELECT DATE'0001-01-01' AS dt_referencia"
    )
    return (
        indicators.withColumnRenamed("sg_uf", "measured_in")
        .unionByName(sentinel_df, allowMissingColumns=True)
        .selectExpr(
            "*",
            "dt_referencia AS valid_from",
            f"explode({literal(LOCATION_CODES)}) AS sg_uf",
        )
        .groupBy("sg_uf", "valid_from")
        .agg(*columns(**daily_aggs))
        .select("sg_uf", "valid_from", *columns(**window_exprs))
        .selectExpr(
            "sg_uf",
            "valid_from",
            *(column for name in NATIONAL_RATES for column in (name, f"{name}_date")),
            *(column for name in STATE_INDICES for column in _with_fallback(name)),
        )
    )


def _with_fallback(name: str) -> list[str]:
    use_national = name == NATIONAL_FALLBACK
    origins = {
        "state": f"{name} IS NOT NULL",
        "national" if use_national else "mean": f"{name}_fallback IS NOT NULL",
    }
    return [
        f"coalesce(double({name}), double({name}_fallback)) AS {name}",
        f"coalesce({name}_date, {f'{name}_fallback_date' if use_national else 'NULL'}) AS {name}_date",
        f"{case_when(origins, 'none')} AS {name}_origin",
    ]


def with_indicators(receivables: DataFrame, timeline: DataFrame) -> DataFrame:
    """Add the nine indicator features, as doubles, for the payer's state as of the due date."""
    features = (
        f"double({name}) AS {name}" for name in (*NATIONAL_RATES, *STATE_INDICES)
    )
    return asof_join(
        receivables,
        timeline.selectExpr("sg_uf", "valid_from", *features),
        "dt_vencimento",
        ["sg_uf"],
    )


def _join_national(
    receivables: DataFrame, timeline: DataFrame, date_col: str
) -> DataFrame:
    national_df = timeline.filter(
        f"sg_uf = {literal(NATIONAL_CODE)}"
    ).withColumnRenamed("sg_uf", "_place")
    keyed_df = receivables.selectExpr("*", f"{literal(NATIONAL_CODE)} AS _place")
    return asof_join(keyed_df, national_df, date_col, ["_place"]).drop("_place")


def with_national_rates(receivables: DataFrame, timeline: DataFrame) -> DataFrame:
    """Add the four national rates as of the due date, in their stored type, with their ``_date`` columns."""
    rates = timeline.selectExpr(
        "sg_uf", "valid_from", *NATIONAL_RATES, *(f"{n}_date" for n in NATIONAL_RATES)
    )
    return _join_national(receivables, rates, "dt_vencimento")


def with_rates_known_at_issue(
    receivables: DataFrame, indicators_by_run: DataFrame
) -> DataFrame:
    """Add point-in-time national rates from the latest collection run before the issue date.

    A run takes effect the next day, and each of its values on its reference date if that is later.
    The running maximum of (run, date, value) then gives the rate as of any date. Every row also
    emits a null-valued tombstone for its run, which invalidates values from earlier runs.
    """
    available_from = "date_add(date(run_at), 1)"
    events = indicators_by_run.filter(
        f"sg_uf = {literal(NATIONAL_CODE)} AND {is_in('nm_indicador', NATIONAL_RATES.values())}"
    ).selectExpr(
        "sg_uf",
        "nm_indicador",
        "run_at",
        f"stack(2, greatest({available_from}, dt_referencia), dt_referencia, vl_indicador, {available_from}, NULL, NULL)"
        " AS (valid_from, dated, value)",
    )
    latest_aggs = {
        name: f"max(if(nm_indicador = {literal(indicator)}, struct(run_at, dated, value), NULL))"
        for name, indicator in NATIONAL_RATES.items()
    }
    timeline = (
        events.groupBy("sg_uf", "valid_from")
        .agg(*columns(**latest_aggs))
        .selectExpr(
            "sg_uf",
            "valid_from",
            *(
                f"(max({name}) {_CUMULATIVE_WINDOW}).value AS {name}"
                for name in latest_aggs
            ),
        )
    )
    return _join_national(receivables, timeline, "dt_emissao")


def summarise_state_coverage(receivables: DataFrame, timeline: DataFrame) -> DataFrame:
    """Aggregate the receivable count, mean value and maximum value age by index, state and value origin."""
    daily_counts = receivables.groupBy("sg_uf", "dt_vencimento").agg(
        *columns(due="count(*)")
    )
    stack_args = ", ".join(
        f"{literal(indicator)}, {name}_origin, {name}, datediff(dt_vencimento, {name}_date)"
        for name, indicator in STATE_INDICES.items()
    )
    return (
        asof_join(daily_counts, timeline, "dt_vencimento", ["sg_uf"])
        .selectExpr(
            "sg_uf",
            "due",
            f"stack({len(STATE_INDICES)}, {stack_args}) AS (nm_indicador, origin, value, age)",
        )
        .groupBy("nm_indicador", "sg_uf", "origin")
        .agg(
            *columns(
                receivables="sum(due)",
                mean_value="sum(value * due) / sum(due)",
                max_age_days="max(age)",
            )
        )
    )
