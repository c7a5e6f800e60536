"""Portfolio dashboard metrics. ``scored`` holds receivables with their features and risk scores.

The windows here have no partition key, but they run after aggregation, over one row per risk band
or per sector and state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc

from duebook.functions.dates import year_month
from duebook.functions.numbers import mean_score, money_sum
from duebook.functions.sql import columns, case_when, struct
from duebook.macro.lookups import with_national_rates
from duebook.operators.filters import filter_computed
from duebook.operators.ranking import with_global_row_number
from duebook.risk.scoring import SCORE, risk_band

ALL = "ALL"

# Ageing band -> maximum days overdue (inclusive).
AGEING_BANDS = {"not due": 0, "1-30": 30, "31-60": 60, "61-90": 90, "91-180": 180}

# HyperLogLog sketches use 2 ** 14 buckets, for a standard error below 1% on distinct counts.
SKETCH_BITS = 14

_VOLUME = money_sum("vl_nominal")
_DEFAULTED = "vl_inadimplencia = 1"
_DEFAULT_RATE = "avg(vl_inadimplencia)"
_PAYERS = "count(DISTINCT id_pagador)"
_MEAN_SCORE = mean_score(SCORE)
_PAYER_SCORE = f"cast({_MEAN_SCORE} AS decimal(5,4))"
_DUE_MONTH = "trunc(dt_vencimento, 'month')"


def default_by_state(portfolio: DataFrame) -> DataFrame:
    """Return total and defaulted receivable counts and volume per payer state."""
    return portfolio.groupBy("sg_uf").agg(
        *columns(
            receivables="count(*)",
            defaulted=f"count_if({_DEFAULTED})",
            default_rate=_DEFAULT_RATE,
            volume=_VOLUME,
            defaulted_volume=money_sum("vl_nominal", _DEFAULTED),
        )
    )


def monthly_lateness(receivables: DataFrame) -> DataFrame:
    """Return volume, mean days late and default rate per due month."""
    return receivables.groupBy(*columns(due_month=_DUE_MONTH)).agg(
        *columns(
            receivables="count(*)",
            volume=_VOLUME,
            mean_days_late="avg(nr_dias_atraso)",
            default_rate=_DEFAULT_RATE,
        )
    )


def volume_by_due_date(receivables: DataFrame) -> DataFrame:
    """Return the receivable count and volume per due date."""
    return receivables.groupBy("dt_vencimento").agg(
        *columns(receivables="count(*)", volume=_VOLUME)
    )


def ageing(portfolio: DataFrame) -> DataFrame:
    """Aggregate unpaid receivables by sector and ageing band."""
    band = case_when(
        {name: f"nr_dias_atraso <= {days}" for name, days in AGEING_BANDS.items()},
        "over 180",
    )
    return (
        portfolio.filter("dt_pagamento IS NULL")
        .groupBy("ds_setor", *columns(days_overdue=band))
        .agg(*columns(receivables="count(*)", payers=_PAYERS, volume=_VOLUME))
    )


def payee_concentration(receivables: DataFrame) -> DataFrame:
    """Return the largest payer's share and the Herfindahl index per payee, using positive amounts only."""
    return (
        receivables.filter("vl_nominal > 0")
        .groupBy("id_beneficiario", "id_pagador")
        .agg(*columns(owed="sum(vl_nominal)"))
        .groupBy("id_beneficiario")
        .agg(
            *columns(
                payers="count(*)",
                volume=money_sum("owed"),
                largest_payer="max(struct(owed, id_pagador)).id_pagador",
                largest_share="double(max(owed)) / double(sum(owed))",
                herfindahl_index="sum(pow(owed, 2)) / pow(sum(owed), 2)",
            )
        )
    )


def drilldown(portfolio: DataFrame) -> DataFrame:
    """Build a cube of metrics by state, sector and due month, including exact distinct payer counts.

    A payer has one state and one sector, so distinct payer counts are additive across both. Only the month needs
    a per-payer subtotal, and the cube over the remaining dimensions runs on a few thousand rows.
    """
    measures = {
        "receivables": "count(*)",
        "defaulted": f"count_if({_DEFAULTED})",
        "volume": "sum(vl_nominal)",
        "days_late": "sum(nr_dias_atraso)",
    }
    sums = {name: f"sum({name})" for name in measures}
    payer_keys = ["sg_uf", "ds_setor", "id_pagador"]
    per_payer = (
        portfolio.selectExpr("*", f"{_DUE_MONTH} AS month")
        .groupingSets([[*payer_keys, "month"], payer_keys], *payer_keys, "month")
        .agg(*columns(**measures))
    )
    cells = per_payer.groupBy("sg_uf", "ds_setor", "month").agg(
        *columns(payers="count(*)", **sums)
    )
    grouping_sets = [
        ["month", *dims]
        for dims in ([], ["sg_uf"], ["ds_setor"], ["sg_uf", "ds_setor"])
    ]
    cube = cells.groupingSets(grouping_sets, "sg_uf", "ds_setor", "month").agg(
        *columns(payers="sum(payers)", **sums)
    )
    return cube.selectExpr(
        "sg_uf",
        "ds_setor",
        f"{year_month('month')} AS due_month",
        "receivables",
        "payers",
        "defaulted",
        "cast(volume AS decimal(25,2)) AS volume",
        "days_late / receivables AS mean_days_late",
    ).fillna(ALL)


def approx_payer_counts(portfolio: DataFrame) -> DataFrame:
    """Estimate distinct total and defaulted payers per state and due month; 'ALL' merges the monthly HLL sketches."""
    payer_exprs = {
        "payers": "id_pagador",
        "late_payers": f"if({_DEFAULTED}, id_pagador, NULL)",
    }
    sketches = {
        name: f"hll_sketch_agg({expr}, {SKETCH_BITS})"
        for name, expr in payer_exprs.items()
    }
    estimates = {
        name: f"hll_sketch_estimate(hll_union_agg({name}))" for name in payer_exprs
    }
    return (
        portfolio.groupBy("sg_uf", *columns(month=_DUE_MONTH))
        .agg(*columns(receivables="count(*)", **sketches))
        .selectExpr("*", f"explode(array({year_month('month')}, '{ALL}')) AS due_month")
        .groupBy("sg_uf", "due_month")
        .agg(*columns(receivables="sum(receivables)", **estimates))
    )


def risk_bands(scored: DataFrame) -> DataFrame:
    """Return the size, portfolio share, mean score and default rate of each risk band."""
    return (
        scored.groupBy("st_faixa_risco")
        .agg(
            *columns(
                receivables="count(*)",
                volume=_VOLUME,
                mean_score=_MEAN_SCORE,
                default_rate=_DEFAULT_RATE,
            )
        )
        .selectExpr(
            "st_faixa_risco",
            "receivables",
            "receivables / sum(receivables) OVER () AS portfolio_share",
            "volume",
            "mean_score",
            "default_rate",
        )
    )


def key_figures(scored: DataFrame) -> DataFrame:
    """Return a single row of portfolio KPIs, weighting all receivables equally."""
    return scored.agg(
        *columns(
            receivables="count(*)",
            payers=_PAYERS,
            volume=_VOLUME,
            mean_score=_MEAN_SCORE,
            default_rate=_DEFAULT_RATE,
            sentiment_index=mean_score("vl_sentimento_setor"),
        )
    )


def opportunities(scored: DataFrame) -> DataFrame:
    """Rank sector and state pairs by the volume of low-risk receivables with non-negative sector sentiment."""
    return (
        filter_computed(
            scored.filter("vl_sentimento_setor >= 0"), "st_faixa_risco = 'BAIXO'"
        )
        .groupBy("ds_setor", "sg_uf")
        .agg(*columns(receivables="count(*)", payers=_PAYERS, volume=_VOLUME))
        .selectExpr("*", "rank() OVER (ORDER BY volume DESC) AS volume_rank")
    )


def payer_risk(scored: DataFrame) -> DataFrame:
    """Return each payer's mean score and open amounts, ranked by descending risk."""
    payers = scored.groupBy("id_pagador").agg(
        *columns(
            receivables="count(*)",
            high_risk="count_if(st_faixa_risco = 'ALTO')",
            mean_score=_PAYER_SCORE,
            open_volume=money_sum("vl_nominal", "dt_pagamento IS NULL"),
            overdue_volume=money_sum(
                "vl_nominal", "dt_pagamento IS NULL AND nr_dias_atraso > 0"
            ),
        )
    )
    return with_global_row_number(
        payers, [desc("mean_score"), asc("id_pagador")], "risk_position"
    )


def payer_alerts(scored: DataFrame, timeline: DataFrame) -> DataFrame:
    """Return each payer's mean score and alert text, with the reason, sentiment and rates of its latest receivable."""
    latest = struct(
        ["dt_vencimento", "id_boleto", "ds_principal", "vl_sentimento_setor"]
    )
    payers = (
        scored.groupBy("id_pagador")
        .agg(*columns(mean_score=_PAYER_SCORE, latest=f"max({latest})"))
        .selectExpr(
            "id_pagador",
            "mean_score",
            f"{risk_band('mean_score')} AS alert_level",
            "latest.*",
        )
    )
    # A null rate makes its whole clause null, which concat_ws then skips.
    alert_expr = (
        "concat_ws('; ', 'Risco ' || alert_level || ', com score médio de ' || mean_score,"
        " 'sentimento do setor em ' || vl_sentimento_setor, 'Selic em ' || tax_selic, 'dólar em ' || tax_dolar)"
    )
    return with_national_rates(payers, timeline).selectExpr(
        "id_pagador",
        "mean_score",
        "alert_level",
        "id_boleto",
        "ds_principal",
        "vl_sentimento_setor",
        "tax_selic",
        "tax_dolar",
        f"{alert_expr} || ' no último vencimento.' AS alert_text",
    )
