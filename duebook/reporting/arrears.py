"""Month-over-month roll rates of open receivables between delinquency bands."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from duebook.functions.numbers import money_sum
from duebook.functions.sql import columns, case_when, literal

# Delinquency band -> maximum days past due (inclusive).
BANDS = {"current": 0, "1-30": 30, "31-60": 60, "61-90": 90}


def _state(date_expr: str) -> str:
    band_conditions = {
        name: f"datediff({date_expr}, dt_vencimento) <= {days}"
        for name, days in BANDS.items()
    }
    return case_when(
        {"paid": f"paid_month <= {date_expr}", **band_conditions}, "over 90"
    )


def roll_rates(receivables: DataFrame, as_of: date) -> DataFrame:
    """Compute the state transitions of open receivables from each month end to the next, up to ``as_of``.

    Receivables with the same issue month, payment month and due date have identical transitions. They are
    pre-aggregated before exploding by month, so that step scales with the date range, not the row count.
    """
    last_month = (
        f"add_months({literal((as_of + timedelta(days=1)).replace(day=1))}, -2)"
    )
    month_cols = columns(
        first_month="trunc(dt_emissao, 'month')",
        paid_month="trunc(dt_pagamento, 'month')",
    )
    transition_cols = columns(
        month_end="last_day(month)",
        from_state=_state("last_day(month)"),
        to_state=_state("last_day(add_months(month, 1))"),
    )
    return (
        receivables.groupBy("dt_vencimento", *month_cols)
        .agg(*columns(receivables="count(*)", volume="sum(vl_nominal)"))
        .selectExpr(
            "*", f"least(add_months(paid_month, -1), {last_month}) AS last_month"
        )
        .filter("first_month <= last_month")
        .selectExpr(
            "*",
            "explode(sequence(0, int(months_between(last_month, first_month)))) AS age",
        )
        .selectExpr("*", "add_months(first_month, age) AS month")
        .groupBy(*transition_cols)
        .agg(*columns(receivables="sum(receivables)", volume=money_sum("volume")))
        .selectExpr(
            "*",
            "receivables / sum(receivables) OVER (PARTITION BY month_end, from_state) AS roll_rate",
        )
    )
