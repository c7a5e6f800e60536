"""Trailing windows over calendar days, without a range join."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from duebook.functions.dates import start_of_day
from duebook.functions.sql import columns


def trailing_window_aggregates(
    df: DataFrame,
    time_col: str,
    days: int,
    group_cols: Sequence[str],
    aggregations: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Aggregate events per group and ``window_day``, from 00:00 ``days`` days earlier to 00:00 on that day.

    Both bounds are inclusive. ``aggregations`` maps each output column to a function (sum, min or max) and
    its argument. Events are pre-aggregated by day, so only daily aggregates are exploded into windows.
    """
    date_expr = f"date({time_col})"
    daily_keys = columns(
        _day=date_expr, _first_step=f"int({time_col} > {start_of_day(date_expr)})"
    )
    return (
        df.groupBy(*group_cols, *daily_keys)
        .agg(
            *columns(
                **{
                    name: f"{agg_func}({expr})"
                    for name, (agg_func, expr) in aggregations.items()
                }
            )
        )
        .selectExpr("*", f"explode(sequence(_first_step, {days})) AS _step")
        .groupBy(*group_cols, *columns(window_day="date_add(_day, _step)"))
        .agg(
            *columns(
                **{
                    name: f"{agg_func}({name})"
                    for name, (agg_func, _) in aggregations.items()
                }
            )
        )
    )
