"""News sentiment over a trailing 30-day window for each calendar day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from duebook.functions.numbers import exact_ratio
from duebook.functions.sectors import SECTORS
from duebook.functions.sql import columns, case_when, literal
from duebook.operators.joins import broadcast_if_small
from duebook.operators.lineage import checkpoint
from duebook.operators.trailing import trailing_window_aggregates

WINDOW_DAYS = 30
NEGATIVE_NEWS_BELOW = -0.15
MOOD_THRESHOLD = 0.05
NEUTRAL = "Neutro"

# For broadcast sizing, one calendar row is roughly equivalent to this many narrow lookup rows.
_DAY_WEIGHT = 5


def _mood_label(mean_expr: str) -> str:
    threshold = literal(MOOD_THRESHOLD)
    return case_when(
        {
            "Otimista": f"{mean_expr} > {threshold}",
            "Pessimista": f"{mean_expr} < -{threshold}",
        },
        NEUTRAL,
    )


def sentiment_calendar(news_df: DataFrame) -> DataFrame:
    """Aggregate sentiment into one row per ``window_day`` whose window contains news.

    The ``market_`` columns cover all news. The ``sector_`` columns are arrays ordered by sector
    number. The result is checkpointed eagerly and gets a broadcast hint if it is small enough.
    """
    aggregations = {
        "market_count": ("sum", "1"),
        "market_sum": ("sum", "vl_sentimento"),
    }
    for sector in SECTORS:
        in_sector = f"ds_setor = {literal(sector)}"
        aggregations[f"count_{sector}"] = ("sum", f"int({in_sector})")
        aggregations[f"negative_{sector}"] = (
            "sum",
            f"int({in_sector} AND vl_sentimento < 0)",
        )
        aggregations[f"sum_{sector}"] = ("sum", f"if({in_sector}, vl_sentimento, NULL)")
        aggregations[f"latest_{sector}"] = (
            "max",
            f"if({in_sector}, dt_publicacao, NULL)",
        )

    def sector_array(template: str) -> str:
        return (
            f"array({', '.join(template.format(sector=sector) for sector in SECTORS)})"
        )

    calendar_df = trailing_window_aggregates(
        news_df, "dt_publicacao", WINDOW_DAYS, [], aggregations
    ).select(
        "window_day",
        "market_count",
        *columns(
            market_mean=exact_ratio("market_sum", "market_count"),
            market_mood=_mood_label(exact_ratio("market_sum", "market_count")),
            sector_count=sector_array("count_{sector}"),
            sector_negative=sector_array("negative_{sector}"),
            sector_latest=sector_array("latest_{sector}"),
            sector_mean=sector_array(exact_ratio("sum_{sector}", "count_{sector}")),
            sector_rounded=sector_array(
                f"cast({exact_ratio('sum_{sector}', 'count_{sector}')} AS decimal(5,4))"
            ),
        ),
    )
    calendar_df = checkpoint(calendar_df)
    return broadcast_if_small(calendar_df, _DAY_WEIGHT * calendar_df.count())


def _join_calendar(df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    return df.join(calendar_df, expr("dt_vencimento = window_day"), "left")


def with_sentiment(receivables_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Add news counts and sentiment for the payer's sector before the due date, plus the market mood.

    ``vl_sentimento_setorial`` is the exact mean and ``vl_sentimento_setor`` is that mean rounded to
    four decimal places. Both default to 0 when there is no news.
    """
    return _join_calendar(receivables_df, calendar_df).selectExpr(
        *receivables_df.columns,
        "coalesce(element_at(sector_count, vl_setor_macro), 0) AS news_count",
        "coalesce(element_at(sector_negative, vl_setor_macro), 0) AS negative_count",
        "element_at(sector_latest, vl_setor_macro) AS latest_news_at",
        "coalesce(element_at(sector_mean, vl_setor_macro), 0) AS vl_sentimento_setorial",
        "coalesce(element_at(sector_rounded, vl_setor_macro), 0.0000) AS vl_sentimento_setor",
        f"coalesce(market_mood, {literal(NEUTRAL)}) AS ds_humor_mercado",
    )


def with_market_mood(df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Add the market-wide news count, mean sentiment and mood for the window before ``dt_vencimento``."""
    return _join_calendar(df, calendar_df).selectExpr(
        *df.columns,
        "coalesce(market_count, 0) AS news_count",
        "market_mean AS mean_sentiment",
        f"coalesce(market_mood, {literal(NEUTRAL)}) AS ds_humor_mercado",
    )
