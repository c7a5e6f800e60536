"""News dashboard metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from duebook.functions.numbers import exact_mean
from duebook.functions.sql import columns, is_in
from duebook.functions.text import words

MIN_TERM_LENGTH = 3
TOP_TERMS = 50

# A term is frequent if it makes up about 1% or more of a month's words. The sketch tracks enough terms to keep
# its error below 0.1% of that total, so a 0.9% threshold gives no false negatives.
MIN_TERM_SHARE = 0.009
MAX_TRACKED_TERMS = 5000


def sector_ranking(news: DataFrame) -> DataFrame:
    """Return headline counts and mean sentiment per sector, ranked by descending sentiment."""
    return (
        news.groupBy("ds_setor")
        .agg(
            *columns(
                headlines="count(*)",
                positive_headlines="count_if(vl_sentimento > 0)",
                negative_headlines="count_if(vl_sentimento < 0)",
                mean_sentiment=f"cast({exact_mean('vl_sentimento')} AS decimal(5,4))",
            )
        )
        .selectExpr("*", "rank() OVER (ORDER BY mean_sentiment DESC) AS sentiment_rank")
    )


def _terms(stop_words: Sequence[str]) -> str:
    return f"filter({words('tx_titulo')}, w -> length(w) >= {MIN_TERM_LENGTH} AND NOT {is_in('w', stop_words)})"


def trend_terms(
    news: DataFrame, stop_words: Sequence[str], top_n: int = TOP_TERMS
) -> DataFrame:
    """Return each sector's most frequent headline terms, with their occurrence and headline counts."""
    flag_first_occurrence = (
        "(term, n) -> struct(term, array_position(terms, term) = n + 1 AS is_first)"
    )
    return (
        news.selectExpr("ds_setor", f"{_terms(stop_words)} AS terms")
        .selectExpr("ds_setor", f"inline(transform(terms, {flag_first_occurrence}))")
        .groupBy("ds_setor", "term")
        .agg(*columns(occurrences="count(*)", headlines="count_if(is_first)"))
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY ds_setor ORDER BY occurrences DESC, term) AS term_rank",
        )
        .filter(f"term_rank <= {top_n}")
    )


def approx_frequent_terms(news: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Estimate each month's top terms with a frequent-items sketch, which avoids shuffling the full vocabulary."""
    top_k_expr = f"approx_top_k(term, {round(2 / MIN_TERM_SHARE)}, {MAX_TRACKED_TERMS})"
    return (
        news.selectExpr(
            "trunc(date(dt_publicacao), 'month') AS month_start",
            f"explode({_terms(stop_words)}) AS term",
        )
        .groupBy("month_start")
        .agg(*columns(top=top_k_expr, month_total="count(*)"))
        .selectExpr("month_start", "inline(top) AS (term, occurrences)", "month_total")
        .filter(f"occurrences >= {MIN_TERM_SHARE} * month_total")
    )
