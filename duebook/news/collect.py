"""Transform feed items and search hits into news records with publication dates and sentiment scores."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame

from duebook.functions.dates import (
    parse_absolute_time,
    parse_rss_timestamp,
    start_of_day,
    parse_relative_time,
)
from duebook.functions.sql import columns, case_when, literal, struct
from duebook.functions.text import contains_any, is_missing
from duebook.news.lexicon import LexiconScorer, Scorer
from duebook.news.word_lists import WordLists
from duebook.operators.filters import filter_computed
from duebook.sources import documents

NEWS_COLUMNS = ("ds_setor", "tx_titulo", "vl_sentimento", "dt_publicacao", "tx_link")
INGESTED_COLUMNS = ("file_id", "pos", *NEWS_COLUMNS)
FILTER_STATUSES = ("no_title", "not_accepted", "too_old", "passed")

MAX_TITLE_LENGTH = 390
MAX_LINK_LENGTH = 1990

# Undated search hits are spread over this many days before the search to avoid a spike on a single date.
UNDATED_SPREAD_DAYS = 180


@dataclass(frozen=True)
class NewsFilterConfig:
    """Filter criteria and sentiment scorer for news items."""

    as_of: date
    sources: Sequence[str]
    scorer: Scorer
    max_age_days: int = 730

    @classmethod
    def from_word_lists(cls, word_lists: WordLists, as_of: date) -> NewsFilterConfig:
        return cls(as_of, word_lists.source, LexiconScorer(word_lists))

    def verdict(self, *source_cols: str) -> str:
        """Return a SQL expression for the first filter an item fails, or 'passed'.

        The source filter passes if any of ``source_cols`` contains an allowed source.
        """
        is_allowed = " OR ".join(
            contains_any(column, self.sources) for column in source_cols
        )
        cutoff = start_of_day(literal(self.as_of - timedelta(days=self.max_age_days)))
        return case_when(
            {
                "no_title": is_missing("title"),
                "not_accepted": f"NOT ({is_allowed})",
                "too_old": f"dt_publicacao < {cutoff}",
            },
            "passed",
        )


def with_search_dates(hits: DataFrame) -> DataFrame:
    """Add ``published_at`` and ``date_kind`` (absolute, relative or unknown) from ``date_text``."""
    parsed_df = hits.selectExpr("*", "lower(trim(date_text)) AS _text").selectExpr(
        "* EXCEPT (_text)",
        f"{parse_absolute_time('_text')} AS _absolute",
        f"{parse_relative_time('_text', 'fetched_at')} AS _relative",
    )
    date_kind = case_when(
        {"absolute": "_absolute IS NOT NULL", "relative": "_relative IS NOT NULL"},
        "unknown",
    )
    return parsed_df.selectExpr(
        "* EXCEPT (_absolute, _relative)",
        f"{date_kind} AS date_kind",
        "coalesce(_absolute, _relative) AS published_at",
    )


def classify_feed_items(items: DataFrame, config: NewsFilterConfig) -> DataFrame:
    """Add ``dt_publicacao`` (falling back to the fetch time if unparseable) and ``verdict``."""
    dated_df = items.selectExpr(
        "*", f"coalesce({parse_rss_timestamp('pub_date')}, fetched_at) AS dt_publicacao"
    )
    return dated_df.selectExpr("*", f"{config.verdict('source', 'title')} AS verdict")


def classify_search_hits(hits: DataFrame, config: NewsFilterConfig) -> DataFrame:
    """Add ``dt_publicacao`` (imputed deterministically if unparseable) and ``verdict``."""
    imputed_date = (
        f"timestampadd(DAY, -1 - length(title) % {UNDATED_SPREAD_DAYS}, fetched_at)"
    )
    dated_df = with_search_dates(hits).selectExpr(
        "*", f"coalesce(published_at, {imputed_date}) AS dt_publicacao"
    )
    return dated_df.selectExpr("*", f"{config.verdict('source', 'url')} AS verdict")


def _filter_passed(classified_df: DataFrame) -> DataFrame:
    return filter_computed(classified_df, "verdict = 'passed'")


def _to_news_rows(
    passed_df: DataFrame, config: NewsFilterConfig, link_col: str, *lineage_cols: str
) -> DataFrame:
    """Score the full title before truncating the title and link to their maximum stored lengths."""
    return config.scorer(passed_df).selectExpr(
        *lineage_cols,
        "sector AS ds_setor",
        f"substr(title, 1, {MAX_TITLE_LENGTH}) AS tx_titulo",
        "cast(score AS decimal(5,2)) AS vl_sentimento",
        "dt_publicacao",
        f"substr({link_col}, 1, {MAX_LINK_LENGTH}) AS tx_link",
    )


def build_feed_news(
    items: DataFrame,
    config: NewsFilterConfig,
    lineage_cols: Sequence[str] = ("fetched_at",),
) -> DataFrame:
    """Return one news row, with ``lineage_cols``, per feed item that passes the filters. Supports streaming."""
    return _to_news_rows(
        _filter_passed(classify_feed_items(items, config)),
        config,
        "link",
        *lineage_cols,
    )


def build_search_news(
    hits: DataFrame,
    config: NewsFilterConfig,
    lineage_cols: Sequence[str] = ("search_id", "pos"),
) -> DataFrame:
    """Return news rows for the hits that pass the filters, deduplicated by title.

    Keeps the first hit ordered by ``lineage_cols``, which are included in the output.
    """
    first_hits = (
        _filter_passed(classify_search_hits(hits, config))
        .groupBy("title")
        .agg(
            *columns(
                hit=f"min({struct([*lineage_cols, 'sector', 'dt_publicacao', 'url'])})"
            )
        )
        .select("title", "hit.*")
    )
    return _to_news_rows(first_hits, config, "url", *lineage_cols)


def build_all_news(
    items: DataFrame, hits: DataFrame, config: NewsFilterConfig
) -> DataFrame:
    """Union feed and search news without deduplicating across channels."""
    return (
        build_feed_news(items, config)
        .selectExpr(*NEWS_COLUMNS)
        .union(build_search_news(hits, config).selectExpr(*NEWS_COLUMNS))
    )


def source_funnel(
    items: DataFrame, hits: DataFrame, config: NewsFilterConfig
) -> DataFrame:
    """Count the items that each filter drops and the items that pass, by channel and source."""
    source_expr = "lower(coalesce(source, '')) AS source_name"
    feeds = classify_feed_items(items, config).selectExpr(
        "'rss' AS channel", source_expr, "verdict"
    )
    searches = classify_search_hits(hits, config).selectExpr(
        "'search' AS channel", source_expr, "verdict"
    )
    counts = {
        status: f"count_if(verdict = {literal(status)})" for status in FILTER_STATUSES
    }
    return (
        feeds.union(searches)
        .groupBy("channel", "source_name")
        .agg(*columns(items="count(*)", **counts))
    )


def extract_news_from_files(
    feeds: DataFrame, search_responses: DataFrame, config: NewsFilterConfig
) -> DataFrame:
    """Extract news, with file ID and position, from parsed RSS documents and search responses that have a sector."""
    items, hits = (
        df.filter("sector <> ''").withColumnRenamed("received_at", "fetched_at")
        for df in (
            documents.rss_file_items(feeds),
            documents.search_file_hits(search_responses),
        )
    )
    lineage_cols = ("fetched_at", "file_id", "pos")
    return (
        build_feed_news(items, config, lineage_cols)
        .union(build_search_news(hits, config, lineage_cols))
        .selectExpr(*INGESTED_COLUMNS)
    )


def find_items_without_sector(
    feeds: DataFrame, search_responses: DataFrame
) -> DataFrame:
    """Return the items that ``extract_news_from_files`` drops because their file has no sector."""
    items = documents.rss_file_items(feeds).unionByName(
        documents.search_file_hits(search_responses), allowMissingColumns=True
    )
    return items.filter(is_missing("sector")).select("file_id", "pos", "title")
