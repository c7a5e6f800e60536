"""Streaming jobs for polled news feed items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from duebook import tables
from duebook.functions.numbers import exact_ratio
from duebook.functions.sql import columns, literal
from duebook.news.collect import NewsFilterConfig, build_feed_news
from duebook.news.windows import NEGATIVE_NEWS_BELOW, WINDOW_DAYS
from duebook.operators.trailing import trailing_window_aggregates
from duebook.sources.upsert import KeyedTable
from duebook.sources.warehouse import Warehouse
from duebook.streaming.runner import for_each_batch

_STORY_KEY = ("ds_setor", "tx_titulo")
_WINDOW_KEY = ("ds_setor", "window_day")


def _merge_stories(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy(*_STORY_KEY).agg(
        *columns(
            vl_sentimento="min(vl_sentimento)",
            dt_publicacao="min(dt_publicacao)",
            first_seen_at="min(first_seen_at)",
            last_seen_at="max(last_seen_at)",
            sightings="sum(sightings)",
        )
    )


def story_table(warehouse: Warehouse) -> KeyedTable:
    """Return the stories table maintained by ``stories_writer``."""
    return KeyedTable(warehouse.table(tables.STORIES), _STORY_KEY, _merge_stories)


def stories_writer(
    items: DataFrame, warehouse: Warehouse, policy: NewsFilterConfig
) -> DataStreamWriter:
    """Return a writer that upserts one row per sector and story, with when and how often it was seen."""
    sightings = build_feed_news(items, policy).selectExpr(
        "*",
        "fetched_at AS first_seen_at",
        "fetched_at AS last_seen_at",
        "1L AS sightings",
    )
    return for_each_batch(sightings, warehouse, "stories", story_table(warehouse).merge)


def _merge_windows(totals: DataFrame) -> DataFrame:
    return (
        totals.groupBy(*_WINDOW_KEY)
        .agg(*columns(news_count="sum(news_count)", sentiment_sum="sum(sentiment_sum)"))
        .selectExpr(
            "*", f"{exact_ratio('sentiment_sum', 'news_count')} AS mean_sentiment"
        )
        .selectExpr(
            "*", f"mean_sentiment < {literal(NEGATIVE_NEWS_BELOW)} AS negative_news"
        )
    )


def _window_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(
        warehouse.table(tables.SECTOR_WINDOWS), _WINDOW_KEY, _merge_windows
    )


def read_sector_windows(warehouse: Warehouse) -> DataFrame:
    """Read the window aggregates maintained by ``sector_sentiment_writer``."""
    return _window_table(warehouse).read().drop("sentiment_sum")


def sector_sentiment_writer(
    items: DataFrame, warehouse: Warehouse, policy: NewsFilterConfig
) -> DataStreamWriter:
    """Return a writer that incrementally updates each sector's trailing 30-day sentiment and negative news flag."""
    measures = {"news_count": ("sum", "1"), "sentiment_sum": ("sum", "vl_sentimento")}

    def process_batch(news_df: DataFrame, batch: Batch) -> None:
        totals_df = trailing_window_aggregates(
            news_df, "dt_publicacao", WINDOW_DAYS, ["ds_setor"], measures
        )
        _window_table(warehouse).merge(totals_df, batch)

    return for_each_batch(
        build_feed_news(items, policy), warehouse, "sector_sentiment", process_batch
    )
