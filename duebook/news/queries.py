"""Predefined news queries. Each takes the path of the raw input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.defaults import UPDATE_DATE
from duebook.news import collect
from duebook.news.classifier import assign_title_splits, train_classifier
from duebook.news.free_dates import with_free_text_dates
from duebook.news.lexicon import LexiconScorer, distinct_titles, label_confusion_matrix
from duebook.news.windows import with_market_mood, with_sentiment
from duebook.plans.book import RawBook
from duebook.reporting.portfolio import volume_by_due_date
from duebook.sources.raw import RawInputs
from duebook.sources.warehouse import Warehouse


def _read_channels(inputs: RawInputs) -> tuple[DataFrame, DataFrame]:
    return inputs.read("rss_items"), inputs.read("search_items")


def collect_rss_news(spark: SparkSession, folder: str) -> DataFrame:
    """Return RSS items from allowed sources, with publication dates and sentiment scores."""
    book = RawBook(spark, folder)
    return collect.build_feed_news(
        book.inputs.read("rss_items"), book.news_policy
    ).drop("fetched_at")


def collect_search_news(spark: SparkSession, folder: str) -> DataFrame:
    """Return search results from allowed sources, with dates and sentiment scores, deduplicated by title."""
    book = RawBook(spark, folder)
    return collect.build_search_news(book.inputs.read("search_items"), book.news_policy)


def news_source_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the items dropped by the title, source and recency filters for each news source."""
    book = RawBook(spark, folder)
    return collect.source_funnel(*_read_channels(book.inputs), book.news_policy)


def search_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the publication timestamp of each search result whose date text is in a standard format."""
    parsed_df = collect.with_search_dates(RawInputs(spark, folder).read("search_items"))
    return parsed_df.select("search_id", "pos", "date_kind", "published_at").distinct()


def search_dates_free_text(spark: SparkSession, folder: str) -> DataFrame:
    """Leniently parse each search result's publication timestamp, supporting ten languages and many formats."""
    parsed_df = with_free_text_dates(
        RawInputs(spark, folder).read("search_items"), "date_text", "fetched_at"
    )
    return parsed_df.select(
        "search_id", "pos", "fetched_at", "date_text", "date_kind", "published_at"
    ).distinct()


def headline_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct title with its polarity words and sentiment score."""
    book = RawBook(spark, folder)
    return LexiconScorer(book.word_lists)(distinct_titles(*_read_channels(book.inputs)))


def sentiment_label_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Return the confusion matrix of the lexicon scorer against the annotators' labels."""
    book = RawBook(spark, folder)
    return label_confusion_matrix(
        book.inputs.read("headline_labels"), LexiconScorer(book.word_lists)
    )


def sentiment_train_score(spark: SparkSession, folder: str) -> DataFrame:
    """Train a sentiment model on the labelled titles, save it, and score every title."""
    inputs = RawInputs(spark, folder)
    labels_df = inputs.read("headline_labels")
    rss_df, search_df = (df.select("title") for df in _read_channels(inputs))
    return train_classifier(Warehouse.scratch(spark), labels_df)(
        assign_title_splits(labels_df, rss_df.union(search_df))
    )


def sector_sentiment_30d(spark: SparkSession, folder: str) -> DataFrame:
    """Return each receivable with its sector's news counts and sentiment for the 30 days before its due date."""
    book = RawBook(spark, folder)
    return with_sentiment(book.portfolio, book.calendar).select(
        "id_boleto",
        "ds_setor",
        "news_count",
        "negative_count",
        "latest_news_at",
        "vl_sentimento_setor",
    )


def market_mood(spark: SparkSession, folder: str) -> DataFrame:
    """Return each due date with the volume due and the market sentiment over the preceding 30 days."""
    book = RawBook(spark, folder)
    return with_market_mood(volume_by_due_date(book.receivables), book.calendar)
