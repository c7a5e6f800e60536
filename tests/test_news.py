"""Tests for news ingestion and sentiment scoring. All headlines and outlets are synthetic."""

from dataclasses import replace
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from duebook.defaults import EXPORT_DATE
from duebook.news import queries
from duebook.news.classifier import (
    SentimentClassifier,
    assign_title_splits,
    train_classifier,
)
from duebook.news.collect import NewsFilterConfig, build_feed_news, build_search_news
from duebook.news.lexicon import LABELS, LexiconScorer
from duebook.news.word_lists import WordLists
from duebook.operators.small import create_local_df
from tests.helpers import get_data_dir, create_raw_df, run_sql, collect_sorted_tuples
from tests.samples import (
    POLL_TIME,
    WORD_LISTS,
    make_feed_item,
    make_search_hit,
    write_inputs,
)


@pytest.fixture(scope="module")
def policy(spark):
    return NewsFilterConfig.from_word_lists(
        WordLists.from_table(create_raw_df(spark, "word_lists", WORD_LISTS)),
        EXPORT_DATE,
    )


def test_lexicon_sentiment_scores(spark, policy):
    expected = {
        "alta": (1, 0, 0),
        "ALTA!": (1, 0, 1),
        "lucro2lucro, crise": (2, 1, Decimal("0.3333")),
        "surpreende": (1, 1, 0),
        "altamente": (0, 0, 0),
    }
    titles_df = create_local_df(spark, [[title] for title in expected], "title string")
    assert {row[0]: row[1:] for row in policy.scorer(titles_df).collect()} == expected
    assert collect_sorted_tuples(
        LexiconScorer(WordLists())(titles_df), "sum(abs(score))"
    ) == [(0,)]


def test_feed_items_are_filtered_and_scored_on_untruncated_title(spark, policy):
    cutoff = datetime(2024, 1, 1)
    items = [
        make_feed_item("\N{GRINNING FACE}" * 500 + " crise", cutoff, link="x" * 3000),
        make_feed_item("sem data na GAZETA", source=None, link=None),
        make_feed_item("antiga", cutoff - timedelta(seconds=1)),
        make_feed_item("outra fonte", source="Blog", link="https://gazeta.example"),
        make_feed_item(""),
    ]
    news_df = build_feed_news(create_raw_df(spark, "rss_items", items), policy)
    assert collect_sorted_tuples(
        news_df,
        "length(tx_titulo)",
        "vl_sentimento",
        "dt_publicacao",
        "length(tx_link)",
    ) == [
        (18, 0, POLL_TIME, None),
        (390, -1, cutoff, 1990),
    ]


def test_deduplication_keeps_first_valid_search_hit_per_title(spark, policy):
    hits = [
        make_search_hit(1, 0, "Safra", url=None),
        make_search_hit(2, 3, "Safra", date_text="ontem"),
        make_search_hit(2, 4, "Safra"),
        make_search_hit(3, 0, "Safra"),
        make_search_hit(3, 1, "safra"),
    ]
    assert collect_sorted_tuples(
        build_search_news(create_raw_df(spark, "search_items", hits), policy),
        "search_id",
        "pos",
        "dt_publicacao",
    ) == [
        (2, 3, POLL_TIME - timedelta(days=6)),
        (3, 1, datetime(2025, 6, 1)),
    ]


def test_sentiment_classifier_is_accurate_on_held_out_titles(spark):
    data_dir = get_data_dir("sf0.01")
    predictions = {
        row.title: row
        for row in queries.sentiment_train_score(spark, data_dir).collect()
    }
    _, labels = run_sql(
        data_dir,
        f"SELECT title, label FROM headline_labels WHERE title <> '' AND label IN {LABELS}",
    )
    held_out = [
        (predictions[title][2:5], label)
        for title, label in labels
        if predictions[title].subset == "test"
    ]
    assert 0.25 < len(held_out) / len(labels) < 0.35
    assert (
        sum(probs[LABELS.index(label)] == max(probs) for probs, label in held_out)
        / len(held_out)
        >= 0.78
    )
    for row in predictions.values():
        assert row.p_pos + row.p_neg + row.p_neu == pytest.approx(1)
        assert float(row.score) == pytest.approx(
            row.p_pos - row.p_neg if len(row.title) >= 5 else 0, abs=5.1e-5
        )


def test_classifier_has_no_test_set_leakage_and_scores_match_after_reload(
    spark, warehouse
):
    phrases = {"sobe": "POS", "não sobe": "NEG"}
    rows = [
        {"title": f"{phrase} {n}", "label": label}
        for n in range(30)
        for phrase, label in phrases.items()
    ]
    labels_df = create_raw_df(
        spark,
        "headline_labels",
        [*rows, {"title": "12345", "label": "?"}, {"label": "NEU"}],
    )
    titles_df = assign_title_splits(labels_df, labels_df.limit(0))
    corrupted_labels_df = labels_df.join(titles_df, "title").selectExpr(
        "title", "if(subset = 'test', 'NEU', label) AS label"
    )
    scored_df = train_classifier(warehouse, corrupted_labels_df)(titles_df)
    test_df = scored_df.filter("subset = 'test'")
    assert collect_sorted_tuples(
        test_df, "max(p_neu) < 0.05", "every(score < 0 = (title LIKE 'não%'))"
    ) == [(True, True)]
    assert warehouse.journal("sentiment_model").latest()["holdout_accuracy"] == 0
    assert collect_sorted_tuples(
        SentimentClassifier.load(warehouse)(titles_df)
    ) == collect_sorted_tuples(scored_df)
