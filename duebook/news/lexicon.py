"""Lexicon-based headline sentiment scoring using positive and negative word lists."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from duebook.functions.sql import case_when, literal, is_in
from duebook.functions.text import words
from duebook.news.word_lists import WordLists

# Adds ``score``, a decimal(5,4) from -1 to 1, to a DataFrame with a ``title`` column.
Scorer = Callable[[DataFrame], DataFrame]

LABELS = ("POS", "NEG", "NEU")
MIN_TITLE_LENGTH = 5


def title_score(polarity: str) -> str:
    """Cast ``polarity`` to a decimal(5,4) score, using 0 if it is null or the title is too short."""
    return f"cast(if(length(title) < {MIN_TITLE_LENGTH}, 0, coalesce({polarity}, 0)) AS decimal(5,4))"


@dataclass(frozen=True)
class LexiconScorer:
    """Scorer that adds both word counts and a ``score`` of (positive - negative) / (positive + negative)."""

    lists: WordLists

    def __call__(self, df: DataFrame) -> DataFrame:
        counts_df = df.selectExpr("*", f"{words('title')} AS _words").selectExpr(
            "* EXCEPT (_words)",
            f"size(filter(_words, word -> {is_in('word', self.lists.positive)})) AS positive_words",
            f"size(filter(_words, word -> {is_in('word', self.lists.negative)})) AS negative_words",
        )
        polarity = "try_divide(positive_words - negative_words, positive_words + negative_words)"
        return counts_df.selectExpr("*", f"{title_score(polarity)} AS score")


def distinct_titles(first_df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Return the distinct titles across the DataFrames, excluding null and empty ones."""
    titles = first_df.select("title")
    for df in other_dfs:
        titles = titles.union(df.select("title"))
    return titles.filter("title <> ''").distinct()


def filter_valid_labels(labels: DataFrame) -> DataFrame:
    """Return the rows with a non-empty title and a label in ``LABELS``."""
    return labels.filter(f"title <> '' AND {is_in('label', LABELS)}")


def label_confusion_matrix(labels: DataFrame, scorer: Scorer) -> DataFrame:
    """Build the full 3x3 confusion matrix, using the sign of the score as the predicted label."""
    prediction_expr = case_when({"POS": "score > 0", "NEG": "score < 0"}, "NEU")
    cells = ", ".join(
        f"struct({label} AS label, {predicted} AS predicted,"
        f" count_if(label = {label} AND predicted = {predicted}) AS headlines, count_if(label = {label}) AS labelled)"
        for label in map(literal, LABELS)
        for predicted in map(literal, LABELS)
    )
    return (
        scorer(filter_valid_labels(labels))
        .selectExpr("label", f"{prediction_expr} AS predicted")
        .selectExpr(f"inline(array({cells}))")
        .selectExpr(
            "label",
            "predicted",
            "headlines",
            "try_divide(headlines, labelled) AS label_share",
        )
    )
