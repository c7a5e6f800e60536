"""Headline sentiment classifier trained on labelled titles."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from duebook.defaults import SEED
from duebook.functions.draws import held_out
from duebook.functions.sql import case_when, literal, map_lookup, is_in
from duebook.functions.text import words
from duebook.news.lexicon import LABELS, title_score, filter_valid_labels
from duebook.operators.lineage import checkpoint
from duebook.operators.training import class_label
from duebook.operators.validation import DataQualityError
from duebook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MODEL_NAME = "sentiment_model"
PROBABILITY_COLUMNS = ("p_pos", "p_neg", "p_neu")

# Portuguese words that negate the next word, and words that introduce a contrastive clause.
NEGATIONS = ("não", "nem", "nunca", "sem")
CONTRASTS = ("mas", "porém", "contudo", "embora", "apesar")

# Terms are hashed into this many features, so no word is dropped however large the vocabulary grows.
NUM_HASH_FEATURES = 2**17
REG_PARAM = 0.002

_CLAUSE_END = r"[.,;:!?](\s|$)"


def _terms(title: str) -> str:
    """Tokenize the title, tagging words that are negated or in a contrastive clause, as both affect sentiment."""
    tagged_word = (
        f"if({is_in('get(clause, n - 1)', NEGATIONS)}, 'not:', '') ||"
        f" if({is_in('clause[0]', CONTRASTS)}, 'aside:', '') || word"
    )
    clauses = (
        f"transform(split({title}, {literal(_CLAUSE_END)}), part -> {words('part')})"
    )
    return f"flatten(transform({clauses}, clause -> transform(clause, (word, n) -> {tagged_word})))"


@dataclass(frozen=True)
class SentimentClassifier:
    """Scorer that adds the three class probabilities and a ``score`` of ``p_pos - p_neg``."""

    model: PipelineModel

    @classmethod
    def fit(cls, labels: DataFrame) -> SentimentClassifier:
        """Fit multinomial logistic regression on valid labelled rows, keeping duplicates and conflicting labels."""
        label = class_label(
            map_lookup("label", {name: index for index, name in enumerate(LABELS)}),
            len(LABELS),
        )
        train_df = checkpoint(
            filter_valid_labels(labels).select(
                expr(_terms("title")).alias("_terms"), label
            )
        )
        if train_df.isEmpty():
            raise DataQualityError("there are no annotated titles to train on")
        stages = [
            HashingTF(
                inputCol="_terms",
                outputCol="_counts",
                numFeatures=NUM_HASH_FEATURES,
                binary=True,
            ),
            LogisticRegression(
                family="multinomial",
                regParam=REG_PARAM,
                standardization=False,
                tol=1e-4,
                featuresCol="_counts",
                probabilityCol="_chances",
            ),
        ]
        return cls(Pipeline(stages=stages).fit(train_df))

    @classmethod
    def load(cls, warehouse: Warehouse) -> SentimentClassifier | None:
        """Load the most recently saved classifier, or return None if there is none."""
        journal = warehouse.journal(MODEL_NAME)
        entry = journal.latest()
        return (
            cls(PipelineModel.load(f"{journal.folder.path}/{entry['folder']}"))
            if entry
            else None
        )

    def save(self, warehouse: Warehouse, holdout_accuracy: float | None = None) -> None:
        journal = warehouse.journal(MODEL_NAME)
        name, path = journal.folder.new_subfolder()
        self.model.save(path)
        journal.add({"folder": name, "holdout_accuracy": holdout_accuracy})

    def __call__(self, df: DataFrame) -> DataFrame:
        predictions = self.model.transform(
            df.selectExpr("*", f"{_terms('title')} AS _terms")
        )
        return (
            predictions.withColumn("_chances", vector_to_array(col("_chances")))
            .selectExpr(
                *df.columns,
                *(
                    f"_chances[{i}] AS {name}"
                    for i, name in enumerate(PROBABILITY_COLUMNS)
                ),
            )
            .selectExpr("*", f"{title_score('p_pos - p_neg')} AS score")
        )

    def accuracy(self, labels: DataFrame) -> float | None:
        """Return the fraction of valid labelled rows whose predicted class matches the label."""
        max_prob = f"greatest({', '.join(PROBABILITY_COLUMNS)})"
        predicted = case_when(
            {
                label: f"{prob_col} = {max_prob}"
                for label, prob_col in zip(LABELS, PROBABILITY_COLUMNS)
            }
        )
        return (
            self(filter_valid_labels(labels))
            .selectExpr(f"avg(int(label = {predicted}))")
            .collect()[0][0]
        )


def train_classifier(
    warehouse: Warehouse, labels: DataFrame, seed: int = SEED
) -> SentimentClassifier:
    """Fit on 70% of the labelled titles and save the model with its holdout accuracy."""
    is_test = held_out("title", seed)
    classifier = SentimentClassifier.fit(labels.filter(f"NOT {is_test}"))
    holdout_accuracy = classifier.accuracy(labels.filter(is_test))
    log.info("held-out accuracy of the sentiment model: %s", holdout_accuracy)
    classifier.save(warehouse, holdout_accuracy)
    return classifier


def assign_title_splits(
    labels: DataFrame, collected_df: DataFrame, seed: int = SEED
) -> DataFrame:
    """Assign each distinct labelled or collected title to 'train', 'test' or 'unlabelled'."""
    labelled_df = labels.selectExpr("title", f"{is_in('label', LABELS)} AS usable")
    titles = labelled_df.union(collected_df.selectExpr("title", "false AS usable"))
    subset = case_when(
        {"unlabelled": "any(usable) IS NOT TRUE", "test": held_out("title", seed)},
        "train",
    )
    return (
        titles.filter("title <> ''").groupBy("title").agg(expr(f"{subset} AS subset"))
    )
