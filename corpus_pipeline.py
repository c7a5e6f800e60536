"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages but the last preserve the document schema;
the last returns the token ids of each document chunk and its position in a sequence. See the operator
docstrings in ``duebook.llm`` for details. In every stage, empty input produces empty output, very long
texts are not truncated, and extra input columns never collide with the stage's internal columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.llm import queries
from duebook.llm.exact_dedup import drop_duplicates
from duebook.llm.languages import filter_by_language
from duebook.llm.mixing import mix_sources
from duebook.llm.packing import pack_documents, explode_chunks
from duebook.llm.simhash import drop_near_duplicates
from duebook.operators.lineage import materialize_to_parquet


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently identified as one of the corpus languages.

    Texts that are null, contain no letters or match several languages equally are dropped. Nulls in other
    columns never drop a row, even if no row has a language label to train on. Duplicates get the same result.
    """
    return filter_by_language(docs, queries.train_default_language_models(docs))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ at most in whitespace, keeping the row with the smallest id (nulls last).

    Null text is treated as empty.
    """
    return drop_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each cluster of SimHash near-duplicates.

    Null and empty texts form a single cluster.
    """
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.NEAR_DUPLICATE_COVER
    )


def resample_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the target source weights. Copies keep the original id.

    Null is treated as a separate source, null and empty texts have zero weight, and every duplicate row counts.
    """
    return mix_sources(docs, queries.MIX_CONFIG)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences, including copies and null ids. Null or empty text yields only the end token."""
    return explode_chunks(
        pack_documents(docs, queries.load_default_vocabulary(), queries.SEQUENCE_TOKENS)
    )


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mixing", resample_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs
