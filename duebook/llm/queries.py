"""Predefined corpus queries over a directory containing the ``documents``, ``embeddings`` and ``pages`` tables.

Each query applies one operator with the standard settings to a full table and reports on its output.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from duebook.functions.sql import columns, literal, is_in
from duebook.llm import credentials
from duebook.llm.anchors import HammingCover
from duebook.llm.exact_dedup import find_duplicate_groups
from duebook.llm.languages import (
    LanguageModels,
    identify_languages,
    train_language_models,
)
from duebook.llm.mixing import MixConfig, plan_mix
from duebook.llm.neighbours import build_index, find_nearest_neighbours
from duebook.llm.packing import pack_documents, explode_chunks
from duebook.llm.personal_data import CORE_RECOGNIZERS, find_pii
from duebook.llm.simhash import find_near_duplicate_groups
from duebook.llm.spans import SpanPattern
from duebook.llm.token_files import read_token_files, write_token_files
from duebook.llm.tokens import Vocabulary
from duebook.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    label_urls,
    train_url_classifier,
)
from duebook.operators.lineage import scratch_path

MIX_CONFIG = MixConfig(weights=(5, 2, 1), total_share=1.5, max_repeats=2)
SEQUENCE_TOKENS = 2048
SHINGLE_WORDS = 3
NEAR_DUPLICATE_COVER = HammingCover(max_distance=3)
IS_HOLDOUT = "(crc32(string(doc_id)) % 4 <=> 2)"
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the word BPE tokenizer from ``tokenizer_dir`` (default ``$TOKENIZER_DIR``), with end-of-document id 1."""
    resolved_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Vocabulary(
        os.path.join(resolved_dir, "word_bpe_49k.json"), end_id=1, by_word=True
    )


def train_default_language_models(docs: DataFrame) -> LanguageModels:
    """Train models on the documents' language labels, holding out a quarter of the ids to measure accuracy."""
    return train_language_models(docs.filter(f"NOT {IS_HOLDOUT}"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Huffman-coded token files, read them back, and return each document's position and checksum."""
    corpus_path = scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"), corpus_path, load_default_vocabulary()
    )
    return read_token_files(spark, corpus_path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's size and target, and how many words it adds to the mix."""
    plan_df = plan_mix(read_table(spark, data_dir, "documents"), MIX_CONFIG)
    return plan_df.selectExpr(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four core kinds."""
    return _build_span_report(
        find_pii(read_table(spark, data_dir, "documents")), CORE_RECOGNIZERS
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    sequences_df = pack_documents(
        read_table(spark, data_dir, "documents"),
        load_default_vocabulary(),
        SEQUENCE_TOKENS,
    )
    return explode_chunks(sequences_df).drop("ids")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets: rule matches, plus tokens in formats inferred from them or in published formats."""
    docs = read_table(spark, data_dir, "documents")
    formats = (
        credentials.infer_formats(credentials.label_credentials_by_rule(docs))
        + credentials.infer_published_formats()
    )
    return _build_span_report(
        credentials.find_secrets(docs, formats), credentials.RULES
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose id is divisible by 50, excluding self-matches."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id % 50 = 0"), k=5
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out of training."""
    docs = read_table(spark, data_dir, "documents")
    predictions_df = identify_languages(docs, train_default_language_models(docs))
    return predictions_df.select(
        "doc_id",
        *columns(
            held_out=IS_HOLDOUT, lang_pred="language.name", score="language.score"
        ),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, NEAR_DUPLICATE_COVER
    )
    return groups_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to a tree classifier trained from the rules and blocklisted words."""
    pages_df = read_table(spark, data_dir, "pages")
    classifier = train_url_classifier(label_urls(pages_df, URL_RULES))
    return classify_urls(pages_df, URL_RULES, classifier).select(
        "row.page_id", "host", "path", "rule", "verdict", "score"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether it is kept after deduplication."""
    groups_df = find_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def _build_span_report(
    spans_df: DataFrame, base_patterns: Sequence[SpanPattern]
) -> DataFrame:
    """Return span counts and a digest for the kinds in ``base_patterns``, plus all spans as ``kind:start:end``."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    kinds = [pattern.kind for pattern in base_patterns]
    count_exprs = {
        f"n_{kind}": f"bigint(size(filter(spans, span -> span.kind = {literal(kind)})))"
        for kind in kinds
    }
    base_spans_expr = format_spans(
        f"filter(spans, span -> {is_in('span.kind', kinds)})"
    )
    return spans_df.select(
        "doc_id",
        *columns(
            **count_exprs,
            base_sha256=f"sha2({base_spans_expr}, 256)",
            spans=format_spans("spans"),
        ),
    )
