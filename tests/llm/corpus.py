"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from functools import cache

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from duebook.llm.tokens import Vocabulary
from duebook.operators.small import create_local_df
from tests.helpers import get_data_dir

SCHEMA = "doc_id long, text string, lang string, source string"

# Names that collide with the operators' own columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "row_key",
        "kept",
        "copies",
        "digest",
        "serial",
        "size",
        "rate",
        "target",
        "weight",
        "spans",
        "span",
    ),
    *(
        "language",
        "score",
        "fingerprint",
        "ids",
        "start",
        "tier",
        "host",
        "path",
        "rule",
        "id",
        "_key_hash",
        "a.b",
    ),
)


def generate_text(num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    syllables = ["ta", "ne", "ri", "so", "lu", "ka", "mé", "th", "ing", "or"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (5, generate_text(40, 1), "en", "web"),
    (5, generate_text(40, 1), "en", "web"),
    (5, generate_text(60, 2), "en", "books"),
    (None, generate_text(40, 1), None, "web"),
    (None, generate_text(30, 3), "en", None),
    (None, generate_text(30, 3), "en", None),
    (None, None, None, None),
    (7, None, "en", "empty"),
    (8, "", "en", "empty"),
    (9, " \t\r\n\x0b\x0c", "en", "Web"),
    (-3, generate_text(40, 1).replace(" ", " \n\t"), "en", "éco"),
    (
        2**62,
        "ΟΔΟΣ e\u0301 \u0301x İ 😀\u00a0a\x00b\x1cc\x85d It's <|endoftext|> <|ENDOFTEXT|> 日本語 12",
        "el",
        "web",
    ),
    (11, generate_text(200_000, 4), "en", "books"),
    (12, "x" * 20_000, "en", "books"),
    (13, "one", "en", "web"),
    (14, "One two", "en", "web"),
]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame, padding each row to four columns with nulls."""
    return create_local_df(
        spark, [[*row, None, None, None][:4] for row in rows], SCHEMA
    ).repartition(partitions)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    return add_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


def read_sample_rows(
    table_name: str, *columns: str, scale: str = "sf0.01"
) -> list[tuple]:
    table = pq.read_table(
        f"{get_data_dir(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*table.to_pydict().values(), strict=True))


_load_tokenizer = cache(Tokenizer.from_file)


def reference_token_ids(vocabulary: Vocabulary, text: str | None) -> list[int]:
    """Encode a document directly with the tokenizer and append the end-of-document token ID."""
    return [
        *_load_tokenizer(vocabulary.path)
        .encode(text or "", add_special_tokens=False)
        .ids,
        vocabulary.end_id,
    ]
