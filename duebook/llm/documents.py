"""Shared helpers for document tables, which have an integer ``doc_id`` column and a ``text`` column.

Both columns may contain nulls and duplicates, and additional columns are allowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from duebook.functions.sql import columns
from duebook.operators.joins import broadcast_if_small, lookup_join
from duebook.operators.lineage import materialize_to_parquet

DOC_ID = "bigint(doc_id) AS doc_id"

# Treat null as empty, and replace invalid UTF-8 with the Unicode replacement character.
TEXT = "make_valid_utf8(coalesce(text, ''))"

# Distinguishes rows even when ids are duplicated or null. Sorts by id, nulls last.
ROW_KEY = "struct(doc_id IS NULL AS unnamed, coalesce(bigint(doc_id), 0) AS id, xxhash64(text) AS hash) AS row_key"


def doc_id_from_row_key(row_key: str) -> str:
    """Return a SQL expression that extracts the original ``doc_id`` from a row key."""
    return f"if({row_key}.unnamed, NULL, {row_key}.id)"


def sized_lookup(df: DataFrame) -> DataFrame:
    """Materialize and count a narrow lookup table, and add a broadcast hint if it is small."""
    materialized = materialize_to_parquet(df)
    return broadcast_if_small(materialized, materialized.count())


def filter_by_verdicts(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per ``row_key`` marked ``kept`` in ``keep_flags``, which has one row per document.

    Only duplicated or dropped keys are joined, which avoids shuffling the texts as long as those keys are few.
    """
    key_stats = keep_flags.groupBy("row_key").agg(
        *columns(copies="count(*)", kept="any(kept)")
    )
    affected_keys = sized_lookup(
        key_stats.filter("copies > 1 OR NOT kept").drop("copies")
    )
    keyed = docs.selectExpr("struct(*) AS row", ROW_KEY)
    unaffected = lookup_join(keyed, affected_keys, ["row_key"], "left_anti")
    deduped = lookup_join(
        keyed, affected_keys.filter("kept"), ["row_key"], "left_semi"
    ).dropDuplicates(["row_key"])
    return unaffected.unionByName(deduped).select("row.*")
