"""Exact deduplication of texts after collapsing each run of ASCII whitespace to a single space."""

from __future__ import annotations

from pyspark.sql import DataFrame

from duebook.functions.sql import columns, literal
from duebook.llm.digest_runs import merge_duplicates
from duebook.llm.documents import ROW_KEY, doc_id_from_row_key, filter_by_verdicts
from duebook.operators.joins import broadcast_if_small, lookup_join
from duebook.operators.lineage import materialize_to_parquet

# Matches any whitespace run except a single space, which is already normalised.
_IRREGULAR_WHITESPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
NORMALISED_TEXT = (
    f"regexp_replace(coalesce(text, ''), {literal(_IRREGULAR_WHITESPACE)}, ' ')"
)
SHA_256 = "unhex(sha2(text, 256))"


def find_duplicate_groups(
    docs: DataFrame, rounds: int = 3, node_bytes: int = 32 << 20, digest: str = SHA_256
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``row_key`` for each document.

    The row with the smallest id in each duplicate group is kept. There are two passes, each merging sorted
    runs in ``rounds`` rounds (see ``digest_runs``). The first shuffles digests without texts to find those
    that occur more than once. The second processes only the matching rows, comparing their texts byte for
    byte before keeping the smaller id. The result is therefore exact for any binary ``digest`` of the
    normalised ``text``, and unique texts are never merged.

    Null texts are treated as empty, and long texts are not truncated. Null ids sort last. If several rows
    tie for the smallest id, including fully duplicated rows, exactly one is ``kept``. Empty input gives
    empty output. Other columns are ignored.
    """
    # Keep the digest non-nullable; otherwise the join adds a null filter that computes it a second time.
    hashed = docs.selectExpr(ROW_KEY, f"{NORMALISED_TEXT} AS text").selectExpr(
        "*", f"coalesce({digest}, X'') AS digest"
    )
    row_digests = materialize_to_parquet(hashed.drop("text"))
    digest_counts = merge_duplicates(
        row_digests.selectExpr("*", "'' AS text", "0L AS serial"), rounds, node_bytes
    )
    duplicate_digests = materialize_to_parquet(
        digest_counts.filter("copies > 1").select("digest")
    )
    n_duplicate_digests = duplicate_digests.count()
    duplicate_digests = broadcast_if_small(duplicate_digests, n_duplicate_digests)

    candidates = lookup_join(hashed, duplicate_digests, ["digest"], "left_semi")
    candidates = materialize_to_parquet(
        candidates.selectExpr("*", "monotonically_increasing_id() AS serial")
    )
    groups = materialize_to_parquet(merge_duplicates(candidates, rounds, node_bytes))
    # Without hash collisions, the digest alone is a sufficient join key, which avoids shuffling the texts again.
    has_collisions = groups.count() > n_duplicate_digests
    groups = groups.withColumnsRenamed({"row_key": "keeper", "serial": "kept_serial"})
    if has_collisions:
        members = lookup_join(candidates, groups, ["digest", "text"])
    else:
        members = lookup_join(
            candidates,
            broadcast_if_small(groups.drop("text"), n_duplicate_digests),
            ["digest"],
        )

    unique = lookup_join(row_digests, duplicate_digests, ["digest"], "left_anti")
    assignments = members.selectExpr(
        "row_key", "keeper", "copies", "serial = kept_serial AS kept", "digest"
    ).union(unique.selectExpr("row_key", "row_key", "1L", "true", "digest"))
    output_cols = columns(
        doc_id=doc_id_from_row_key("row_key"),
        keep_id=doc_id_from_row_key("keeper"),
        group_size="copies",
    )
    return assignments.select(*output_cols, "kept", "digest", "row_key")


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """Return exactly one row, with all its columns, per group found by ``find_duplicate_groups``."""
    return filter_by_verdicts(docs, find_duplicate_groups(docs))
