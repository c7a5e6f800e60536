"""Near-duplicate detection using SimHash fingerprints of word shingles."""

from __future__ import annotations

import re
from itertools import chain, islice, repeat, tee

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr
from xxhash import xxh64_intdigest

from duebook.functions.sql import columns
from duebook.llm.anchors import HammingCover, build_similarity_edges
from duebook.llm.documents import (
    ROW_KEY,
    doc_id_from_row_key,
    filter_by_verdicts,
    sized_lookup,
)
from duebook.llm.workers import prepare_workers
from duebook.operators.components import connected_components
from duebook.operators.joins import lookup_join
from duebook.operators.lineage import materialize_to_parquet

HASH_SEED = 42

# Small enough that the per-bit counts of a batch fit in uint16.
_SHINGLE_BATCH_SIZE = 1 << 15
# Split long texts in 1 MB chunks, because a word list takes ten times the memory of the raw text.
_TEXT_CHUNK_PATTERN = re.compile(rb"(?s).{1,1000000}\S*")


def fingerprint(text: bytes, shingle_size: int = 3) -> int:
    """Compute the SimHash of a UTF-8 text as a signed integer.

    A bit is set if it is set in more than half of the shingle hashes. The text is lowercased (ASCII only)
    and split on ASCII whitespace, and every shingle occurrence is hashed with XXH64. A text with fewer
    than ``shingle_size`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = chain.from_iterable(
        chunk[0].lower().split() for chunk in _TEXT_CHUNK_PATTERN.finditer(text)
    )
    first_words = list(islice(words, shingle_size))
    shifted = (
        islice(word_iter, shift, None)
        for shift, word_iter in enumerate(
            tee(chain(first_words, words), len(first_words))
        )
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_size: int = 3, cover: HammingCover = HammingCover()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``kept`` and ``row_key`` for each document.

    Two fingerprints share an edge if their Hamming distance is at most ``cover.max_distance``.
    ``component_id`` is the smallest id in the connected component, and ``kept`` flags the row with that id.
    All edges are used regardless of group size. Only fingerprints are shuffled, and they are deduplicated
    before comparison.

    Null and empty texts have fingerprint 0 and are matched like any other. Long texts are not truncated.
    Null ids sort last, so ``component_id`` is null only if every id in the group is null. Sharing an id
    does not connect rows. Ties for ``kept`` are broken by a hash of the text, and exact duplicate rows
    get the same flag. Empty input returns no rows. Other columns are ignored.
    """
    prepare_workers()

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py() or b"", shingle_size) for text in texts],
            pa.int64(),
        )

    hashed_docs = materialize_to_parquet(
        docs.select(
            expr(ROW_KEY), fingerprint_udf(expr("binary(text)")).alias("fingerprint")
        )
    )
    distinct_fingerprints = materialize_to_parquet(
        hashed_docs.groupBy("fingerprint").agg(*columns(least="min(row_key)"))
    )
    components = connected_components(
        build_similarity_edges(distinct_fingerprints.select("fingerprint"), cover)
    )
    component_lookup = sized_lookup(components.withColumnRenamed("node", "fingerprint"))
    joined = lookup_join(
        distinct_fingerprints, component_lookup, ["fingerprint"], "left"
    )
    members = joined.selectExpr(
        "fingerprint", "least", "coalesce(component, fingerprint) AS component"
    )
    canonical_keys = members.groupBy("component").agg(*columns(keeper="min(least)"))
    canonical_lookup = lookup_join(members, canonical_keys, ["component"]).select(
        "fingerprint", "keeper"
    )
    return lookup_join(hashed_docs, canonical_lookup, ["fingerprint"]).select(
        *columns(
            doc_id=doc_id_from_row_key("row_key"),
            fingerprint="fingerprint",
            component_id=doc_id_from_row_key("keeper"),
        ),
        *columns(kept="row_key = keeper", row_key="row_key"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, cover: HammingCover = HammingCover()
) -> DataFrame:
    """Keep exactly one row per group found by ``find_near_duplicate_groups``, preserving all input columns."""
    return filter_by_verdicts(
        docs, find_near_duplicate_groups(docs, shingle_size, cover)
    )
