import random
import re
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from duebook.llm import queries
from duebook.llm.anchors import HammingCover, build_similarity_edges
from duebook.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from duebook.operators.small import create_local_df
from tests.helpers import assert_same_rows, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    read_sample_rows,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    bit_columns = zip(
        *(f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles)
    )
    return int(
        "0"
        + "".join("01"[2 * bits.count("1") > len(shingles)] for bits in bit_columns),
        2,
    )


def label_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def reference_components(fingerprints: set[int], max_distance: int = 3) -> dict:
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return label_connected_components(fingerprints, edges)


def reference_groups(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows
    ]
    components = reference_components({value for _, value in doc_fingerprints})
    min_doc_ids = {
        components[value]: doc_id
        for doc_id, value in sorted(
            pair for pair in doc_fingerprints if pair[0] is not None
        )[::-1]
    }
    return [
        (doc_id, f"{value:016x}", min_doc_ids.get(components[value]))
        for doc_id, value in doc_fingerprints
    ]


def flip_bits(value: int, bits) -> int:
    return (value + 2**63 ^ sum(1 << bit for bit in bits)) - 2**63


def collect_linking_edges(
    spark, fingerprints: set[int], cover: HammingCover, **options
) -> list[tuple]:
    return collect_sorted_tuples(
        build_similarity_edges(
            create_local_df(spark, zip(fingerprints), "fingerprint long"),
            cover,
            **options,
        )
    )


@pytest.mark.parametrize(
    "text",
    [
        "",
        "one",
        "ONE two",
        "a b c d",
        "É a\u00a0b \x1c c\x0bd",
        "x y z " * 20_000 + "w",
    ],
)
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


def test_replicates_fingerprints_to_codeword_anchors_within_radius(spark):
    replicas_df = (
        HammingCover(8, parts=8)
        .replicate(spark.range(128).selectExpr("id AS fingerprint"))
        .filter("anchor < 128")
    )
    replicas = collect_sorted_tuples(replicas_df, "fingerprint", "anchor", "resident")
    codewords = {anchor for _, anchor, _ in replicas}
    assert len(codewords) == 16
    for resident, radius in ((True, 1), (False, 2)):
        expected = {
            (word, anchor)
            for word in range(128)
            for anchor in codewords
            if (word ^ anchor).bit_count() <= radius
        }
        assert {
            replica[:2] for replica in replicas if replica[2] == resident
        } == expected


@pytest.mark.parametrize(
    "cover",
    [HammingCover(3), HammingCover(4), HammingCover(1, 1), HammingCover(6, 4)],
    ids=str,
)
def test_connected_components_match_brute_force(spark, cover):
    rng, fingerprints = random.Random(5), set()
    for _ in range(500):
        value = rng.getrandbits(64) - 2**63
        fingerprints |= {
            value,
            flip_bits(
                value, rng.sample(range(64), rng.randint(1, cover.max_distance + 1))
            ),
        }
    fingerprints |= {
        0,
        flip_bits(0, [63]),
        flip_bits(0, [31, 63]),
        -1,
        flip_bits(-1, [30, 31, 32]),
    }
    assert label_connected_components(
        fingerprints, collect_linking_edges(spark, fingerprints, cover)
    ) == reference_components(fingerprints, cover.max_distance)


def test_skewed_anchors_are_tiled_and_emit_spanning_forest(spark):
    rng = random.Random(6)
    dense = {
        flip_bits(12345, rng.sample(range(0, 64, 4), rng.randint(0, 4)))
        for _ in range(1000)
    }
    sparse = {flip_bits(-777, rng.sample(range(32, 64), 5)) for _ in range(600)}
    edges = collect_linking_edges(spark, dense | sparse, HammingCover(), tile_rows=40)
    assert len(edges) < len(dense | sparse)
    assert label_connected_components(dense | sparse, edges) == reference_components(
        dense | sparse
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = create_edge_case_documents(spark)
    expected = reference_groups(EDGE_CASE_ROWS)
    actual = find_near_duplicate_groups(docs).collect()
    assert_same_rows(
        [
            (row.doc_id, f"{row.fingerprint % 2**64:016x}", row.component_id)
            for row in actual
        ],
        expected,
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [-3, 5, None, 7, 2**62, 11, 12, 13, 14]
    )
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, tmp_path):
    rows = read_sample_rows("documents", "doc_id", "text")
    rows += [(-1 - doc_id, f"{text} and more") for doc_id, text in rows[:200]]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = reference_groups(rows)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert_same_rows(queries.near_duplicates(spark, str(tmp_path)).collect(), expected)
