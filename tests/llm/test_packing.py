import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm import queries
from duebook.llm.packing import CapacityTree, pack_documents
from tests.helpers import get_data_dir, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    reference_token_ids,
    generate_text,
    read_sample_rows,
)

VOCABULARY = queries.load_default_vocabulary()


def first_fit(lengths: list[int], capacity: int) -> list[int]:
    remaining_capacity = [capacity] * len(lengths)
    assignments = []
    for length in lengths:
        assignments.append(
            next(
                bin_index
                for bin_index, available in enumerate(remaining_capacity)
                if available >= length
            )
        )
        remaining_capacity[assignments[-1]] -= length
    return assignments


def reference_chunks(rows: list[tuple], capacity: int) -> Counter:
    encoded = [
        (doc_id, reference_token_ids(VOCABULARY, text)) for doc_id, text, *_ in rows
    ]
    return Counter(
        (doc_id, start, len(ids), tuple(ids[start : start + capacity]))
        for doc_id, ids in encoded
        for start in range(0, len(ids), capacity)
    )


@settings(database=None)
@given(st.lists(st.integers(1, 20), min_size=1))
def test_capacity_tree_matches_first_fit(lengths):
    assert list(map(CapacityTree(len(lengths), 20).place, lengths)) == first_fit(
        lengths, 20
    )


def test_capacity_tree_rejects_oversized_item():
    with pytest.raises(ValueError, match="no bin"):
        CapacityTree(4, 10).place(11)


def test_packs_each_token_of_edge_case_rows_exactly_once(spark):
    actual = Counter()
    sequences = pack_documents(
        create_edge_case_documents(spark),
        VOCABULARY,
        100,
        pad_id=7,
        group_bytes=200_000,
    ).collect()
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        offset = 0
        for chunk in sequence.pieces:
            assert chunk.offset == offset
            actual[
                chunk.doc_id,
                chunk.start,
                chunk.doc_tokens,
                tuple(ids[offset : offset + chunk.length]),
            ] += 1
            offset += chunk.length
        assert offset == sequence.n_tokens <= 100
        assert ids[offset:] == ([] if offset.bit_count() == 1 else [7] * (100 - offset))
    assert actual == reference_chunks(EDGE_CASE_ROWS, 100)
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


def test_result_depends_on_seed_but_not_partitioning(spark):
    rows = [(n, generate_text(5 + n % 30, n)) for n in range(200)]
    baseline, repartitioned, reseeded = (
        collect_sorted_tuples(
            pack_documents(
                documents(spark, rows, partitions),
                VOCABULARY,
                128,
                group_bytes=8000,
                seed=seed,
            )
        )
        for partitions, seed in ((1, 1), (7, 1), (1, 2))
    )
    assert baseline == repartitioned != reseeded


def test_duplicate_rows_are_distributed_across_groups(spark):
    sequences = pack_documents(
        documents(spark, [(1, generate_text(20, 1))] * 900),
        VOCABULARY,
        128,
        group_bytes=20_000,
    )
    group_sizes = Counter(
        collect_sorted_tuples(
            sequences.selectExpr(
                "shiftright(sequence_id, 32) AS group", "explode(pieces)"
            ),
            "group",
        )
    )
    assert group_sizes.total() == 900 and max(group_sizes.values()) < 150


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(documents(spark, []), VOCABULARY).collect() == []


def test_query_matches_first_fit_decreasing(spark):
    chunks = queries.packed_sequences(spark, get_data_dir("sf0.001")).collect()
    expected = reference_chunks(
        read_sample_rows("documents", "doc_id", "text", scale="sf0.001"), 2048
    )
    assert sorted(chunk[:5] for chunk in chunks) == sorted(
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")), doc_tokens)
        for doc_id, start, doc_tokens, ids in expected
    )
    lengths = sorted((chunk.length for chunk in chunks), reverse=True)
    assignments = sorted((chunk.sequence_id, chunk.length) for chunk in chunks)
    assert assignments == sorted(zip(first_fit(lengths, 2048), lengths))
    assert sum(lengths) > 0.97 * 2048 * len({chunk.sequence_id for chunk in chunks})
