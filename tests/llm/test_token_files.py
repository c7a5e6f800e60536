import itertools
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm import queries
from duebook.llm.huffman import CanonicalCode, compute_code_lengths
from duebook.llm.token_files import (
    FileLayout,
    TokenFile,
    read_token_files,
    write_token_files,
)
from duebook.llm.tokens import Vocabulary, WordCache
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
LARGE_END_ID_VOCABULARY = Vocabulary(
    os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=70_000
)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text(
            st.sampled_from(" \t\n\x0b\x1f\x85\u0301'sΣA1.")
            | st.characters(codec="utf-8")
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_tokenizer(texts):
    ((_, ids, offsets),) = VOCABULARY.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(VOCABULARY, text) for text in texts
    ]


def test_word_cache_returns_correct_ids_within_size_limit():
    cache = WordCache(VOCABULARY, max_bytes=2000)
    for seed in range(5):
        words = generate_text(400, seed).split()
        assert cache.ids_of(pa.array(words)).to_pylist() == [
            reference_token_ids(VOCABULARY, word)[:-1] for word in words
        ]
        assert 0 < cache.nbytes <= 2000


def test_word_cache_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        WordCache(LARGE_END_ID_VOCABULARY)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 1000), min_size=2, max_size=6), st.integers(3, 4))
def test_length_limited_huffman_codes_are_optimal(counts, max_bits):
    lengths = compute_code_lengths(np.array(counts), max_bits).astype(int)
    candidates = (
        c
        for c in itertools.product(range(1, max_bits + 1), repeat=len(counts))
        if sum(2.0**-n for n in c) <= 1
    )
    assert lengths @ counts == min(
        np.dot(candidate, counts) for candidate in candidates
    )
    assert lengths.max() <= max_bits and (2.0**-lengths).sum() == 1


def test_codes_are_canonical():
    words, checkpoints = CanonicalCode(np.array([3, 1, 0, 3, 2], np.uint8)).encode(
        np.array([1, 4, 0, 3]), 2
    )
    assert f"{words[0]:032b}".startswith("0" + "10" + "110" + "111")
    assert checkpoints.tolist() == [0, 3]


def test_rejects_too_many_symbols_and_symbols_without_codes():
    with pytest.raises(ValueError, match="at most 2 bits"):
        compute_code_lengths(np.ones(5, int), 2)
    with pytest.raises(ValueError, match="no code"):
        CanonicalCode(np.array([1, 0, 1], np.uint8)).encode(np.array([1]), 4)


def test_blocks_decode_independently():
    ids = np.minimum(np.random.default_rng(1).zipf(1.4, 300_000), 900)
    code = CanonicalCode(compute_code_lengths(np.bincount(ids), 11))
    words, checkpoints = code.encode(ids, 100)
    assert code.lengths.max() == 11
    assert np.array_equal(
        code.decode(words, checkpoints[::-1], 100).reshape(-1, 100)[::-1].ravel(), ids
    )


@pytest.mark.parametrize("vocabulary", [VOCABULARY, LARGE_END_ID_VOCABULARY])
def test_edge_case_rows_round_trip_in_sorted_order(spark, tmp_path, vocabulary):
    write_token_files(
        create_edge_case_documents(spark),
        str(tmp_path),
        vocabulary,
        FileLayout(12, 100, 50_000),
    )
    actual = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, np.array(reference_token_ids(vocabulary, text), vocabulary.dtype))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    expected.sort(key=lambda row: (row[0] is None, row[0], zlib.crc32(row[1])))
    assert [(row.doc_id, row.ids) for row in actual] == [
        (doc_id, ids.astype("<u4").tobytes()) for doc_id, ids in expected
    ]
    assert [row.start for row in actual] == [
        0,
        *itertools.accumulate(row.n_tokens for row in actual[:-1]),
    ]


def test_duplicate_rows_are_split_across_self_contained_files(spark, tmp_path):
    text = generate_text(50, 1)
    write_token_files(
        documents(spark, [(1, text)] * 200),
        str(tmp_path),
        VOCABULARY,
        FileLayout(file_ids=3000),
    )
    contents = [path.read_bytes() for path in (tmp_path / "files").glob("part-*")]
    files = [TokenFile.from_bytes(content) for content in contents]
    assert len({file.range_no for file in files}) > 3
    assert all(
        file.ids(7, 30).tolist() == reference_token_ids(VOCABULARY, text)[7:30]
        for file in files
    )
    # Flip one bit to simulate file corruption.
    corrupted = contents[0][:-20] + bytes([contents[0][-20] ^ 1]) + contents[0][-19:]
    with pytest.raises(ValueError, match="damaged"):
        TokenFile.from_bytes(corrupted)


@pytest.mark.parametrize("rows", [[], [(4, None)]])
def test_handles_empty_or_single_token_corpus(spark, tmp_path, rows):
    write_token_files(documents(spark, rows), str(tmp_path), VOCABULARY)
    assert (
        collect_sorted_tuples(read_token_files(spark, str(tmp_path)))
        == [(4, 0, 1, b"\1\0\0\0")][: len(rows)]
    )


def test_query_matches_tokenizer(spark):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_sample_rows("documents", "doc_id", "text", scale="sf0.001")
    ):
        ids = reference_token_ids(VOCABULARY, text)
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert (
        collect_sorted_tuples(queries.token_files(spark, get_data_dir("sf0.001")))
        == expected
    )
