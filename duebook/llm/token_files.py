"""Read and write a corpus as Huffman-coded token ids.

A corpus is a directory. ``files`` contains the binary files, one or more per ``doc_id`` range partition.
``ranges`` is a Parquet table with the starting token offset of each range. Each file has the following
sections, in order, with all numbers big-endian:

    header       ``DUEHUF01``, then 64 bits each: range number, token offset within the range, token count,
                 document count, tokens per block, vocabulary size, stream word count
    lengths      8 bits per vocabulary entry: its code length, or 0
    documents    17 bytes each: null id flag, document id, token count
    checkpoints  64 bits per block: its start offset in the stream
    stream       32-bit words
    trailer      the CRC-32 of all the above, and a line feed
"""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from duebook.functions.sql import columns
from duebook.llm.documents import DOC_ID, TEXT
from duebook.llm.huffman import CanonicalCode, compute_code_lengths
from duebook.llm.tokens import OUTPUT_ID_DTYPE, Vocabulary
from duebook.llm.workers import (
    to_binary_array,
    lengths_to_offsets,
    byte_lengths,
    flatten_binary,
    prepare_workers,
    slice_by_weight,
)
from duebook.operators.joins import broadcast_if_small
from duebook.operators.lineage import materialize_to_parquet

_MAGIC = b"DUEHUF01"
_HEADER = struct.Struct(">8s7q")
_TRAILER = struct.Struct(">Ix")
_DOCUMENT_DTYPE = np.dtype([("unnamed", "?"), ("doc_id", ">i8"), ("n_tokens", ">i8")])
_DECODE_BATCH_TOKENS = 1 << 21


@dataclass(frozen=True)
class FileLayout:
    """Token file settings: maximum code length in bits, tokens per block, and file rollover threshold in tokens."""

    max_code_bits: int = 18
    block_ids: int = 512
    file_ids: int = 1 << 24


@dataclass(frozen=True)
class TokenFile:
    """The in-memory representation of one token file."""

    range_no: int
    ids_before: int
    documents: np.ndarray
    code: CanonicalCode
    block_ids: int
    words: np.ndarray
    checkpoints: np.ndarray

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, decoding only the overlapping blocks."""
        first_block, offset = divmod(start, self.block_ids)
        checkpoints = self.checkpoints[first_block : math.ceil(stop / self.block_ids)]
        return self.code.decode(self.words, checkpoints, self.block_ids)[
            offset : offset + stop - start
        ]

    def to_bytes(self) -> bytes:
        """Serialize the file without its trailing line feed."""
        sizes = (
            self.documents["n_tokens"].sum(),
            len(self.documents),
            self.block_ids,
            len(self.code.lengths),
        )
        header = _HEADER.pack(
            _MAGIC, self.range_no, self.ids_before, *sizes, len(self.words)
        )
        sections = (
            self.code.lengths,
            self.documents,
            self.checkpoints.astype(">i8"),
            self.words.astype(">u4"),
        )
        body = b"".join([header, *(section.tobytes() for section in sections)])
        return body + zlib.crc32(body).to_bytes(4, "big")

    @classmethod
    def from_bytes(cls, content: bytes | memoryview) -> TokenFile:
        body = memoryview(content)[: -_TRAILER.size]
        trailer = content[-_TRAILER.size :]
        if bytes(body[: len(_MAGIC)]) != _MAGIC or _TRAILER.unpack(trailer) != (
            zlib.crc32(body),
        ):
            raise ValueError("not a token file, or a damaged one")
        (
            _,
            range_no,
            token_offset,
            n_ids,
            n_documents,
            block_ids,
            vocabulary_size,
            n_words,
        ) = _HEADER.unpack_from(body)
        layout = (
            ("u1", vocabulary_size),
            (_DOCUMENT_DTYPE, n_documents),
            (">i8", -(-n_ids // block_ids)),
            (">u4", n_words),
        )
        sections, position = [], _HEADER.size
        for dtype, count in layout:
            sections.append(np.frombuffer(body, dtype, count, position))
            position += sections[-1].nbytes
        lengths, documents, checkpoints, words = sections
        code = CanonicalCode(lengths)
        return cls(
            range_no,
            token_offset,
            documents,
            code,
            block_ids,
            words.astype(np.uint32),
            checkpoints,
        )


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    layout: FileLayout = FileLayout(),
) -> None:
    """Write the token ids of all texts in ascending ``doc_id`` order. ``path`` must not already contain a corpus.

    All files share one Huffman code, built from corpus-wide token frequencies. The texts are tokenized
    once and the ids are shuffled once. Files are committed by Spark's built-in writer, so any storage
    that Spark supports works, and task retries leave no orphaned files.

    A null or empty text produces only the end-of-document token. Documents are never split across files.
    Every row is written, including duplicates. Null ids sort last, and ties are broken by the CRC-32 of
    the tokens. Empty input produces a corpus with no documents. Other columns are ignored.
    """
    prepare_workers()
    spark = docs.sparkSession
    texts = docs.selectExpr(DOC_ID, f"{TEXT} AS text")
    tokenized = texts.mapInArrow(
        partial(_tokenize, vocabulary), "doc_id long, ids binary"
    )
    # The serial number makes the sort key unique, so even duplicate rows can be spread across partitions.
    tokens = materialize_to_parquet(
        tokenized.selectExpr(
            "*", "crc32(ids) AS crc", "monotonically_increasing_id() AS serial"
        ),
        "zstd",
    )
    counts = _count_token_ids(tokens, vocabulary)
    code = CanonicalCode(compute_code_lengths(counts, layout.max_code_bits))

    sort_keys = [asc_nulls_last("doc_id"), "crc", "serial"]
    n_ranges = max(1, math.ceil(counts.sum() / layout.file_ids))
    sorted_tokens = (
        tokens.repartitionByRange(n_ranges, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "ids")
    )
    contents = sorted_tokens.mapInArrow(
        partial(_encode_range, code, vocabulary.dtype, layout), "content binary"
    )
    # The text sink writes a string's bytes unchanged and appends the line feed.
    contents.selectExpr("string(content)").write.option("maxRecordsPerFile", 1).text(
        f"{path}/files", "none", "\n"
    )

    headers = _read_binary_files(spark, path).selectExpr(
        f"{_header_field(0)} AS range_no", f"{_header_field(2)} AS n_ids"
    )
    range_sizes = headers.groupBy("range_no").agg(*columns(n_ids="sum(n_ids)"))
    range_offsets = range_sizes.selectExpr(
        "range_no", "sum(n_ids) OVER (ORDER BY range_no) - n_ids AS range_start"
    )
    range_offsets.write.parquet(f"{path}/ranges")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored documents as ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``ids``.

    ``ids`` contains little-endian unsigned 32-bit integers. A corrupt file fails the job.
    """
    prepare_workers()
    range_offsets = spark.read.parquet(f"{path}/ranges")
    decoded = _read_binary_files(spark, path).mapInArrow(
        _decode_files,
        "range_no long, doc_id long, start long, n_tokens long, ids binary",
    )
    joined = decoded.join(
        broadcast_if_small(range_offsets, range_offsets.count()), "range_no"
    )
    return joined.selectExpr(
        "doc_id", "range_start + start AS start", "n_tokens", "ids"
    )


def _read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .load(f"{path}/files")
        .filter("length > 0")
        .select("content")
    )


def _header_field(index: int) -> str:
    return f"bigint(conv(hex(substring(content, {len(_MAGIC) + 8 * index + 1}, 8)), 16, 10))"


def _tokenize(
    vocabulary: Vocabulary, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk, ids, offsets in vocabulary.encode(batch["text"]):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"][chunk], "ids": to_binary_array(ids, offsets)}
            )


def _count_token_ids(tokens: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Count token frequencies in the corpus. Each task emits, and the driver collects, at most one row per id."""
    vocabulary_size = vocabulary.size
    dtype = vocabulary.dtype

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros(vocabulary_size, np.int64)
        for batch in batches:
            np.add.at(partial_counts, flatten_binary(batch["ids"], dtype)[0], 1)
        yield pa.record_batch(
            {
                "id": np.flatnonzero(partial_counts),
                "n": partial_counts[partial_counts > 0],
            }
        )

    totals = (
        tokens.select("ids")
        .mapInArrow(count_partition, "id long, n long")
        .groupBy("id")
        .agg(*columns(n="sum(n)"))
        .toArrow()
    )
    counts = np.zeros(vocabulary_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _split_by_file_size(
    batches: Iterable[pa.RecordBatch], file_bytes: int
) -> Iterator[pa.Table]:
    """Group rows into tables in order, ending each table at the row where its ``ids`` reach ``file_bytes``."""
    buffered, remaining_bytes = [], file_bytes
    for batch in batches:
        while len(batch):
            cumulative_bytes = np.cumsum(byte_lengths(batch["ids"]), dtype=np.int64)
            n_rows = min(
                int(np.searchsorted(cumulative_bytes, remaining_bytes)) + 1, len(batch)
            )
            buffered.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_bytes = remaining_bytes - cumulative_bytes[n_rows - 1]
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(buffered)
                buffered, remaining_bytes = [], file_bytes
    if buffered:
        yield pa.Table.from_batches(buffered)


def _encode_range(
    code: CanonicalCode,
    dtype: np.dtype,
    layout: FileLayout,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    range_no = TaskContext.get().partitionId()
    token_offset = 0
    for rows in _split_by_file_size(batches, layout.file_ids * dtype.itemsize):
        ids, offsets = flatten_binary(rows["ids"].combine_chunks(), dtype)
        documents = np.empty(len(rows), _DOCUMENT_DTYPE)
        documents["unnamed"] = rows["doc_id"].is_null().to_numpy()
        documents["doc_id"] = rows["doc_id"].fill_null(0).to_numpy()
        documents["n_tokens"] = np.diff(offsets)
        file = TokenFile(
            range_no,
            token_offset,
            documents,
            code,
            layout.block_ids,
            *code.encode(ids, layout.block_ids),
        )
        token_offset += len(ids)
        yield pa.record_batch({"content": pa.array([file.to_bytes()], pa.binary())})


def _decode_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for content in (content for batch in batches for content in batch["content"]):
        file = TokenFile.from_bytes(memoryview(content.as_buffer()))
        doc_lengths = file.documents["n_tokens"].astype(np.int64)
        offsets = lengths_to_offsets(doc_lengths)
        for chunk in slice_by_weight(doc_lengths, _DECODE_BATCH_TOKENS):
            documents = file.documents[chunk]
            ids = file.ids(int(offsets[chunk.start]), int(offsets[chunk.stop])).astype(
                OUTPUT_ID_DTYPE, copy=False
            )
            yield pa.record_batch(
                {
                    "range_no": np.full(len(documents), file.range_no),
                    "doc_id": pa.array(
                        documents["doc_id"].astype(np.int64),
                        mask=documents["unnamed"].copy(),
                    ),
                    "start": file.ids_before + offsets[chunk],
                    "n_tokens": doc_lengths[chunk],
                    "ids": to_binary_array(ids, lengths_to_offsets(doc_lengths[chunk])),
                }
            )
