"""Pack documents into training sequences using first-fit decreasing bin packing."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from duebook.functions.draws import hash_bucket
from duebook.llm.documents import DOC_ID, TEXT
from duebook.llm.tokens import OUTPUT_ID_DTYPE, Vocabulary
from duebook.llm.workers import (
    to_binary_array,
    lengths_to_offsets,
    byte_lengths,
    flatten_binary,
    prepare_workers,
    concat_ranges,
    slice_by_weight,
)

_CHUNKS_SCHEMA = (
    "doc_id long, row_hash long, repeat long, start long, doc_tokens long, ids binary"
)
_SEQUENCES_SCHEMA = (
    "sequence_id long, n_tokens long, ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)
# Per-row overhead in a group, excluding the text.
_ROW_BYTES = 64
_ASSEMBLY_BATCH_TOKENS = 1 << 19


class CapacityTree:
    """A tournament tree over bins, where each node stores the maximum remaining capacity in its subtree."""

    def __init__(self, n_bins: int, capacity: int) -> None:
        self._leaves = 1 << (n_bins - 1).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def place(self, length: int) -> int:
        """Assign an item to the first bin with enough capacity, in logarithmic time, and return the bin index."""
        remaining, node = self._room, 1
        if remaining[node] < length:
            raise ValueError(f"no bin has room for {length}")
        while node < self._leaves:
            node = 2 * node + (remaining[2 * node] < length)
        remaining[node] -= length
        bin_index = node - self._leaves
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return bin_index


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    pad_id: int = 0,
    group_bytes: int = 16 << 20,
    seed: int = 42,
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, ``ids`` and its document chunks as ``pieces``.

    Only documents longer than ``capacity`` are split, into full chunks and a remainder. A seeded hash
    buckets the chunks into groups of about ``group_bytes`` of text. Each group is packed independently:
    longest chunk first, into the first sequence with enough capacity. Token ids are shuffled once.

    ``ids`` holds little-endian unsigned 32-bit integers: ``n_tokens`` token ids, padded to ``capacity``
    with ``pad_id`` unless ``n_tokens`` is a power of two. Each chunk records its document's ``doc_id`` and
    ``doc_tokens``, its ``start`` in the document, its ``length``, and its ``offset`` in the sequence.
    Sequence ids are unique but not consecutive.

    A null or empty text yields only the end token, and chunks of a very long text are spread across groups.
    Rows with null or duplicate ids are all packed. Equal-length chunks are ordered by hash, so the result
    is independent of the input partitioning unless there are exact duplicate rows. Empty input
    gives no sequences. Other columns are ignored.
    """
    prepare_workers()
    (total_bytes,) = docs.selectExpr(
        f"sum(bigint(coalesce(octet_length(text), 0)) + {_ROW_BYTES})"
    ).first()
    n_groups = math.ceil((total_bytes or 1) / group_bytes)
    texts_df = docs.selectExpr(
        DOC_ID, f"{TEXT} AS text", f"xxhash64({seed}, doc_id, text) AS row_hash"
    )
    chunks_df = texts_df.mapInArrow(
        partial(_chunk_documents, vocabulary, capacity), _CHUNKS_SCHEMA
    )
    bucketed_df = chunks_df.selectExpr(
        "*", f"{hash_bucket('row_hash, repeat, start', n_groups, seed)} AS group_no"
    )
    dtype = vocabulary.dtype

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack_group(pa.Table.from_batches(batches), dtype, capacity, pad_id)

    # Groups are evenly sized, so round-robin assignment balances tasks better than hash partitioning.
    n_partitions = min(
        n_groups, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        bucketed_df.repartitionById(n_partitions, "group_no")
        .groupBy("group_no")
        .applyInArrow(pack, _SEQUENCES_SCHEMA)
    )


def explode_chunks(sequences_df: DataFrame) -> DataFrame:
    """Return one row per chunk, with its slice of the sequence's ``ids`` and their checksum ``ids_crc32``."""
    id_bytes = OUTPUT_ID_DTYPE.itemsize
    return (
        sequences_df.selectExpr("sequence_id", "ids AS all_ids", "inline(pieces)")
        .selectExpr(
            "*",
            f"substring(all_ids, int({id_bytes} * offset + 1), int({id_bytes} * length)) AS ids",
        )
        .selectExpr(
            "doc_id",
            "start",
            "length",
            "crc32(ids) ids_crc32",
            "doc_tokens",
            "sequence_id",
            "offset",
            "ids",
        )
    )


def _chunk_documents(
    vocabulary: Vocabulary, capacity: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    hash_counts: Counter[int] = Counter()
    partition_id = TaskContext.get().partitionId()

    def assign_salt(row_hash: int) -> int:
        """Return 0 for a row's first occurrence in this task, else a unique salt to spread duplicates across groups."""
        hash_counts[row_hash] += 1
        return (
            partition_id << 32 | hash_counts[row_hash]
            if hash_counts[row_hash] > 1
            else 0
        )

    for batch in batches:
        salts = pa.array(map(assign_salt, batch["row_hash"].to_pylist()), pa.int64())
        doc_keys = batch.select(["doc_id", "row_hash"]).append_column("repeat", salts)
        for row_slice, ids, offsets in vocabulary.encode(batch["text"]):
            doc_lengths = np.diff(offsets)
            chunk_counts = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
            starts = concat_ranges(0, chunk_counts) * capacity
            chunk_tokens = to_binary_array(
                ids, np.append(offsets[doc_indices] + starts, len(ids))
            )
            columns = [
                *doc_keys[row_slice].take(doc_indices).columns,
                starts,
                doc_lengths[doc_indices],
                chunk_tokens,
            ]
            yield pa.record_batch(
                columns, names=[*doc_keys.schema.names, "start", "doc_tokens", "ids"]
            )


def _pack_group(
    chunks: pa.Table, dtype: np.dtype, capacity: int, pad_id: int
) -> Iterator[pa.RecordBatch]:
    chunks = chunks.combine_chunks()
    lengths = byte_lengths(chunks["ids"]).astype(np.int64) // dtype.itemsize
    longest_first = np.lexsort(
        (chunks["start"].to_numpy(), chunks["row_hash"].to_numpy(), -lengths)
    )
    tree = CapacityTree(len(chunks), capacity)
    bin_indices = np.fromiter(
        map(tree.place, lengths[longest_first].tolist()), np.int64
    )

    packed_order = longest_first[np.argsort(bin_indices, kind="stable")]
    bin_offsets = lengths_to_offsets(np.bincount(bin_indices))
    sequence_ids = (chunks["group_no"][0].as_py() << 32) + np.arange(
        len(bin_offsets) - 1
    )
    for sequence_slice in slice_by_weight(
        np.full(len(sequence_ids), capacity), _ASSEMBLY_BATCH_TOKENS
    ):
        offsets = bin_offsets[sequence_slice.start : sequence_slice.stop + 1]
        (chunk_batch,) = chunks.take(
            packed_order[offsets[0] : offsets[-1]]
        ).to_batches()
        yield _assemble_sequences(
            sequence_ids[sequence_slice],
            chunk_batch,
            offsets - offsets[0],
            dtype,
            capacity,
            pad_id,
        )


def _assemble_sequences(
    sequence_ids: np.ndarray,
    chunks: pa.RecordBatch,
    bin_offsets: np.ndarray,
    dtype: np.dtype,
    capacity: int,
    pad_id: int,
) -> pa.RecordBatch:
    """Build padded sequences from ordered chunks; ``bin_offsets`` delimits each sequence's rows in ``chunks``."""
    ids, chunk_offsets = flatten_binary(chunks["ids"], dtype)
    sequence_offsets = chunk_offsets[bin_offsets]
    token_counts = np.diff(sequence_offsets)
    padded_offsets = lengths_to_offsets(
        np.where(np.bitwise_count(token_counts) == 1, token_counts, capacity)
    )
    padded_ids = np.full(padded_offsets[-1], pad_id, OUTPUT_ID_DTYPE)
    padded_ids[concat_ranges(padded_offsets[:-1], token_counts)] = ids
    chunk_metadata = {
        "doc_id": chunks["doc_id"],
        "start": chunks["start"],
        "length": np.diff(chunk_offsets),
        "doc_tokens": chunks["doc_tokens"],
        "offset": chunk_offsets[:-1]
        - np.repeat(sequence_offsets[:-1], np.diff(bin_offsets)),
    }
    return pa.record_batch(
        {
            "sequence_id": sequence_ids,
            "n_tokens": token_counts,
            "ids": to_binary_array(padded_ids, padded_offsets),
            "pieces": pa.ListArray.from_arrays(
                bin_offsets.astype(np.int32),
                pa.record_batch(chunk_metadata).to_struct_array(),
            ),
        }
    )
