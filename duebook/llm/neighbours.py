"""Approximate nearest neighbour search by cosine similarity, using one vantage-point tree per shard.

Vectors and queries are DataFrames with an integer ``vec_id`` and an array ``embedding``.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from duebook.functions.sql import columns
from duebook.llm.vantage_tree import KnnSearch, VantagePointTree
from duebook.llm.workers import prepare_workers
from duebook.operators.lineage import scratch_path, materialize_to_parquet

_IS_FINITE = "x IS NOT NULL AND NOT isnan(x) AND abs(x) <> double('inf')"
_IS_VALID_VECTOR = f"id IS NOT NULL AND forall(vector, x -> {_IS_FINITE}) AND exists(vector, x -> x <> 0)"
_NEIGHBOURS_SCHEMA = "query_id long, query_no long, vec_id long, score double"
_RANK = "row_number() OVER (PARTITION BY query_id, query_no ORDER BY score DESC, vec_id) AS rank"


@dataclass(frozen=True)
class VectorIndex:
    """A sharded index. ``trees`` has one row per shard and vector length, and can be saved like any DataFrame."""

    trees: DataFrame
    shards: int
    leaf_size: int


def build_index(
    vectors_df: DataFrame, shard_bytes: int = 8 << 20, leaf_size: int = 64
) -> VectorIndex:
    """Index valid rows, hash-partitioned into shards of about ``shard_bytes`` to avoid skew from equal vectors.

    Rows are skipped if their id is null, or their vector is null, empty, all zeros, or has a null or
    non-finite component. Exact duplicate rows are indexed once. Empty input gives an empty
    index. Other columns are ignored.
    """
    prepare_workers()
    partitioned_df, n_shards = _partition_vectors(vectors_df, shard_bytes)

    def build_tree(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        tree = VantagePointTree.build(*_to_numpy(shard), leaf_size)
        return _serialize_arrays(
            key, ids=tree.ids, vectors=tree.vectors, radii=tree.radii
        )

    schema = "dimensions int, part long, ids binary, vectors binary, radii binary"
    trees_df = (
        partitioned_df.groupBy("dimensions", "part")
        .applyInArrow(build_tree, schema)
        .withColumnRenamed("part", "shard")
    )
    return VectorIndex(materialize_to_parquet(trees_df), n_shards, leaf_size)


def find_nearest_neighbours(
    index: VectorIndex,
    queries_df: DataFrame,
    k: int = 5,
    relaxation: float = 2.0,
    block_bytes: int = 1 << 20,
    blocks_per_pass: int = 32,
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, ``vec_id`` and exact cosine ``score``.

    A ``relaxation`` of 1 gives an exact search. A larger factor prunes more, and the distance to the i-th
    returned neighbour is at most that factor times the distance to the true one.

    Distinct queries are hash-partitioned into blocks of about ``block_bytes``, and ``blocks_per_pass`` blocks are
    broadcast per index scan, so more queries add passes without increasing the broadcast size. Trees are
    searched map-side, one block at a time, and only each task's top ``k`` per query are shuffled. Each pass
    is written out before the next starts, so losing an executor only recomputes part of one pass.

    Queries are validated like indexed rows. A query's candidates are the vectors of the same length, excluding
    those with its own id; if there are fewer than ``k``, all are returned. Ties resolve to the smaller
    ``vec_id``. Different queries that share an id are ranked separately. Other columns are ignored.
    """
    if min(k, relaxation, blocks_per_pass) < 1:
        raise ValueError("k, the relaxation and the blocks per pass must be at least 1")
    prepare_workers()
    spark = queries_df.sparkSession
    partitioned_df, n_blocks = _partition_vectors(queries_df, block_bytes)

    def serialize_block(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        ids, vectors = _to_numpy(block.sort_by("hash"))
        return _serialize_arrays(key, query_ids=ids, query_vectors=vectors)

    schema = "dimensions int, part long, query_ids binary, query_vectors binary"
    blocks_df = materialize_to_parquet(
        partitioned_df.groupBy("dimensions", "part").applyInArrow(
            serialize_block, schema
        )
    )
    search = partial(_search, index.leaf_size, k, relaxation)
    results_path = scratch_path(spark, "neighbours")
    for first_block in range(0, n_blocks, blocks_per_pass):
        broadcast_blocks_df = broadcast(
            blocks_df.filter(
                f"part >= {first_block} AND part < {first_block + blocks_per_pass}"
            )
        )
        candidates_df = index.trees.join(broadcast_blocks_df, "dimensions").mapInArrow(
            search, _NEIGHBOURS_SCHEMA
        )
        top_k_df = candidates_df.selectExpr(
            "query_id", _RANK, "vec_id", "score"
        ).filter(f"rank <= {k}")
        top_k_df.write.parquet(results_path, mode="append")
    return spark.read.parquet(results_path)


def recall(retrieved_df: DataFrame, ground_truth_df: DataFrame) -> float:
    """Return the fraction of ground-truth neighbours that were retrieved, or 1 if the ground truth is empty."""
    hits_df = (
        retrieved_df.select("query_id", "vec_id")
        .distinct()
        .selectExpr("*", "true AS hit")
    )
    joined_df = ground_truth_df.join(hits_df, ["query_id", "vec_id"], "left")
    return (
        joined_df.agg(*columns(recall="coalesce(avg(int(hit IS NOT NULL)), 1)"))
        .first()
        .recall
    )


def _partition_vectors(
    vectors_df: DataFrame, partition_bytes: int
) -> tuple[DataFrame, int]:
    """Return the distinct valid rows with ``dimensions`` and ``part`` columns, and the number of partitions."""
    typed_df = vectors_df.selectExpr(
        "bigint(vec_id) AS id", "cast(embedding AS array<double>) AS vector"
    )
    (total_bytes,) = typed_df.selectExpr("sum(8L * (array_size(vector) + 1))").first()
    n_partitions = math.ceil((total_bytes or 1) / partition_bytes)
    hashed_df = (
        typed_df.filter(_IS_VALID_VECTOR)
        .distinct()
        .selectExpr("*", "xxhash64(id, vector) AS hash")
    )
    return (
        hashed_df.selectExpr(
            "*",
            "array_size(vector) AS dimensions",
            f"pmod(hash, {n_partitions}) AS part",
        ),
        n_partitions,
    )


def _to_numpy(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["id"].to_numpy(), table[
        "vector"
    ].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _serialize_arrays(key: tuple[pa.Scalar, ...], **arrays: np.ndarray) -> pa.Table:
    serialized = {name: [array.tobytes()] for name, array in arrays.items()}
    return pa.table({"dimensions": [key[0]], "part": [key[1]], **serialized})


def _search(
    leaf_size: int, k: int, relaxation: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (record,) in (
        batch[i : i + 1].to_pylist() for batch in batches for i in range(len(batch))
    ):
        ids, query_ids = (
            np.frombuffer(record[name], np.int64) for name in ("ids", "query_ids")
        )
        vectors = np.frombuffer(record["vectors"]).reshape(len(ids), -1)
        queries = np.frombuffer(record["query_vectors"]).reshape(len(query_ids), -1)
        tree = VantagePointTree(ids, vectors, np.frombuffer(record["radii"]), leaf_size)
        top_k = KnnSearch(tree, query_ids, queries, k, relaxation)
        query_indices, neighbour_indices = np.nonzero(np.isfinite(top_k.scores))
        yield pa.record_batch(
            {
                "query_id": query_ids[query_indices],
                "query_no": (record["part"] << 32) + query_indices,
                "vec_id": top_k.ids[query_indices, neighbour_indices],
                "score": top_k.scores[query_indices, neighbour_indices],
            }
        )
