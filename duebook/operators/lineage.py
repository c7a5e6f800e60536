"""Checkpointing and caching of intermediate results, resilient to executor loss."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Parquet codec for data that is mostly IDs, which Snappy barely compresses.
COMPACT_CODEC = "zstd"

_FOLDER_LOCK = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, setting it on the SparkContext if needed.

    On a cluster, configure it with ``spark.checkpoint.dir``. Only local mode, which runs on a single
    machine, falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _FOLDER_LOCK:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="duebook-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize_to_parquet(
    rows: DataFrame, compression: str | None = None
) -> DataFrame:
    """Eagerly write the DataFrame to Parquet under the checkpoint directory and read it back.

    Use this for large or wide results: the data is compressed, readers benefit from column pruning,
    and the optimizer gets accurate size statistics.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "rows")
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Create an eager, reliable checkpoint that preserves partitioning and row order.

    This is faster than ``materialize_to_parquet`` for small results.
    """
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
