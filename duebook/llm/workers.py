"""Helpers for processing Arrow batches in Python workers."""

from __future__ import annotations

import uuid
import zipfile
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, SparkFiles
from pyspark.sql import SparkSession

BATCH_BYTES = 6 << 20
_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers() -> None:
    """Configure the active session to run this package's Python UDFs on full documents.

    Ships the package to the workers in case it is only on the driver's path. Sets a small Arrow batch size
    unless the user has configured one, because several copies of each batch are held off-heap.
    """
    spark = SparkSession.active()
    if spark.conf.get(_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_CONFIG_KEY, BATCH_BYTES)
    _distribute_package(spark.sparkContext)


@cache
def _distribute_package(context: SparkContext) -> None:
    package_dir = Path(__file__).parents[1]
    # A package imported from an archive was shipped with --py-files, so the workers already have it.
    if package_dir.is_dir():
        archive_path = Path(
            SparkFiles.getRootDirectory(), f"{package_dir.name}-{uuid.uuid4().hex}.zip"
        )
        with zipfile.ZipFile(archive_path, "w") as zip_file:
            for module in package_dir.rglob("*.py"):
                zip_file.write(module, module.relative_to(package_dir.parent))
        context.addPyFile(str(archive_path))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices covering all items. Each totals at most ``max_weight`` or contains a single item."""
    cumulative_weights = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_weights, cumulative_weights[start] + max_weight, "right"
                )
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the length in bytes of each string or binary value, or 0 for null."""
    return pc.binary_length(values).fill_null(0).to_numpy()


def flatten_binary(
    values: pa.Array, dtype: np.dtype | type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten string or binary values into a ``dtype`` array and per-value offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    byte_offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    flat_values = np.frombuffer(data_buffer or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return flat_values, (byte_offsets - byte_offsets[0]) // flat_values.itemsize


def to_binary_array(flat_values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one value per pair of adjacent offsets. This is the inverse of ``flatten_binary``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * flat_values.itemsize),
        pa.py_buffer(flat_values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
