"""Shared helpers for the streaming jobs.

Corrections and stories can arrive weeks late and must still be processed, so no job can set a watermark.
Spark's state store would then grow without bound, so the jobs keep their state in keyed warehouse tables
instead. Spark may replay a micro-batch after a restart, so merges are idempotent: each is tagged with
its ``Batch`` and skipped if that batch has already been applied.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from duebook.sources.raw import SCHEMAS
from duebook.sources.warehouse import Batch, Warehouse


def read_folder_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using the declared schema of the input ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    return reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    ).parquet(folder)


def for_each_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    process_batch: Callable[[DataFrame, Batch], None],
) -> DataStreamWriter:
    """Return a ``foreachBatch`` writer that checkpoints under the warehouse root. No trigger is set."""
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{warehouse.root}/streams/{job_name}"
    )
    return writer.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, Batch(job_name, batch_id))
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all currently available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
