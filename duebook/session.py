"""Spark session setup for the CLI and tests. Any other session works if adaptive query execution (AQE) is enabled."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The jobs share most of their stages; a larger codegen cache lets them reuse JIT-compiled classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

SHUFFLE_SETTING = "spark.sql.shuffle.partitions"
BYTES_PER_PARTITION = 64 * 1024 * 1024
MAX_PARTITIONS = 200_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("duebook").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def tune_shuffle_partitions(spark: SparkSession, data_bytes: int) -> None:
    """Set the shuffle partition count so that partitions fit in memory, unless the user has configured it.

    AQE coalesces small partitions, but never splits an aggregation's large ones.
    """
    if not spark.sparkContext.getConf().contains(SHUFFLE_SETTING):
        num_partitions = max(
            spark.sparkContext.defaultParallelism, data_bytes // BYTES_PER_PARTITION
        )
        spark.conf.set(SHUFFLE_SETTING, min(num_partitions, MAX_PARTITIONS))
