"""Parquet datasets bucketed by a key, so that joins and aggregations on that key avoid a shuffle.

Spark keeps bucketing metadata only in its catalog, so a dataset is registered as an external table just long enough
to write it or plan its scan. Dropping the table leaves the files, which any reader can read as plain Parquet.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from duebook.functions.sql import literal
from duebook.operators.lineage import COMPACT_CODEC
from duebook.session import SHUFFLE_SETTING
from duebook.sources.files import Folder

_AUTO_BUCKETED_SCAN_SETTING = "spark.sql.sources.bucketing.autoBucketedScan.enabled"
_SETTING_LOCK = threading.Lock()
# Per-session stack of autoBucketedScan values to restore, one for each write in progress.
_saved_settings: dict[SparkSession, list[str]] = {}


@dataclass(frozen=True)
class BucketSpec:
    """Hash bucketing on ``key`` into ``count`` buckets. The key should not be skewed."""

    key: str
    count: int

    @classmethod
    def as_shuffled(cls, spark: SparkSession, key: str) -> BucketSpec:
        """Create a spec with one bucket per shuffle partition, so rows just grouped by ``key`` aren't reshuffled."""
        return cls(key, int(spark.conf.get(SHUFFLE_SETTING)))

    def write(self, df: DataFrame, path: str, *extra_dfs: DataFrame) -> DataFrame:
        """Write ``df`` to a new folder and return a bucketed scan of it.

        ``extra_dfs`` are appended separately, because a union would also shuffle rows that are already bucketed.
        """
        spark = df.sparkSession
        with _temp_table_name(spark) as table_name, _one_bucket_per_task(spark):
            for i, batch_df in enumerate((df, *extra_dfs)):
                writer = batch_df.repartition(self.count, self.key).write.bucketBy(
                    self.count, self.key
                )
                mode = "append" if i else "error"
                writer.saveAsTable(
                    table_name,
                    "parquet",
                    mode,
                    path=Folder(spark, path).uri,
                    compression=COMPACT_CODEC,
                )
            return _scan(spark, table_name)

    def read(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        """Read a bucketed dataset, which must have been written with the same bucket spec."""
        table_clauses = f"CLUSTERED BY ({self.key}) INTO {self.count} BUCKETS LOCATION {literal(Folder(spark, path).uri)}"
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema}) USING parquet {table_clauses}"
            )
            return _scan(spark, table_name)


def _scan(spark: SparkSession, table_name: str) -> DataFrame:
    # Otherwise Spark 4.1 treats a union of bucketed scans as bucketed too, and aggregates each input separately.
    spark.conf.set("spark.sql.unionOutputPartitioning", "false")
    return spark.table(table_name)


@contextmanager
def _one_bucket_per_task(spark: SparkSession) -> Iterator[None]:
    """Temporarily force bucketed scans. Otherwise a write task gets many input buckets and must re-sort by bucket."""
    with _SETTING_LOCK:
        _saved_settings.setdefault(spark, []).append(
            spark.conf.get(_AUTO_BUCKETED_SCAN_SETTING)
        )
        spark.conf.set(_AUTO_BUCKETED_SCAN_SETTING, "false")
    try:
        yield
    finally:
        with _SETTING_LOCK:
            spark.conf.set(_AUTO_BUCKETED_SCAN_SETTING, _saved_settings[spark].pop())
            if not _saved_settings[spark]:
                del _saved_settings[spark]


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"duebook_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
