"""Partitioning and preparation of training data for Spark ML's iterative algorithms."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from duebook.functions.sql import map_lookup

ROWS_PER_TASK = 62_500


@dataclass(frozen=True)
class TrainingParallelism:
    """The number of training partitions, and the number of concurrent fits needed to keep all cores busy.

    Every partition sends its statistics in every iteration. To balance that overhead against compute,
    both the partition count and the partition size grow with the square root of the row count. Neither
    depends on the core count, so the same data gives the same model on any cluster. The core count only
    determines how many fits run concurrently, each with its own cached copy of the data.
    """

    tasks: int
    fits_at_once: int

    @classmethod
    def of(cls, row_count: int, num_cores: int) -> TrainingParallelism:
        num_partitions = max(1, math.ceil(math.sqrt(row_count / ROWS_PER_TASK)))
        return cls(num_partitions, math.ceil(2 * num_cores / num_partitions))

    def arrange(
        self, df: DataFrame, key: str, order: Sequence[Column] = ()
    ) -> DataFrame:
        """Hash-partition the DataFrame by a unique ``key`` and sort within partitions.

        Spark ML's random draws depend on partition and row position, so deterministic partitioning and
        ordering are required for a reproducible model, including when a lost partition is recomputed.
        """
        return df.repartition(self.tasks, key).sortWithinPartitions(*order, key)


def class_counts(df: DataFrame, label_col: str) -> dict[int, int]:
    """Return the row count of each class present in the data."""
    return dict(df.groupBy(label_col).count().collect())


def balanced_weight(label_col: str, counts: Mapping[int, int]) -> str:
    """Build a SQL expression for sample weights that average 1 and give every class the same total weight."""
    total = sum(counts.values())
    return map_lookup(
        label_col,
        {label: total / (len(counts) * count) for label, count in counts.items()},
    )


def class_label(label_expr: str, num_classes: int) -> Column:
    """Build the ``label`` column. Its class count metadata saves Spark ML a pass and allows a class to be absent."""
    return expr(f"double({label_expr})").alias(
        "label", metadata={"ml_attr": {"type": "nominal", "num_vals": num_classes}}
    )
