"""Global row numbering for large tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from duebook.functions.sql import columns
from duebook.operators.lineage import checkpoint, materialize_to_parquet


def with_global_row_number(
    df: DataFrame, order: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a 1-based row number following ``order``, which should have no ties.

    An unpartitioned ``row_number`` would sort the whole table in one task. Instead, each range partition
    is sorted and numbered independently, then offset by the row count of the preceding partitions. The
    checkpoint pins the partitions so that counts and rows stay consistent even if tasks are retried.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = checkpoint(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _slot",
        )
    )
    offsets_df = (
        indexed_df.groupBy("_range")
        .agg(*columns(size="count(*)", first_slot="min(_slot)"))
        .selectExpr(
            "_range",
            "sum(size) OVER (ORDER BY _range) - size - first_slot + 1 AS _shift",
        )
    )
    # Safe to broadcast: there is only one offset per partition.
    return indexed_df.join(broadcast(offsets_df), "_range").selectExpr(
        *df.columns, f"_slot + _shift AS {output_col}"
    )


def with_surrogate_key(df: DataFrame, output_col: str, offset: int = 0) -> DataFrame:
    """Assign sequential surrogate keys starting at ``offset + 1``, ordered only by row content.

    The output is deterministic. Duplicate rows may swap keys, which does not change the result.
    """
    hashed_df = materialize_to_parquet(
        df.selectExpr(
            "*", "xxhash64(*) AS _hash", "monotonically_increasing_id() AS _copy"
        )
    )
    numbered_df = with_global_row_number(
        hashed_df, [col(key) for key in ("_hash", *df.columns, "_copy")], output_col
    )
    return numbered_df.selectExpr(
        *df.columns, f"{output_col} + {offset} AS {output_col}"
    )
