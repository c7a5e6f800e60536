"""Transfer of small datasets, such as settings and model parameters, between Spark and the Python driver."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def collect_bounded(df: DataFrame, max_rows: int, dataset_name: str) -> pa.Table:
    """Collect a small DataFrame as an Arrow table. Raise instead of truncating if it exceeds ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    if len(table) > max_rows:
        raise ValueError(f"{dataset_name} has more than {max_rows} rows")
    return table


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from local rows, with a size known to the optimizer and without starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    column_values = list(zip(*rows, strict=True)) or [()] * len(schema)
    return spark.createDataFrame(
        pa.table(list(map(list, column_values)), schema=to_arrow_schema(schema)), schema
    )
