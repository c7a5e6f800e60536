"""Helpers for creating test inputs and comparing results."""

from __future__ import annotations

import io
import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from duebook.operators.small import create_local_df
from duebook.risk.node_forest import NODE_COLUMNS, NodeForest
from duebook.sources.raw import SCHEMAS
from duebook.sql_definitions import read_definitions, standalone_sql


def get_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def create_raw_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a raw input DataFrame from dicts, filling missing columns with nulls."""
    columns = StructType.fromDDL(SCHEMAS[table_name]).names
    return create_local_df(
        spark,
        [[row.get(column) for column in columns] for row in rows],
        SCHEMAS[table_name],
    )


def build_forest(*nodes: tuple) -> NodeForest:
    return NodeForest(pd.DataFrame(nodes, columns=NODE_COLUMNS))


def collect_sorted_tuples(df: DataFrame, *expressions: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting SQL expressions first."""
    return _sort_rows(
        map(tuple, (df.selectExpr(*expressions) if expressions else df).collect())
    )


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the raw tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table_name} AS SELECT * FROM '{files}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def run_sql_definition(data_dir: str, name: str) -> tuple[list[str], list[tuple]]:
    """Run the named SQL definition in DuckDB and return its column names and rows."""
    return run_sql(data_dir, standalone_sql(name, read_definitions()))


def run_sql_definition_as_pandas(data_dir: str, name: str) -> pd.DataFrame:
    columns, rows = run_sql_definition(data_dir, name)
    return pd.DataFrame(rows, columns=columns)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            (value is not None, None if isinstance(value, float) else value)
            for value in row
        ]
        return non_float_key, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return type(a) is type(b) and a == b


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, with a rounding tolerance for doubles only."""
    actual = _sort_rows(map(tuple, actual))
    expected = _sort_rows(map(tuple, expected))
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(expected)


def assert_result(actual: DataFrame, expected: tuple[list[str], list[tuple]]) -> None:
    columns, rows = expected
    assert actual.columns == columns
    assert_same_rows(actual.collect(), rows)


def evaluate_expression(
    spark: SparkSession, expression: str, texts: Iterable[str | None]
) -> dict:
    """Evaluate a SQL expression over the ``text`` column and map each input text to its result."""
    return dict(
        create_local_df(spark, [[text] for text in texts], "text string")
        .selectExpr("text", expression)
        .collect()
    )


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. This is the final AQE plan if ``df`` has been collected."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def compute_pairwise_auc(labels_and_scores: Iterable[tuple[int, float]]) -> float:
    """Compute ROC AUC from (label, score) pairs using the pairwise ranking definition."""
    labels, scores = np.array(list(labels_and_scores), dtype=float).T
    negative_scores = np.sort(scores[labels == 0])
    concordant_counts = (
        sum(
            np.searchsorted(negative_scores, scores[labels == 1], side)
            for side in ("left", "right")
        )
        / 2
    )
    return float(concordant_counts.mean() / len(negative_scores))
