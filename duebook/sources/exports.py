"""Read and write CSV exports: a single file, or a folder of files with the same header."""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from duebook.functions.sql import columns, literal
from duebook.operators.validation import require_columns, require_empty

# Embedded quotes are escaped by doubling, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_LINE_BREAK = r"[\r\n]"


def _read_header(spark: SparkSession, path: str) -> tuple[str, list[str]]:
    """Return the detected separator (comma, falling back to semicolon) and the column names."""
    first_row = spark.read.text(path).filter("value <> ''").first()
    line = first_row.value.removeprefix("\N{BYTE ORDER MARK}") if first_row else ""
    separator = "," if len(next(csv.reader([line]))) >= 2 else ";"
    return separator, next(csv.reader([line], delimiter=separator))


def read_export(
    spark: SparkSession,
    path: str,
    schema: str,
    required: Sequence[str] | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read the columns of ``schema`` by name, regardless of their order in the files.

    Fails fast if the export or a ``required`` column (all columns by default) is missing. Other missing
    columns are filled with nulls. If a column name is duplicated, the first occurrence is used.

    A value that cannot be cast becomes null, and its raw text is kept as JSON in an extra ``unreadable``
    column so that the row can be rejected. That column is omitted only for an all-string schema.

    By default each line is one row, so files are splittable across tasks and an unbalanced quote corrupts
    only its own row. With ``multiline``, quoted values may contain line breaks; each file is then read by
    a single task, and an improperly closed quote raises an error.
    """
    column_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    separator, header = _read_header(spark, path)
    require_columns(
        header, column_types if required is None else required, f"the export {path}"
    )
    column_names = [
        name if name and header.index(name) == i else f"_unused_{i}"
        for i, name in enumerate(header)
    ]
    raw_schema = ", ".join(
        f"`{name.replace('`', '``')}` string" for name in column_names
    )
    # Spark can only validate each file's header against the schema if no blank or duplicate column was renamed.
    options = {
        "sep": separator,
        "enforceSchema": column_names != header,
        **_CSV_OPTIONS,
    }
    if multiline:
        _require_paired_quotes(spark, path)
        options |= {"multiLine": True, "unescapedQuoteHandling": "RAISE_ERROR"}
    raw_df = spark.read.csv(path, raw_schema, **options)
    return _cast_columns(
        raw_df.selectExpr(
            *(
                name if name in header else f"string(NULL) AS {name}"
                for name in column_types
            )
        ),
        column_types,
    )


def _require_paired_quotes(spark: SparkSession, path: str) -> None:
    quotes_per_line = spark.read.text(path).select(
        *columns(file="_metadata.file_path", quotes="""regexp_count(value, '"')""")
    )
    quotes_per_file = quotes_per_line.groupBy("file").agg(
        *columns(quotes="sum(quotes)")
    )
    require_empty(
        quotes_per_file.filter("quotes % 2 = 1"), "export files with an unclosed quote"
    )


def _cast_columns(raw_df: DataFrame, column_types: dict[str, str]) -> DataFrame:
    casts = {
        name: f"try_cast({name} AS {dtype})"
        for name, dtype in column_types.items()
        if dtype != "string"
    }
    if not casts:
        return raw_df
    failed_casts = ", ".join(
        f"if({cast} IS NULL AND trim({name}) <> '', {name}, NULL) AS {name}"
        for name, cast in casts.items()
    )
    unreadable_expr = f"nullif(to_json(struct({failed_casts}), map('ignoreNullFields', 'true')), '{{}}')"
    return raw_df.select(
        *columns(
            **{name: casts.get(name, name) for name in column_types},
            unreadable=unreadable_expr,
        )
    )


def with_unreadable_column(df: DataFrame) -> DataFrame:
    """Add a null ``unreadable`` column if it is missing, so typed sources match the schema of CSV exports."""
    return (
        df
        if "unreadable" in df.columns
        else df.selectExpr("*", "string(NULL) AS unreadable")
    )


def write_export(df: DataFrame, path: str) -> bool:
    """Write comma-separated files with a header to a new folder; nulls become empty fields.

    Returns True if any value contains a line break, in which case the files must be read with ``multiline``.
    """
    concat_args = ", ".join(
        ["''", *(name for name, dtype in df.dtypes if dtype == "string")]
    )
    observation = Observation()
    observed_df = df.observe(
        observation,
        *columns(
            broken=f"count_if(concat_ws({concat_args}) RLIKE {literal(_LINE_BREAK)})"
        ),
    )
    observed_df.write.csv(path, dateFormat="yyyy-MM-dd", **_CSV_OPTIONS)
    return observation.get["broken"] > 0
