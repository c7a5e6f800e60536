"""Shift an old export to recent dates, for demos against current indicators and news."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from duebook.defaults import SEED
from duebook.functions.dates import parse_iso_date
from duebook.functions.draws import hash_bucket
from duebook.functions.sql import literal, struct
from duebook.ledger.receivables import DATE_COLUMNS, ID_COLUMNS
from duebook.sources.documents import CSV_COLUMNS
from duebook.sources.exports import read_export, write_export

WINDOW_DAYS = 730

# Dates outside this year range are sentinel values, such as 9999-12-31, and are treated as missing.
FIRST_YEAR, LAST_YEAR = 1678, 2261

_STRING_SCHEMA = ", ".join(f"{name} string" for name in CSV_COLUMNS)


def redate(raw_df: DataFrame, as_of: date, seed: int = SEED) -> DataFrame:
    """Assign each row a due date in the 730 days before ``as_of``, preserving the issue and payment date offsets.

    The due date is derived from a hash of the receivable id, so rows for the same receivable get the same one.
    """
    hash_key = f"coalesce(nullif(id_boleto, ''), to_json({struct(CSV_COLUMNS)}))"
    due_date = f"date_add({literal(as_of - timedelta(days=WINDOW_DAYS))}, {hash_bucket(hash_key, WINDOW_DAYS, seed)})"
    old_dates = (
        f"if(left({name}, 4) BETWEEN '{FIRST_YEAR}' AND '{LAST_YEAR}', {parse_iso_date(name)}, NULL) AS old_{name}"
        for name in DATE_COLUMNS
    )
    new_dates = {
        name: f"date_add(new_due, datediff(old_{name}, old_dt_vencimento))"
        for name in DATE_COLUMNS
    }
    new_dates["dt_vencimento"] = "new_due"
    return raw_df.selectExpr("*", f"{due_date} AS new_due", *old_dates).selectExpr(
        *(
            f"string({new_dates[name]}) AS {name}" if name in new_dates else name
            for name in CSV_COLUMNS
        )
    )


def redate_export(
    spark: SparkSession,
    source_path: str,
    target_dir: str,
    as_of: date,
    seed: int = SEED,
    multiline: bool = False,
) -> DataFrame:
    """Write a date-shifted copy of the CSV export to the new directory ``target_dir``, keeping amounts verbatim.

    Returns the written ids and dates, plus each row's term and payment delay in days.
    """
    has_line_breaks = write_export(
        redate(
            read_export(spark, source_path, _STRING_SCHEMA, DATE_COLUMNS, multiline),
            as_of,
            seed,
        ),
        target_dir,
    )
    return (
        read_export(spark, target_dir, _STRING_SCHEMA, multiline=has_line_breaks)
        .selectExpr(
            *(f"nullif({name}, '') AS {name}" for name in ID_COLUMNS),
            *(f"date({name}) AS {name}" for name in DATE_COLUMNS),
        )
        .selectExpr(
            "*",
            "datediff(dt_vencimento, dt_emissao) AS term_days",
            "datediff(dt_pagamento, dt_vencimento) AS delay_days",
        )
    )
