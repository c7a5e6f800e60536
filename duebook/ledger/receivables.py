"""Cleaning and validation of receivables from any source: export, change feed or inbox."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, expr, inline, struct

from duebook.functions.dates import parse_iso_date
from duebook.functions.numbers import to_money, zero_if_missing
from duebook.functions.sql import columns, literal
from duebook.functions.text import is_missing
from duebook.ledger.companies import COMPANY_VALUE_COLUMNS, MAX_ID_LENGTH, with_sector
from duebook.operators.joins import (
    fits_broadcast,
    detect_hot_keys,
    lookup_join,
    salted_join,
)
from duebook.operators.lineage import COMPACT_CODEC, materialize_to_parquet
from duebook.operators.validation import accepted_rows, flag_failures, rejected_rows
from duebook.sources.exports import with_unreadable_column

ID_COLUMNS = ("id_boleto", "id_pagador", "id_beneficiario")
DATE_COLUMNS = ("dt_emissao", "dt_vencimento", "dt_pagamento")
RECEIVABLE_VALUE_COLUMNS = (
    "id_pagador",
    "id_beneficiario",
    "vl_nominal",
    "vl_baixa",
    *DATE_COLUMNS,
    "tp_baixa",
)
RECEIVABLE_COLUMNS = (
    "id_boleto",
    *RECEIVABLE_VALUE_COLUMNS,
    "nr_dias_atraso",
    "vl_inadimplencia",
)

UNPAID = "Não pago"

_AMOUNT_MISSING = "(vlr_nominal IS NULL OR isnan(vlr_nominal))"

# Maps each validation rule to its failure condition.
RULES = {
    "id_missing": " OR ".join(map(is_missing, ID_COLUMNS)),
    "id_too_long": " OR ".join(
        f"length({name}) > {MAX_ID_LENGTH}" for name in ID_COLUMNS
    ),
    "amount_missing": _AMOUNT_MISSING,
    "amount_overflow": f"(vl_nominal IS NULL AND NOT {_AMOUNT_MISSING}) OR vl_baixa IS NULL",
    "issue_date": "dt_emissao IS NULL",
    "due_date": "dt_vencimento IS NULL",
    "type_too_long": "length(tp_baixa) > 100",
    "days_overflow": "nr_dias_atraso >= 100000",
    "unknown_payer": "id_pagador <> '' AND payer_known IS NULL",
    "unreadable_number": "unreadable IS NOT NULL",
}


def with_delinquency(receivables_df: DataFrame, as_of: date) -> DataFrame:
    """Set days past due and the default flag. Unpaid receivables are aged up to ``as_of``."""
    days_late = f"greatest(datediff(coalesce(dt_pagamento, {literal(as_of)}), dt_vencimento), 0)"
    return receivables_df.withColumns(
        {
            "nr_dias_atraso": expr(days_late),
            "vl_inadimplencia": expr(f"int({days_late} > 0)"),
        }
    )


def validate_receivables(
    raw_df: DataFrame,
    companies_df: DataFrame,
    as_of: date,
    hot_keys: Sequence[int] = (),
) -> DataFrame:
    """Add the cleaned columns, payer columns and ``failed_rules`` to every raw row.

    The original date strings are kept as ``raw_dt_emissao`` and so on; other columns pass through.
    For a full ledger, pass the skewed payer keys from ``detect_hot_keys`` as ``hot_keys``.
    """
    payers_df = companies_df.selectExpr(
        "id_empresa AS id_pagador", "true AS payer_known", *COMPANY_VALUE_COLUMNS
    )
    joined_df = salted_join(
        _clean_receivables(raw_df),
        payers_df,
        "id_pagador",
        hot_keys,
        "id_boleto",
        "left",
    )
    return flag_failures(with_delinquency(joined_df, as_of), RULES)


def validate_export(
    raw_df: DataFrame, companies_df: DataFrame, as_of: date
) -> DataFrame:
    """Validate like ``validate_receivables``, but omit the payer columns and make the result cheap to reuse.

    Only distinct payers are joined to the companies. If the unknown payers fit in a broadcast, no receivables are shuffled.
    """
    payers_df = raw_df.select("id_pagador").distinct()
    unknown_df = materialize_to_parquet(
        payers_df.join(
            companies_df.selectExpr("id_empresa AS id_pagador"),
            "id_pagador",
            "left_anti",
        )
    )
    if not fits_broadcast(unknown_df.count()):
        validated_df = validate_receivables(
            raw_df, companies_df, as_of, detect_hot_keys(raw_df, "id_pagador")
        )
        return materialize_to_parquet(
            validated_df.drop(*COMPANY_VALUE_COLUMNS), COMPACT_CODEC
        )
    joined_df = _clean_receivables(raw_df).join(
        broadcast(unknown_df.selectExpr("*", "true AS _unknown")), "id_pagador", "left"
    )
    flagged_df = joined_df.selectExpr(
        "* EXCEPT (_unknown)",
        "if(_unknown OR id_pagador IS NULL, NULL, true) AS payer_known",
    )
    return flag_failures(with_delinquency(flagged_df, as_of), RULES)


def _clean_receivables(raw_df: DataFrame) -> DataFrame:
    renamed_df = with_unreadable_column(raw_df).withColumnsRenamed(
        {name: f"raw_{name}" for name in DATE_COLUMNS}
    )
    cleaned_columns = columns(
        vl_nominal=to_money("vlr_nominal"),
        vl_baixa=to_money(zero_if_missing("vlr_baixa")),
        tp_baixa=f"if({is_missing('tipo_baixa')}, {literal(UNPAID)}, tipo_baixa)",
        **{name: parse_iso_date(f"raw_{name}") for name in DATE_COLUMNS},
    )
    # Spark inlines a projected expression into every rule that filters on it. A generator parses each value once.
    return renamed_df.select("*", inline(array(struct(*cleaned_columns))))


def accepted_receivables(validated_df: DataFrame, as_of: date) -> DataFrame:
    """Deduplicate valid rows by receivable, excluding receivables whose cleaned values conflict.

    Any payer columns in the input are preserved, so downstream steps do not need to join
    the companies again.
    """
    payer_columns = [
        name for name in COMPANY_VALUE_COLUMNS if name in validated_df.columns
    ]
    return with_delinquency(
        accepted_rows(
            validated_df, "id_boleto", RECEIVABLE_VALUE_COLUMNS, payer_columns
        ),
        as_of,
    )


def restore_raw_dates(validated_df: DataFrame) -> DataFrame:
    """Replace the parsed dates with the original strings, as stored in quarantine tables."""
    return validated_df.drop(*DATE_COLUMNS).withColumnsRenamed(
        {f"raw_{name}": name for name in DATE_COLUMNS}
    )


def get_rejected_receivables(validated_df: DataFrame) -> DataFrame:
    """Return raw rows that fail validation or conflict with another valid row for the same receivable."""
    return restore_raw_dates(
        rejected_rows(validated_df, "id_boleto", RECEIVABLE_VALUE_COLUMNS)
    )


def with_payer(
    receivables_df: DataFrame, companies_df: DataFrame, hot_keys: Sequence[int] = ()
) -> DataFrame:
    """Add the payer's company columns and sector to stored receivables."""
    payers_df = companies_df.selectExpr(
        "id_empresa AS id_pagador", *COMPANY_VALUE_COLUMNS
    )
    return with_sector(
        salted_join(receivables_df, payers_df, "id_pagador", hot_keys, "id_boleto")
    )


def find_orphan_payers(
    raw_receivables_df: DataFrame, raw_companies_df: DataFrame, companies_df: DataFrame
) -> DataFrame:
    """Return payers missing from the accepted ``companies_df``, with the cause and affected row counts."""
    payers_df = companies_df.selectExpr("id_empresa AS id_pagador")
    orphans_df = (
        lookup_join(
            raw_receivables_df.filter("id_pagador <> ''"),
            payers_df,
            ["id_pagador"],
            "left_anti",
        )
        .groupBy("id_pagador")
        .agg(
            *columns(
                raw_rows="count(*)",
                distinct_receivables="count(DISTINCT nullif(id_boleto, ''))",
            )
        )
    )
    registered_df = raw_companies_df.selectExpr(
        "id_cnpj AS id_pagador", "'company_rejected' AS cause"
    ).distinct()
    return orphans_df.join(registered_df, "id_pagador", "left").selectExpr(
        "id_pagador",
        "coalesce(cause, 'not_registered') AS cause",
        "raw_rows",
        "distinct_receivables",
    )
