"""Cleaning and validation of the company export."""

from __future__ import annotations

from pyspark.sql import DataFrame

from duebook.functions.numbers import zero_if_missing
from duebook.functions.places import LOCATION_CODES, UNKNOWN_LOCATION
from duebook.functions.sectors import REASON_SECTORS, sector_name, sector_number
from duebook.functions.sql import columns, literal, is_in
from duebook.functions.text import is_missing, strip_whitespace
from duebook.operators.validation import accepted_rows, flag_failures, rejected_rows
from duebook.sources.exports import with_unreadable_column

MAX_ID_LENGTH = 64
COMPANY_VALUE_COLUMNS = (
    "cd_cnae",
    "sg_uf",
    "vl_score_materialidade",
    "vl_score_quantidade",
)

_CNAE = zero_if_missing("cd_cnae_prin")

# Maps each validation rule to its failure condition.
RULES = {
    "id_missing": is_missing("id_empresa"),
    "id_too_long": f"length(id_empresa) > {MAX_ID_LENGTH}",
    "cnae_range": f"{_CNAE} < 0 OR {_CNAE} >= 10000000",
    "uf_domain": f"NOT {is_in('sg_uf', LOCATION_CODES)}",
    "score_overflow": "vl_score_materialidade IS NULL OR vl_score_quantidade IS NULL",
    "unreadable_number": "unreadable IS NOT NULL",
}


def validate_companies(raw_df: DataFrame) -> DataFrame:
    """Add the cleaned columns and ``failed_rules`` to every raw row."""
    cleaned_df = with_unreadable_column(raw_df).select(
        "*",
        *columns(
            id_empresa="id_cnpj",
            cd_cnae=f"lpad(string(try_cast({_CNAE} AS bigint)), 7, '0')",
            sg_uf=f"if({is_missing('uf')}, {literal(UNKNOWN_LOCATION)}, upper({strip_whitespace('uf')}))",
            vl_score_materialidade=f"try_cast({zero_if_missing('score_materialidade_v2')} AS decimal(10,2))",
            vl_score_quantidade=f"try_cast({zero_if_missing('score_quantidade_v2')} AS decimal(10,2))",
        ),
    )
    return flag_failures(cleaned_df, RULES)


def accepted_companies(validated_df: DataFrame) -> DataFrame:
    """Deduplicate valid rows by company, excluding companies whose cleaned values conflict."""
    return accepted_rows(validated_df, "id_empresa", COMPANY_VALUE_COLUMNS)


def get_rejected_companies(validated_df: DataFrame) -> DataFrame:
    """Return rows that fail validation or conflict with another valid row for the same company."""
    return rejected_rows(validated_df, "id_empresa", COMPANY_VALUE_COLUMNS)


def with_sector(df: DataFrame) -> DataFrame:
    """Add the sector number, sector name and risk reason label derived from ``cd_cnae``."""
    sector_df = df.select("*", *columns(vl_setor_macro=sector_number("cd_cnae")))
    return sector_df.select(
        "*",
        *columns(
            ds_setor=sector_name("vl_setor_macro"),
            ds_setor_motivo=sector_name("vl_setor_macro", REASON_SECTORS),
        ),
    )
