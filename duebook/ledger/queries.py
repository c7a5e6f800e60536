"""Predefined queries on companies and receivables. Each takes the raw input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook import tables
from duebook.defaults import UPDATE_DATE
from duebook.functions.dates import start_of_day
from duebook.functions.sql import literal
from duebook.ledger.companies import (
    validate_companies,
    get_rejected_companies,
    with_sector,
)
from duebook.ledger.receivables import (
    RECEIVABLE_COLUMNS,
    find_orphan_payers,
    get_rejected_receivables,
)
from duebook.plans.book import RawBook
from duebook.sources.raw import RawInputs
from duebook.sources.warehouse import Warehouse


def company_sectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each company's economic sector."""
    sectors_df = with_sector(RawBook(spark, folder).companies)
    return sectors_df.select(
        "id_empresa", "cd_cnae", "ds_setor", "vl_setor_macro", "ds_setor_motivo"
    )


def company_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rejected company rows and return them with their failed rules."""
    rejected_df = get_rejected_companies(
        validate_companies(RawInputs(spark, folder).read("companies"))
    )
    quarantined_df = (
        Warehouse.scratch(spark).table(tables.COMPANY_REJECTS).replace(rejected_df)
    )
    return quarantined_df.select("id_cnpj", "uf", "failed_rules")


def receivable_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rejected receivable rows and return them with their failed rules."""
    rejected_df = get_rejected_receivables(RawBook(spark, folder).checked_receivables)
    quarantined_df = (
        Warehouse.scratch(spark).table(tables.RECEIVABLE_REJECTS).replace(rejected_df)
    )
    return quarantined_df.select("id_boleto", "id_pagador", "failed_rules")


def orphan_payers(spark: SparkSession, folder: str) -> DataFrame:
    """Return payers whose receivables cannot be loaded because their company is unknown or was rejected."""
    book = RawBook(spark, folder)
    return find_orphan_payers(
        book.inputs.read("receivables"), book.inputs.read("companies"), book.companies
    )
