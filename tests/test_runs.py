"""Tests for the run modes and the CLI on edge-case inputs."""

from dataclasses import replace

import pandas as pd
import pytest

from duebook import tables
from duebook.defaults import EXPORT_DATE
from duebook.plans import queries
from duebook.plans.book import StoredBook
from duebook.plans.ingest import ingest
from duebook.sources.raw import RawInputs
from duebook.sources.warehouse import Journal
from tests.helpers import (
    collect_sorted_tuples,
)
from tests.samples import make_company, make_receivable, update, write_inputs

MODEL_COLUMNS = (
    "vl_score_risco",
    "ds_faixa_risco",
    "ds_motivo_risco",
    "ds_perfil_comportamental",
)
LOADED_TABLES = (tables.COMPANIES, tables.RECEIVABLES, tables.INDICATORS, tables.NEWS)


def get_table_versions(warehouse, specs):
    return [warehouse.table(spec).parts() for spec in specs]


@pytest.mark.parametrize("load", [ingest])
def test_reload_never_exposes_orphaned_receivables(
    spark, warehouse, tmp_path, monkeypatch, load
):
    def build_inputs(payer_id: str) -> RawInputs:
        rows_by_table = {
            "companies": [make_company(payer_id)],
            "receivables": [make_receivable("r", id_pagador=payer_id)],
        }
        return RawInputs(spark, write_inputs(tmp_path, rows_by_table))

    def add_and_snapshot(journal: Journal, entry: dict) -> None:
        original_add(journal, entry)
        snapshots.append(
            collect_sorted_tuples(StoredBook(warehouse).portfolio, "id_pagador")
        )

    load(warehouse, build_inputs("old"), EXPORT_DATE)
    original_add, snapshots = Journal.add, []
    monkeypatch.setattr(Journal, "add", add_and_snapshot)
    load(warehouse, build_inputs("new"), EXPORT_DATE)
    assert all(snapshots) and snapshots[-1] == [("new",)]
