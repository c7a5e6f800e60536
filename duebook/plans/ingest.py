"""Ingest companies, receivables and indicators in a single run."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from duebook import tables
from duebook.functions.sql import columns, literal
from duebook.ledger.jobs import draft_companies, draft_receivables
from duebook.macro.jobs import refresh_indicators
from duebook.operators.parallel import run_in_parallel
from duebook.sources.raw import RawInputs
from duebook.sources.warehouse import Warehouse

# Step name -> (raw input, target table, quarantine table).
STEPS = {
    "companies": ("companies", tables.COMPANIES, tables.COMPANY_REJECTS),
    "receivables": ("receivables", tables.RECEIVABLES, tables.RECEIVABLE_REJECTS),
    "macro": ("macro_responses", tables.INDICATORS, tables.UNDATED_INDICATORS),
}


def _row_counts(**dfs: DataFrame) -> DataFrame:
    """Return a single row with the row count of each DataFrame."""
    tagged = reduce(
        DataFrame.union,
        (df.selectExpr(f"{literal(name)} AS frame") for name, df in dfs.items()),
    )
    return tagged.agg(
        *columns(**{name: f"count_if(frame = {literal(name)})" for name in dfs})
    )


def ingest(
    warehouse: Warehouse, inputs: RawInputs, as_of: date, strict: bool = False
) -> DataFrame:
    """Load the three tables and their quarantine tables, and return read, written and rejected counts per step.

    Companies and the receivables validated against them are committed atomically, so an interrupted load
    never leaves a stored receivable without its payer.
    """
    raw = {step: inputs.read(name) for step, (name, _, _) in STEPS.items()}

    def load_ledger() -> None:
        companies = draft_companies(warehouse, raw["companies"], strict)
        receivables = draft_receivables(
            warehouse, raw["receivables"], companies.rows, as_of, strict
        )
        receivables.with_companion(companies).publish()

    run_in_parallel(load_ledger, lambda: refresh_indicators(warehouse, raw["macro"]))
    step_counts = (
        _row_counts(
            rows_read=raw[step],
            rows_written=warehouse.table(table).read(),
            rows_rejected=warehouse.table(quarantine).read(),
        ).selectExpr(f"{step_no} AS step_no", f"{literal(step)} AS step", "*")
        for step_no, (step, (_, table, quarantine)) in enumerate(STEPS.items(), start=1)
    )
    return reduce(DataFrame.union, step_counts)
