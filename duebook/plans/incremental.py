"""Incremental updates to a scored warehouse between full runs."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame

from duebook import tables
from duebook.ledger.updates import merge_updates
from duebook.plans.book import StoredBook, start_of_day
from duebook.plans.run import publish_reporting_views
from duebook.reporting.report import report_from_stored
from duebook.risk.jobs import add_scores, next_processing_time, require_risk_model
from duebook.sources.warehouse import Warehouse


def merge_and_rescore(
    warehouse: Warehouse,
    updates: DataFrame,
    as_of: date,
    processed_at: datetime | None = None,
) -> None:
    """Upsert a change feed batch and rescore the changed receivables with the saved forest.

    The new versions and their scores are committed atomically. ``processed_at`` defaults to the start
    of ``as_of``, or just after the last scoring run, so that several batches can be merged on the same day.
    """
    model = require_risk_model(warehouse)
    processed_at = processed_at or next_processing_time(warehouse, start_of_day(as_of))
    with warehouse.together() as transaction:
        merge_updates(transaction, updates, StoredBook(transaction).companies, as_of)
        merged = StoredBook(transaction)
        update_keys = updates.select("id_boleto", "update_id").distinct()
        changed = merged.features.join(update_keys, update_keys.columns, "left_semi")
        add_scores(transaction, changed, merged.receivables, processed_at, model)


def refresh_report(warehouse: Warehouse) -> DataFrame:
    """Rebuild, store and publish the report from the current tables without rerunning the models."""
    book = StoredBook(warehouse)
    warehouse.table(tables.REPORT).replace(
        report_from_stored(warehouse, book.portfolio, book.calendar)
    )
    return publish_reporting_views(warehouse)
