"""Streaming jobs for incoming receivable files and the change feed.

The companies, timeline and calendar are re-read for every micro-batch, so they should
be stored as tables or checkpointed.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from duebook import tables
from duebook.functions.sql import literal
from duebook.ledger.companies import with_sector
from duebook.ledger.file_loads import DELIVERY_ORDER, take_records
from duebook.ledger.receivables import (
    restore_raw_dates,
    validate_receivables,
    with_delinquency,
)
from duebook.ledger.updates import receivable_table, stage_updates
from duebook.operators.joins import broadcast_if_small, lookup_join
from duebook.operators.lineage import cached, checkpoint
from duebook.operators.parallel import run_in_parallel
from duebook.operators.validation import FAILED, PASSED
from duebook.plans.book import Book
from duebook.risk.features import with_features
from duebook.risk.scoring import RiskModel, with_scores
from duebook.segments.profiles import FREQUENCY, PROFILE_COLUMNS, profile_payers
from duebook.sources.upsert import KeyedTable, latest_per_key, deduplicated_table
from duebook.sources.warehouse import Batch, StagedWrite, Warehouse
from duebook.streaming.runner import for_each_batch


def inbox_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table maintained by ``inbox_receivables_writer``, which keeps the last delivered record per key."""
    deduplicate = partial(latest_per_key, keys=["id_boleto"], order=DELIVERY_ORDER)
    return KeyedTable(
        warehouse.table(tables.INBOX_RECEIVABLES), ["id_boleto"], deduplicate
    )


def inbox_receivables_writer(
    inbox_df: DataFrame, warehouse: Warehouse, companies_df: DataFrame, as_of: date
) -> DataStreamWriter:
    """Return a writer that upserts valid CSV records and quarantines invalid records and unreadable files."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        take_records(
            warehouse,
            batch_df,
            companies_df,
            as_of,
            partial(inbox_table(warehouse).merge, batch=batch),
            batch,
        )

    return for_each_batch(inbox_df, warehouse, "inbox_receivables", process_batch)


def _profile_table(warehouse: Warehouse) -> KeyedTable:
    deduplicate = partial(latest_per_key, keys=["id_pagador"], order=["batch_no"])
    return KeyedTable(
        warehouse.table(tables.PAYER_PROFILES), ["id_pagador"], deduplicate
    )


def read_payer_profiles(warehouse: Warehouse) -> DataFrame:
    """Read the profiles from ``payer_profiles_writer``, excluding payers without receivables (stored with nulls)."""
    return (
        _profile_table(warehouse)
        .read()
        .filter(f"{FREQUENCY} IS NOT NULL")
        .selectExpr(*PROFILE_COLUMNS)
    )


def _recompute_affected_profiles(
    receivables: KeyedTable, staged: StagedWrite, as_of: date
) -> DataFrame:
    """Return updated profiles for payers whose receivables the staged changes may add, modify or remove.

    Profiles are recomputed rather than updated incrementally, because a max aggregate does not support retraction.
    """
    previous_df = receivables.table.read().join(staged.rows, "id_boleto", "left_semi")
    payers_df = checkpoint(
        previous_df.union(staged.rows).select("id_pagador").distinct()
    )
    merged_df = with_delinquency(receivables.read(staged), as_of)
    affected_df = lookup_join(
        merged_df,
        broadcast_if_small(payers_df, payers_df.count()),
        ["id_pagador"],
        "left_semi",
    )
    return payers_df.join(profile_payers(affected_df), "id_pagador", "left")


def payer_profiles_writer(
    updates_df: DataFrame, warehouse: Warehouse, companies_df: DataFrame, as_of: date
) -> DataStreamWriter:
    """Return a writer that merges the change feed into the receivables and refreshes affected payer profiles.

    The profile table's metadata records the receivables revision and as-of date it was computed from.
    If these are stale at startup, because another job wrote in the meantime or the stream stopped
    between the two commits, all profiles are rebuilt.
    """
    warehouse.require(tables.RECEIVABLES)
    receivables = receivable_table(warehouse)
    profiles = _profile_table(warehouse)
    source_version = [receivables.table.notes()["revision"], as_of.isoformat()]
    if profiles.table.notes().get("basis") != source_version:
        all_profiles_df = profile_payers(with_delinquency(receivables.read(), as_of))
        profiles.table.draft(
            all_profiles_df.selectExpr("*", "-1 AS batch_no"), basis=source_version
        ).publish()

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if receivables.table.has_applied(batch):
            return
        staged = stage_updates(warehouse, batch_df, companies_df, as_of, batch)
        changed_df = _recompute_affected_profiles(
            receivables, staged, as_of
        ).selectExpr("*", f"{batch.number} AS batch_no")
        profiles.commit(
            profiles.stage(changed_df), basis=[staged.part, as_of.isoformat()]
        )
        receivables.commit(staged, batch, as_of=as_of.isoformat())

    return for_each_batch(updates_df, warehouse, "payer_profiles", process_batch)


def version_score_table(warehouse: Warehouse) -> KeyedTable:
    """Return the scores table maintained by ``version_scores_writer``."""
    return deduplicated_table(warehouse.table(tables.VERSION_SCORES), ["update_id"])


def read_existing_scores(warehouse: Warehouse, updates_df: DataFrame) -> DataFrame:
    """Read the scores already stored for the given updates.

    Update IDs increase over time, so the range filter lets Parquet skip nearly all older data.
    """
    min_id, max_id = map(
        literal, updates_df.selectExpr("min(update_id)", "max(update_id)").first()
    )
    in_range_df = (
        version_score_table(warehouse)
        .table.read()
        .filter(f"update_id BETWEEN {min_id} AND {max_id}")
    )
    return in_range_df.join(
        updates_df.select("update_id").distinct(), "update_id", "left_semi"
    )


def version_scores_writer(
    updates_df: DataFrame,
    warehouse: Warehouse,
    book: Book,
    model: RiskModel,
    as_of: date,
) -> DataStreamWriter:
    """Return a writer that scores each valid update exactly once and flags unpaid high-risk ones as alerts."""
    scores = version_score_table(warehouse)
    quarantine = deduplicated_table(
        warehouse.table(tables.UNSCORED_UPDATES), ["update_id"]
    )

    def score_new_updates(
        valid_df: DataFrame, existing_scores_df: DataFrame, batch: Batch
    ) -> None:
        unscored_df = lookup_join(
            valid_df, existing_scores_df.select("update_id"), ["update_id"], "left_anti"
        )
        scored_df = with_scores(
            with_features(with_sector(unscored_df), book.timeline, book.calendar), model
        )
        scores.merge(
            scored_df.selectExpr(
                "*", "st_faixa_risco = 'ALTO' AND dt_pagamento IS NULL AS is_alert"
            ),
            batch,
        )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(
            validate_receivables(batch_df, book.companies, as_of)
        ) as validated_df:
            existing_scores_df = read_existing_scores(warehouse, validated_df)
            run_in_parallel(
                lambda: score_new_updates(
                    validated_df.filter(PASSED), existing_scores_df, batch
                ),
                lambda: quarantine.merge(
                    restore_raw_dates(validated_df.filter(FAILED)), batch
                ),
            )

    return for_each_batch(updates_df, warehouse, "version_scores", process_batch)
