"""Merge-on-read upserts whose cost scales with the size of the change rather than the table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from duebook.functions.sql import columns, struct
from duebook.sources.warehouse import Batch, StagedWrite, Table

MAX_CHANGE_PARTS = 12

# Compaction rewrites the base part once the changes reach this fraction of its size.
COMPACTION_RATIO = 0.25


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **combined: str
) -> DataFrame:
    """Return the latest row per key by ``order``. Columns in ``combined`` use the given aggregate instead.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_cols = [
        *order,
        *(name for name in rows.columns if name not in (*keys, *order, *combined)),
    ]
    latest_df = rows.groupBy(*keys).agg(
        *columns(_latest=f"max({struct(value_cols)})", **combined)
    )
    return latest_df.selectExpr(
        *(f"_latest.{name}" if name in value_cols else name for name in rows.columns)
    )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, updated by appending changes.

    ``combine`` reduces rows to one per key. It must be commutative and associative, so that the
    result does not depend on the arrival order or batching of changes.
    """

    table: Table
    keys: Sequence[str]
    combine: Callable[[DataFrame], DataFrame]

    def read(self, *pending: StagedWrite) -> DataFrame:
        """Return the current rows, with any uncommitted ``pending`` changes applied."""
        parts = [*self.table.parts(), *(staged.part for staged in pending)]
        if len(parts) < 2:
            return self.table.read_parts(parts)
        if self._mostly_changes(parts):
            return self.combine(self.table.read_parts(parts))
        unchanged_df, changed_df = self._split(parts)
        return unchanged_df.unionByName(changed_df)

    def split(self) -> tuple[DataFrame, DataFrame]:
        """Return the current rows as (unchanged, changed). Unlike the union, the unchanged rows stay bucketed."""
        return self._split(self.table.parts())

    def _split(self, parts: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        base_df = self.table.read_parts(parts[:1])
        changes_df = self.table.read_parts(parts[1:])
        keys = list(self.keys)
        if len(parts) < 2:
            return base_df, changes_df
        affected_df = base_df.join(
            changes_df.select(*keys), keys, "left_semi"
        ).unionByName(changes_df)
        unchanged_df = base_df.join(changes_df.select(*keys), keys, "left_anti")
        return unchanged_df.selectExpr(*base_df.columns), self.combine(
            affected_df
        ).selectExpr(*base_df.columns)

    def merge(self, changes_df: DataFrame, batch: Batch | None = None) -> None:
        """Upsert the changes atomically. Replaying a ``batch`` is a no-op."""
        if not self.table.has_applied(batch):
            self.commit(self.stage(changes_df), batch)

    def stage(self, changes_df: DataFrame) -> StagedWrite:
        """Write the changes without making them visible to readers (the first phase of a merge)."""
        return self.table.draft_changes(self.combine(changes_df))

    def commit(
        self, staged: StagedWrite, batch: Batch | None = None, **notes: object
    ) -> None:
        """Publish staged changes (the second phase of a merge), compacting first if there are too many parts."""
        parts = [*self.table.parts(), staged.part]
        if len(parts) > 1 + MAX_CHANGE_PARTS:
            parts = self._folded(parts)
        self.table.publish(parts, batch, revision=staged.part, **notes)

    def _folded(self, parts: Sequence[str]) -> list[str]:
        if self._mostly_changes(parts):
            return [self.table.draft(self.combine(self.table.read_parts(parts))).part]
        return [parts[0], self.stage(self.table.read_parts(parts[1:])).part]

    def _mostly_changes(self, parts: Sequence[str]) -> bool:
        return self.table.size(parts[1:]) >= COMPACTION_RATIO * self.table.size(
            parts[:1]
        )


def deduplicated_table(table: Table, keys: Sequence[str]) -> KeyedTable:
    """Return a keyed table that deduplicates on ``keys``. Rows with the same key are assumed to be identical."""
    return KeyedTable(table, keys, lambda rows: rows.dropDuplicates(list(keys)))
