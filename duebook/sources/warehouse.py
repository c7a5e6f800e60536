"""A directory of Parquet tables with atomic commits.

Every write is staged in a new subdirectory of its table, where the job can read and validate it. The job
then publishes it by appending a small, numbered JSON journal entry that lists the current subdirectories
of all related tables. Readers use the latest entry, so they never see a partial write or only some of the
tables that were published together, and a failed job leaves the previous versions intact. Nothing is
overwritten or deleted. Only one application at a time may write to the tables that share a journal.
"""

from __future__ import annotations

import json
import logging
import threading
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from duebook.operators.lineage import COMPACT_CODEC, scratch_path
from duebook.operators.parallel import run_in_parallel
from duebook.operators.small import create_local_df
from duebook.sources.buckets import BucketSpec
from duebook.sources.files import Folder

log = logging.getLogger(__name__)

_PUBLISH_LOCK = threading.Lock()
# Precedes the bucket count in the name of a bucketed part.
_BUCKETS_MARKER = "-buckets-"


class Journal:
    """A commit log of numbered JSON entries in a directory. The latest entry holds the current state."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = Folder(spark, path)

    @staticmethod
    def _name(index: int) -> str:
        return f"entry-{index:08}.json"

    def _length(self) -> int:
        """Count the entries. Numbering has no gaps, so exponential search avoids listing a large directory."""
        upper_bound = 1
        while self.folder.holds(self._name(upper_bound)):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound),
            True,
            key=lambda index: not self.folder.holds(self._name(index)),
        )

    def latest(self) -> dict | None:
        length = self._length()
        return (
            json.loads(self.folder.read_text(self._name(length - 1)))
            if length
            else None
        )

    def add(self, entry: Mapping[str, object]) -> None:
        self.folder.create_text(self._name(self._length()), json.dumps(entry))


@dataclass(frozen=True)
class TableSpec:
    """A table's name and DDL schema. Tables that share a ``journal`` can be committed together atomically.

    A table with a ``bucket_key`` uses the same bucket count as its ``joined_to`` table, if any.
    """

    name: str
    schema: str
    journal: str = "book"
    bucket_key: str | None = None
    joined_to: TableSpec | None = None


@dataclass(frozen=True)
class Batch:
    """The writer and sequence number that identify a batch, such as a streaming micro-batch."""

    writer: str
    number: int


@dataclass(frozen=True)
class StagedWrite:
    """Rows that are written but not yet visible to readers of their table.

    ``companions`` are staged writes to other tables, such as a quarantine or a model, published with this one.
    """

    table: Table
    part: str
    rows: DataFrame
    notes: Mapping[str, object] = field(default_factory=dict)
    companions: Sequence[StagedWrite] = ()

    def with_companion(self, companion: StagedWrite) -> StagedWrite:
        return replace(self, companions=[*self.companions, companion])

    def members(self) -> list[StagedWrite]:
        """Return this staged write and all its companions, recursively."""
        return [
            self,
            *(
                member
                for companion in self.companions
                for member in companion.members()
            ),
        ]

    def publish(self) -> DataFrame:
        """Replace the table's contents with these rows and return them. The ``revision`` note identifies the commit."""
        self.table.warehouse.publish(self.members())
        return self.rows

    def publish_unless_empty(self) -> DataFrame:
        """Like ``publish``, but if this write is empty, publish only its companions and return the existing rows."""
        if not self.rows.isEmpty():
            return self.publish()
        self.table.warehouse.publish(self.members()[1:])
        log.warning("no new rows for %s; keeping the stored ones", self.table.spec.name)
        return self.table.read()


@dataclass(frozen=True)
class Warehouse:
    """The tables, models and reports under ``root``. ``stamp`` is metadata added to every table it publishes."""

    spark: SparkSession
    root: str
    stamp: Mapping[str, object] = field(default_factory=dict)
    _held: dict[TableSpec, dict] | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def journal(self, name: str) -> Journal:
        return Journal(self.spark, f"{self.root}/{name}")

    def table(self, spec: TableSpec) -> Table:
        return Table(self, spec)

    def require(self, *specs: TableSpec) -> None:
        """Raise ``FileNotFoundError`` unless all the given tables have been published."""
        missing = [spec.name for spec in specs if not self.table(spec).exists()]
        if missing:
            raise FileNotFoundError(
                f"the warehouse {self.root} lacks the tables {', '.join(missing)}"
            )

    def draft(
        self, contents: Mapping[TableSpec, DataFrame], **notes: object
    ) -> StagedWrite:
        """Stage several tables in parallel. Return the first staged write, with the others as its companions."""
        main, *companions = run_in_parallel(
            *(partial(self.table(spec).draft, df) for spec, df in contents.items())
        )
        return replace(main, notes=notes, companions=companions)

    def publish(self, staged_writes: Sequence[StagedWrite]) -> None:
        """Publish the staged writes in one transaction, replacing each table's contents."""
        with self.together() as transaction:
            for staged in staged_writes:
                transaction.table(staged.table.spec).publish(
                    [staged.part], revision=staged.part, **staged.notes
                )

    @contextmanager
    def together(self) -> Iterator[Warehouse]:
        """Yield a transactional view of the warehouse. Its changes are buffered and committed if the block succeeds."""
        pending_states: dict[TableSpec, dict] = {}
        yield replace(self, _held=pending_states)
        self.record(pending_states)

    def state(self, spec: TableSpec) -> dict | None:
        """Return the table's parts and metadata, or ``None`` if it has not been published."""
        return (self._held or {}).get(spec) or (
            self.journal(spec.journal).latest() or {}
        ).get(spec.name)

    def record(self, states: Mapping[TableSpec, dict]) -> None:
        """Commit new table states with one entry per affected journal, or buffer them inside a transaction."""
        with _PUBLISH_LOCK:
            if self._held is not None:
                self._held.update(states)
                return
            for name in {spec.journal for spec in states}:
                journal = self.journal(name)
                new_states = {
                    spec.name: state
                    for spec, state in states.items()
                    if spec.journal == name
                }
                journal.add((journal.latest() or {}) | new_states)
                log.info("published %s in %s", ", ".join(new_states), self.root)


class Table:
    """A warehouse table. Its ``parts`` are the published subdirectories, oldest first."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec) -> None:
        self.spec = spec
        self.warehouse = warehouse
        self._folder = Folder(warehouse.spark, f"{warehouse.root}/{spec.name}")

    def _state(self) -> dict:
        return self.warehouse.state(self.spec) or {"parts": [], "notes": {}}

    def exists(self) -> bool:
        return self.warehouse.state(self.spec) is not None

    def parts(self) -> list[str]:
        return self._state()["parts"]

    def notes(self) -> dict:
        return self._state()["notes"]

    def size(self, parts: Sequence[str]) -> int:
        """Return the total size of the given parts in bytes."""
        return sum(map(self._folder.size, parts))

    def has_applied(self, batch: Batch | None) -> bool:
        return (
            batch is not None
            and self.notes().get(f"batch:{batch.writer}", -1) >= batch.number
        )

    def read_parts(self, parts: Sequence[str]) -> DataFrame:
        spark = self.warehouse.spark
        if not parts:
            return create_local_df(spark, [], self.spec.schema)
        if buckets := self._buckets_of(parts):
            return buckets.read(
                spark, f"{self._folder.path}/{parts[0]}", self.spec.schema
            )
        return spark.read.schema(self.spec.schema).parquet(
            *(f"{self._folder.path}/{p}" for p in parts)
        )

    def read(self) -> DataFrame:
        """Return the current snapshot, which later writes don't affect. It is empty if nothing is published.

        For a table that receives upserts, this includes superseded versions; use its ``KeyedTable`` instead.
        """
        return self.read_parts(self.parts())

    def draft(self, df: DataFrame, **notes: object) -> StagedWrite:
        """Stage the declared columns of ``df`` as the table's next version, without making it visible to readers."""
        if not self.spec.bucket_key:
            return replace(self.draft_changes(df), notes=notes)
        part, path = self._folder.new_subfolder()
        buckets = self.next_buckets()
        suffix = f"{_BUCKETS_MARKER}{buckets.count}"
        return StagedWrite(
            self, part + suffix, buckets.write(self._declared(df), path + suffix), notes
        )

    def draft_changes(self, df: DataFrame) -> StagedWrite:
        """Like ``draft``, but for incremental changes, which are too small to be worth bucketing."""
        part, path = self._folder.new_subfolder()
        self._declared(df).write.parquet(path, compression=COMPACT_CODEC)
        return StagedWrite(self, part, self.read_parts([part]))

    def _declared(self, df: DataFrame) -> DataFrame:
        fields = StructType.fromDDL(self.spec.schema)
        return df.selectExpr(
            *(
                f"cast({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in fields
            )
        )

    def _buckets_of(self, parts: Sequence[str]) -> BucketSpec | None:
        """Return the bucket spec if ``parts`` is a single bucketed part, otherwise ``None``."""
        num_buckets = parts[0].partition(_BUCKETS_MARKER)[2] if len(parts) == 1 else ""
        return (
            BucketSpec(self.spec.bucket_key, int(num_buckets)) if num_buckets else None
        )

    def next_buckets(self) -> BucketSpec:
        """Return the bucket spec for the next staged write."""
        if self.spec.joined_to:
            joined_table = self.warehouse.table(self.spec.joined_to)
            if buckets := self._buckets_of(joined_table.parts()[:1]):
                return buckets
        return BucketSpec.as_shuffled(self.warehouse.spark, self.spec.bucket_key)

    def empty_draft(self) -> StagedWrite:
        return self.draft(self.read_parts([]))

    def publish(
        self, parts: Sequence[str], batch: Batch | None = None, **notes: object
    ) -> None:
        """Commit ``parts`` as the table's contents. Existing metadata is preserved unless overridden."""
        if batch:
            notes[f"batch:{batch.writer}"] = batch.number
        state = {
            "parts": list(parts),
            "notes": {**self.notes(), **self.warehouse.stamp, **notes},
        }
        self.warehouse.record({self.spec: state})

    def replace(self, df: DataFrame, bucketed: bool = True) -> DataFrame:
        """Replace the table's contents and return the stored rows. Unless ``bucketed``, keep the input partitioning."""
        return (self.draft(df) if bucketed else self.draft_changes(df)).publish()

    def append(self, staged: StagedWrite) -> None:
        """Append the staged rows to the table."""
        self.publish([*self.parts(), staged.part], revision=staged.part)


def publish_view(name: str, df: DataFrame) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` for the session's jobs and SQL users, replacing any old view."""
    df.createOrReplaceTempView(name)
    return df
