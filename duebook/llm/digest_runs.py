"""Find duplicate entries by merging sorted runs over binomial trees.

Each partition acts as one node and sorts its entries into runs by digest. Node ids have one digit per
round. In each round, nodes whose ids differ only in that digit exchange and merge their runs, which
multiplies the number of partitions a run covers by the fan-in. A fan-in of 2 gives a binomial tree. With
more partitions, the fan-in grows and the number of rounds stays fixed.

A single tree would send all data to its root, so digests are range-partitioned with one range per node, and
each range has its own tree rooted at that node. Each node therefore holds about one partition of data per
round. Duplicates are collapsed at every level, which also handles skew, such as one text in a third of all rows.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from duebook.llm.workers import byte_lengths, prepare_workers, slice_by_weight

# Worker memory overhead per entry, excluding its text.
_ENTRY_BYTES = 320


class Entry(NamedTuple):
    """A group of ``copies`` rows with the same digest and text, keyed by its smallest row. Sorts in field order."""

    digest: bytes
    text: bytes
    unnamed: bool
    id: int
    hash: int
    serial: int
    copies: int


_ENTRY_TYPE = pa.struct(
    zip(
        Entry._fields,
        [pa.binary(), pa.binary(), pa.bool_(), *[pa.int64()] * 4],
        strict=True,
    )
)
_RUNS_SCHEMA = pa.schema({"node": pa.int64(), "run": pa.list_(_ENTRY_TYPE)})


@dataclass(frozen=True)
class MergeTrees:
    """Merge tree topology over ``fan_in ** rounds`` nodes."""

    fan_in: int
    rounds: int

    @classmethod
    def spanning(cls, min_nodes: int, rounds: int) -> MergeTrees:
        return cls(
            next(fan_in for fan_in in count(2) if fan_in**rounds >= min_nodes), rounds
        )

    @property
    def nodes(self) -> int:
        return self.fan_in**self.rounds

    def parent(self, node: int, round_no: int, digest: bytes) -> int:
        """Return a digest's destination: ``node`` with this round's digit replaced by that of the digest's root."""
        root = int.from_bytes(digest, "big") * self.nodes >> 8 * len(digest)
        stride = self.fan_in ** (self.rounds - 1 - round_no)
        return (
            node
            + (root // stride % self.fan_in - node // stride % self.fan_in) * stride
        )


def merge_duplicates(df: DataFrame, rounds: int, node_bytes: int) -> DataFrame:
    """Return one row per ``digest`` and ``text``, with its ``copies`` count and smallest (``row_key``, ``serial``).

    ``df`` must have ``digest``, ``text``, ``row_key`` and ``serial`` columns, and should be materialized because
    it is read twice. Entries with the same digest are merged only if their texts are also equal. The node count
    is chosen so that each node holds about ``node_bytes``.
    """
    prepare_workers()
    (total_bytes,) = df.selectExpr(
        f"sum(bigint(octet_length(text)) + {_ENTRY_BYTES})"
    ).first()
    trees = MergeTrees.spanning(math.ceil((total_bytes or 0) / node_bytes), rounds)
    entries = df.selectExpr(
        "digest", "binary(text) AS text", "row_key.*", "serial", "1L AS copies"
    )
    runs = entries.mapInArrow(
        partial(_build_initial_runs, trees, node_bytes), from_arrow_schema(_RUNS_SCHEMA)
    )
    for round_no in range(1, rounds + 1):
        runs = _merge_runs(runs, trees, round_no)
    return runs.selectExpr("inline(run)").selectExpr(
        "digest",
        "string(text) AS text",
        "struct(unnamed, id, hash) AS row_key",
        "serial",
        "copies",
    )


def _build_initial_runs(
    trees: MergeTrees, node_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sort a partition into runs. If it is too large for one node, spread the runs across subsequent nodes."""
    node = TaskContext.get().partitionId()
    for batch in batches:
        for chunk in slice_by_weight(
            byte_lengths(batch["text"]) + _ENTRY_BYTES, node_bytes
        ):
            run = _collapse_duplicates(sorted(_iter_entries(batch[chunk].columns)))
            yield from _partition_run(run, trees, node % trees.nodes, 0).to_batches()
            node += trees.fan_in + 1


def _merge_runs(runs: DataFrame, trees: MergeTrees, next_round: int) -> DataFrame:
    def merge(node_runs: pa.Table) -> pa.Table:
        run = _collapse_duplicates(
            heapq.merge(
                *(_iter_entries(run.values.flatten()) for run in node_runs["run"])
            )
        )
        return _partition_run(run, trees, node_runs["node"][0].as_py(), next_round)

    return runs.groupBy("node").applyInArrow(merge, runs.schema)


def _iter_entries(fields: list[pa.Array]) -> Iterator[Entry]:
    return map(Entry, *(field.to_pylist() for field in fields))


def _collapse_duplicates(run: Iterable[Entry]) -> Iterator[Entry]:
    """Deduplicate a sorted run by digest and text, keeping each group's first entry and summing ``copies``."""
    for _, group in groupby(run, lambda entry: (entry.digest, entry.text)):
        first = next(group)
        n_duplicates = sum(entry.copies for entry in group)
        yield (
            first._replace(copies=first.copies + n_duplicates)
            if n_duplicates
            else first
        )


def _partition_run(
    run: Iterable[Entry], trees: MergeTrees, node: int, round_no: int
) -> pa.Table:
    """Partition a node's run by parent node for the given round. After the last round, the run is not split."""
    parts = groupby(
        run,
        lambda entry: (
            trees.parent(node, round_no, entry.digest)
            if round_no < trees.rounds
            else node
        ),
    )
    return pa.Table.from_pylist(
        [{"node": parent, "run": list(entries)} for parent, entries in parts],
        _RUNS_SCHEMA,
    )
