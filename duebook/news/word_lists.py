"""Word list configuration for the news jobs."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame

from duebook.functions.sql import is_in
from duebook.operators.small import collect_bounded

MAX_ENTRIES = 50_000


@dataclass(frozen=True)
class WordLists:
    """Lowercase substrings of allowed source names, polarity words, and stop words excluded from trends.

    The lists are compiled into expressions, so filtering and scoring need no join or shuffle.
    """

    source: tuple[str, ...] = ()
    positive: tuple[str, ...] = ()
    negative: tuple[str, ...] = ()
    stop: tuple[str, ...] = ()

    @classmethod
    def from_table(cls, df: DataFrame) -> WordLists:
        """Load the lists from rows of ``list_name`` and ``entry``, deduplicating entries."""
        lists = {field.name: set() for field in fields(cls)}
        for row in collect_bounded(
            df.filter(is_in("list_name", lists)), MAX_ENTRIES, "the word lists"
        ).to_pylist():
            lists[row["list_name"]].add(row["entry"])
        return cls(**{name: tuple(sorted(entries)) for name, entries in lists.items()})
