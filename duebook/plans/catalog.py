"""Registry of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from duebook.ledger import queries as ledger
from duebook.macro import queries as macro
from duebook.news import queries as news
from duebook.plans import queries as runs
from duebook.reporting import queries as reporting
from duebook.risk import queries as risk
from duebook.segments import queries as segments
from duebook.sources import queries as inbox

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return every public function with the signature ``(spark, folder)`` in the packages' ``queries`` modules."""
    return {
        name: function
        for module in (ledger, inbox, macro, news, risk, segments, reporting, runs)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "folder"]
    }
