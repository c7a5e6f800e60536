"""Reference SQL definitions of the queries, for validating results in DuckDB.

Each package stores them in its ``sql`` directory, one SELECT per file. They are written to be obviously
correct rather than fast, and share no code with the Spark jobs. A definition may read the raw inputs
and reference other definitions by file name.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path


def read_definitions(*folders: Path) -> dict[str, str]:
    """Load the library's SQL definitions and any found under ``folders``, keyed by name."""
    paths = (
        path
        for folder in (Path(__file__).parent, *folders)
        for path in sorted(folder.rglob("*.sql"))
    )
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def standalone_sql(name: str, definitions: dict[str, str]) -> str:
    """Build a single statement over the raw inputs, with the definition's transitive dependencies as CTEs."""
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        if current not in dependencies:
            referenced_tables = re.findall(
                r"\b(?:FROM|JOIN) (\w+)", definitions[current]
            )
            dependencies[current] = sorted(set(referenced_tables) & set(definitions))
            pending += dependencies[current]
    ctes = (
        f"{cte} AS MATERIALIZED (\n{definitions[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
