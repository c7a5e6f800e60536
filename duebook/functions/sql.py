"""Helpers for building Spark SQL expression strings.

A SQL string is sent to the JVM in a single Py4J call, whereas the same tree built from ``Column``
operators costs several calls per node, which adds up to seconds for wide plans.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Escape the dollar sign to prevent variable substitution in strings such as ${name}.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def columns(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg``, e.g. ``columns(total="sum(amount)")``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def literal(value: object) -> str:
    """Render a Python value as a SQL literal; lists and tuples become arrays."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, (list, tuple)):
        return f"array({', '.join(map(literal, value))})"
    raise TypeError(f"no SQL constant for {type(value).__name__}")


def struct(column_names: Iterable[str]) -> str:
    """Combine columns into a struct, which compares and sorts field by field."""
    return f"struct({', '.join(column_names)})"


def is_in(value: str, allowed_values: Iterable[object]) -> str:
    """Build an IN predicate, or ``false`` if the list is empty."""
    literals = ", ".join(map(literal, allowed_values))
    return f"({value} IN ({literals}))" if literals else "false"


def map_lookup(
    key: str, mapping: Mapping[object, object], default: object = None
) -> str:
    """Look up ``key`` in a constant ``mapping``, falling back to ``default``."""
    entries = ", ".join(f"{literal(k)}, {literal(v)}" for k, v in mapping.items())
    return f"coalesce(try_element_at(map({entries}), {key}), {literal(default)})"


def case_when(conditions: Mapping[object, str], otherwise: object = None) -> str:
    """Build a CASE expression that returns the first label whose condition is true."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def full_match(text: str, pattern: str) -> str:
    """Check whether the regex matches all of ``text``, including any trailing newline."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored_pattern)})"
