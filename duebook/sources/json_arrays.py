"""Parsing of string columns expected to contain a JSON array of objects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def parse_object_array(
    df: DataFrame, fields: Sequence[str], only_text: bool = False
) -> DataFrame:
    """Replace ``body`` with ``items``, an array of structs with the given string ``fields``, or null if invalid.

    Non-string values, such as numbers, are read as strings; with ``only_text`` they make ``items`` null.

    On its own, ``from_json`` accepts a single object and ignores anything after the first value.
    Parsing the body as the first of two elements of an outer array rejects both cases.
    """
    field_type = "variant" if only_text else "string"
    schema = (
        f"array<array<struct<{', '.join(f'{name}: {field_type}' for name in fields)}>>>"
    )
    pair_expr = (
        f"from_json(concat('[', body, ',[]]'), '{schema}', {_STRICT_JSON_OPTIONS})"
    )
    checks = (
        f"nvl(schema_of_variant(item.{name}), 'VOID') IN ('STRING', 'VOID')"
        for name in fields
        if only_text
    )
    is_valid = " AND ".join(["item IS NOT NULL", *checks])
    cast_expr = f"cast(get(_pair, 0) AS array<struct<{', '.join(f'{name}: string' for name in fields)}>>)"
    items_expr = f"CASE WHEN size(_pair) = 2 AND forall(get(_pair, 0), item -> {is_valid}) THEN {cast_expr} END"
    return df.selectExpr("* EXCEPT (body)", f"{pair_expr} AS _pair").selectExpr(
        "* EXCEPT (_pair)", f"{items_expr} AS items"
    )


def explode_items(df: DataFrame) -> DataFrame:
    """Explode the ``items`` array into one row per ``item``, with its zero-based ``pos``.

    For a plain ``posexplode``, Spark infers a filter on the array size and pushes it below the
    parsing step, so every document is parsed several times. ``posexplode_outer`` avoids this.
    """
    exploded_df = df.selectExpr(
        "* EXCEPT (items)", "posexplode_outer(items) AS (pos, item)"
    )
    return exploded_df.filter("pos IS NOT NULL")
