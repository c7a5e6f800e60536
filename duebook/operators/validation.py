"""Data quality checks: row-level rules and key conflicts for raw input, assertions for derived tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from duebook.functions.sql import columns, literal, struct
from duebook.operators.joins import broadcast_if_small, lookup_join
from duebook.operators.lineage import materialize_to_parquet

PASSED = "failed_rules = ''"
FAILED = "failed_rules <> ''"
CONFLICT_RULE = "id_conflict"


class DataQualityError(ValueError):
    """Raised when a data quality check fails. The job has not published any output."""


def require_columns(
    actual_cols: Iterable[str], required_cols: Iterable[str], dataset_name: str
) -> None:
    """Raise ``DataQualityError`` if any required column is missing."""
    actual_cols = set(actual_cols)
    missing_cols = [name for name in required_cols if name not in actual_cols]
    if missing_cols:
        raise DataQualityError(
            f"{dataset_name} lacks the columns {', '.join(missing_cols)}"
        )


def flag_failures(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add ``failed_rules``, a comma-separated list of the rules whose failure condition is true."""
    rule_exprs = ", ".join(
        f"if({condition}, {literal(name)}, NULL)" for name, condition in rules.items()
    )
    return df.selectExpr("*", f"concat_ws(',', {rule_exprs}) AS failed_rules")


def _fingerprint(value_cols: Sequence[str]) -> str:
    """Build a 64-bit hash to distinguish a key's versions. Null flags are included because xxhash64 skips nulls."""
    return f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in value_cols)})"


def accepted_rows(
    flagged_df: DataFrame,
    key: str,
    value_cols: Sequence[str],
    derived_cols: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate valid rows by key, dropping keys whose rows conflict on ``value_cols``.

    A key has no conflict if its min and max fingerprints match. Unlike a window or a distinct count,
    partial aggregation reduces a hot key to one row per task before the shuffle, and the values are
    shuffled once. ``derived_cols`` are determined by the values and are kept without being compared.
    Columns unused downstream are pruned before the shuffle.
    """
    valid_df = flagged_df.filter(PASSED).selectExpr(
        "*", f"{_fingerprint(value_cols)} AS _version"
    )
    aggregations = {name: f"first({name})" for name in (*value_cols, *derived_cols)}
    deduplicated_df = valid_df.groupBy(key).agg(
        *columns(**aggregations, _agreed="min(_version) = max(_version)")
    )
    return deduplicated_df.filter("_agreed").drop("_agreed")


def rejected_rows(
    flagged_df: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return rows that fail a rule, plus valid rows that share a key but conflict on ``value_cols``.

    Conflict detection shuffles fingerprints instead of full rows. Conflicting keys are materialized
    eagerly so they can be broadcast when there are few, which avoids shuffling the input.
    """
    conflicts_df = materialize_to_parquet(
        flagged_df.filter(PASSED)
        .selectExpr(key, f"{_fingerprint(value_cols)} AS fingerprint")
        .groupBy(key)
        .agg(*columns(_conflict="min(fingerprint) <> max(fingerprint)"))
        .filter("_conflict")
    )
    return (
        lookup_join(
            flagged_df,
            broadcast_if_small(conflicts_df, conflicts_df.count()),
            [key],
            "left",
        )
        .filter(f"{FAILED} OR _conflict")
        .withColumn(
            "failed_rules",
            expr(f"if({PASSED}, {literal(CONFLICT_RULE)}, failed_rules)"),
        )
        .drop("_conflict")
    )


def require_empty(violations_df: DataFrame, message: str) -> None:
    """Raise ``DataQualityError`` with a count and an example row if there are any violations."""
    (summary,) = violations_df.selectExpr(
        "count(*) AS cases", "first(struct(*)) AS example"
    ).collect()
    if summary.cases:
        raise DataQualityError(
            f"{message}: {summary.cases} cases, such as {summary.example.asDict()}"
        )


def require_unique(df: DataFrame, keys: Sequence[str], dataset_name: str) -> None:
    """Raise ``DataQualityError`` if any combination of ``keys`` is duplicated."""
    require_empty(
        df.groupBy(*keys).count().filter("count > 1"), f"{dataset_name} repeats a key"
    )


def require_foreign_key(
    df: DataFrame, parent_df: DataFrame, key: str, dataset_name: str
) -> None:
    """Raise ``DataQualityError`` if a key in ``df`` is missing from ``parent_df``.

    When ``df`` is small, the parent table is scanned but not shuffled.
    """
    child_keys_df = df.select(key).distinct()
    matched_keys_df = parent_df.select(key).join(child_keys_df, key, "left_semi")
    require_empty(
        child_keys_df.join(matched_keys_df, key, "left_anti"),
        f"{dataset_name} has an unknown {key}",
    )


def require_one_to_one(
    df: DataFrame, parent_df: DataFrame, key: str, dataset_name: str
) -> None:
    """Raise ``DataQualityError`` unless there is exactly one row per parent key. Parent keys must be unique.

    The check compares row counts and XOR checksums of the key hashes, which avoids shuffling the rows.
    The more expensive search for duplicate, orphaned and missing keys only runs on a mismatch.
    """
    all_keys_df = df.selectExpr(key, "true AS own").union(
        parent_df.selectExpr(key, "false AS own")
    )
    count_exprs = columns(found="count_if(own)", expected="count_if(NOT own)")
    (totals,) = all_keys_df.agg(
        *count_exprs, *columns(leftover=f"bit_xor(xxhash64({key}))")
    ).collect()
    if totals.found != totals.expected or totals.leftover:
        violations_df = (
            all_keys_df.groupBy(key).agg(*count_exprs).filter("found <> expected")
        )
        require_empty(violations_df, f"{dataset_name} does not hold one row per {key}")
