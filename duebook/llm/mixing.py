"""Mix sources to target weights by upsampling and downsampling their documents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from duebook.functions.sql import columns, literal, map_lookup
from duebook.operators.joins import broadcast_if_small, lookup_join
from duebook.operators.lineage import materialize_to_parquet
from duebook.operators.ranking import with_global_row_number

_WORD = r"[^\x20\x09-\x0D]+"
WORD_COUNT = f"regexp_count(text, {literal(_WORD)})"

# Null-safe join key that sorts by code point with nulls last.
_SOURCE = "struct(source IS NULL AS unnamed, string(source) AS name) AS source"


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a mix.

    ``weights`` is either a mapping from source (``None`` for null) to weight, defaulting to 0, or a
    sequence assigned cyclically to the sources in code point order, nulls last. The total budget is
    ``total_share`` times the corpus size, and each source is capped at ``max_repeats`` times its own
    size. ``size`` is the SQL expression that counts a document's tokens.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_repeats: float = 4.0
    size: str = WORD_COUNT
    seed: int = 42

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.total_share, self.max_repeats) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its numbers may be negative"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each document as a ``row`` struct with its ``size`` and its number of ``copies`` in the mix.

    ``source_size``, ``target`` and ``rate`` describe its ``source``; the sampling rate is ``target / source_size``.
    A document gets ``floor(rate)`` copies, plus one with probability equal to the fractional part.
    Sampling uses a hash of the seed, id and text, so it is deterministic across reruns and task retries.

    Only the per-source sizes are shuffled, after partial aggregation in each task. Documents are not
    shuffled unless there are too many sources to broadcast.

    Null is treated as a regular source. Null and empty texts have size 0, and a source with only such texts has
    rate 0. Long texts are never split. Duplicate rows are each counted and get the same number of copies, with
    or without an id. Empty input gives no rows. Other columns are preserved in ``row``, regardless of name.
    """
    sized_df = docs.selectExpr(
        "struct(*) AS row", _SOURCE, f"coalesce(bigint({config.size}), 0) AS size"
    )
    source_sizes_df = materialize_to_parquet(
        sized_df.groupBy("source").agg(*columns(source_size="sum(size)"))
    )
    targets_df = _with_targets(
        materialize_to_parquet(_with_weights(source_sizes_df, config.weights)), config
    )
    rates_df = targets_df.selectExpr(
        "*", "coalesce(try_divide(target, source_size), 0) AS rate"
    )
    uniform_expr = f"shiftrightunsigned(xxhash64({config.seed}, row.doc_id, row.text), 11) / {literal(2.0**53)}"
    copies_expr = (
        f"int(floor(rate)) + int({uniform_expr} < rate - floor(rate)) AS copies"
    )
    joined_df = lookup_join(
        sized_df, broadcast_if_small(rates_df, source_sizes_df.count()), ["source"]
    )
    return joined_df.selectExpr(
        "row", "size", "source_size", "target", "rate", copies_expr
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each document by its ``plan_mix`` copy count, preserving the input columns."""
    return (
        plan_mix(docs, config)
        .selectExpr("row", "explode(array_repeat(0, copies))")
        .select("row.*")
    )


def _with_weights(
    source_sizes_df: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        named_weights = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        lookup_expr = (
            map_lookup("source.name", named_weights, 0.0) if named_weights else "0D"
        )
        weight = (
            f"if(source.unnamed, {literal(float(weights.get(None, 0)))}, {lookup_expr})"
        )
    else:
        source_sizes_df = with_global_row_number(
            source_sizes_df, [col("source")], "position"
        )
        weight = f"{literal(list(map(float, weights)))}[int((position - 1) % {len(weights)})]"
    return source_sizes_df.selectExpr("source", "source_size", f"{weight} AS weight")


def _with_targets(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess until no source exceeds its cap."""
    cap_expr = f"{literal(float(config.max_repeats))} * source_size"
    scale = 0.0
    while True:
        is_capped = f"{literal(scale)} * weight > {cap_expr}"
        remaining_expr = f"{literal(float(config.total_share))} * sum(source_size) - sum(if({is_capped}, {cap_expr}, 0))"
        (next_scale,) = sources_df.selectExpr(
            f"try_divide({remaining_expr}, sum(if({is_capped}, 0, weight)))"
        ).first()
        if next_scale is None or next_scale <= scale:
            target_expr = f"least({literal(scale)} * weight, {cap_expr}) AS target"
            return sources_df.selectExpr("source", "source_size", target_expr)
        scale = next_scale
