"""Regex-based span detection and redaction. Offsets are in code points, and end offsets are exclusive."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from duebook.functions.sql import literal
from duebook.llm.documents import TEXT
from duebook.llm.workers import prepare_workers

CANDIDATE_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "value": pa.string(),
        "context": pa.string(),
    }
)


@dataclass(frozen=True)
class SpanPattern:
    """A detection rule for one ``kind`` of span.

    ``expression`` is a regex whose leftmost non-overlapping matches are the candidate spans. A span's value
    is the group named ``value`` if there is one, otherwise the whole match. ``hint`` is a simpler RE2 regex
    used as a fast prefilter; it must match every text that ``expression`` matches. ``check`` is a SQL
    predicate on ``span.value``.
    """

    kind: str
    expression: str
    hint: str
    check: str = "true"


def find_candidate_spans(
    patterns: Sequence[SpanPattern], context_chars: int = 0
) -> Column:
    """Return an array column of the matches in ``text``, ordered by pattern and then by position.

    Each match has ``kind``, ``start``, ``end``, ``value`` and ``context``, which joins the ``context_chars``
    characters before and after it. This uses a Python UDF because Spark's built-in functions do not
    return the offsets of all matches, and overflow the stack on very long matches.
    """
    prepare_workers()

    @arrow_udf(from_arrow_type(pa.list_(CANDIDATE_SPAN_TYPE)))
    def find_spans_udf(texts: pa.Array) -> pa.Array:
        prefilter_masks = {
            hint: pc.match_substring_regex(texts, hint)
            for hint in {pattern.hint for pattern in patterns}
        }
        spans_by_row: list[list[tuple]] = [[] for _ in range(len(texts))]
        for pattern in patterns:
            compiled = regex.compile(pattern.expression, regex.ASCII)
            for row in pc.indices_nonzero(prefilter_masks[pattern.hint]).to_pylist():
                spans_by_row[row] += _iter_matches(
                    pattern.kind, compiled, texts[row].as_py(), context_chars
                )
        return pa.array(spans_by_row, pa.list_(CANDIDATE_SPAN_TYPE))

    return find_spans_udf(expr(TEXT))


def filter_valid_spans(spans: str, patterns: Sequence[SpanPattern]) -> str:
    """Build SQL that keeps the spans passing their pattern's check. Rejected spans are not rescanned for submatches."""
    return f"filter({spans}, span -> {case_by_kind({pattern.kind: pattern.check for pattern in patterns})})"


def case_by_kind(expressions: dict[str, str]) -> str:
    """Build a SQL CASE that selects an expression by ``span.kind``."""
    branches = " ".join(
        f"WHEN {literal(kind)} THEN {expression}"
        for kind, expression in expressions.items()
    )
    return f"CASE span.kind {branches} END"


def redact(df: DataFrame) -> DataFrame:
    """Replace each span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``, and drop ``spans``.

    Overlapping spans are merged and take the kind of the first. A null text stays null.
    """
    prepare_workers()

    @arrow_udf("string")
    def redact_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        has_spans = pc.greater(pc.list_value_length(spans), 0)
        redacted = map(
            _mask_spans,
            texts.filter(has_spans).to_pylist(),
            spans.filter(has_spans).to_pylist(),
        )
        return pc.replace_with_mask(texts, has_spans, pa.array(redacted, texts.type))

    return df.withColumn("text", redact_udf(make_valid_utf8("text"), "spans")).drop(
        "spans"
    )


def _iter_matches(
    kind: str, compiled: regex.Pattern, text: str, context_chars: int
) -> Iterator[tuple]:
    value_group = compiled.groupindex.get("value", 0)
    for match in compiled.finditer(text):
        start, end = match.span()
        context = f"{text[max(start - context_chars, 0) : start]} {text[end : end + context_chars]}"
        yield kind, start, end, match[value_group], context


def _mask_spans(text: str, spans: list[dict]) -> str:
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= position:
            parts += [text[position : span["start"]], f"[{span['kind'].upper()}]"]
        position = max(position, span["end"])
    return "".join([*parts, text[position:]])
