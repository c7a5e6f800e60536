"""Secret detection using fixed rules and formats inferred from labelled credentials."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from operator import itemgetter
from statistics import median

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import from_arrow_type

from duebook.functions.sql import literal, full_match
from duebook.llm.automata import SIGNIFICANCE, Automaton, infer_automaton
from duebook.llm.sampling import bounded_sample
from duebook.llm.spans import (
    CANDIDATE_SPAN_TYPE,
    SpanPattern,
    filter_valid_spans,
    find_candidate_spans,
)
from duebook.llm.token_shapes import TOKEN_SHAPES, generate_examples
from duebook.operators.lineage import materialize_to_parquet

RULES = (
    SpanPattern(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        hint="[:=]",
        check="length(span.value) >= 6",
    ),
    SpanPattern("access", r"AKIA[A-Z0-9]{16,}", hint="AKIA"),
    SpanPattern("hex", r"[0-9a-f]{24,}", hint=r"[0-9a-f]{24}"),
)

# Candidates are runs of 16 or more credential characters, excluding plain words and numbers.
_TOKEN = r"[A-Za-z0-9][A-Za-z0-9+/_.-]{14,}[A-Za-z0-9]={0,2}"
_LETTER_BY_DIGIT = r"[A-Za-z][+/_.-]*[0-9]|[0-9][+/_.-]*[A-Za-z]"
CANDIDATE = SpanPattern(
    "candidate",
    _TOKEN,
    _LETTER_BY_DIGIT,
    f"span.value RLIKE {literal(_LETTER_BY_DIGIT)}",
)

_SCORED_SPAN_TYPE = pa.struct(
    [*CANDIDATE_SPAN_TYPE, ("format", pa.string()), ("score", pa.float64())]
)


@dataclass(frozen=True)
class CredentialFormat:
    """Model for one credential ``label``: its automaton, median bits per symbol and length range."""

    label: str
    automaton: Automaton
    typical_bits: float
    shortest: int
    longest: int

    @classmethod
    def inferred(
        cls, label: str, examples: Sequence[str], significance: float = SIGNIFICANCE
    ) -> CredentialFormat:
        automaton = infer_automaton(examples, significance)
        lengths = list(map(len, examples))
        return cls(
            label,
            automaton,
            median(map(automaton.bits_per_symbol, examples)),
            min(lengths),
            max(lengths),
        )

    def score(self, value: str) -> float:
        """Return the value's per-symbol likelihood relative to a typical credential, capped at 1.

        State merging creates loops that accept any length, so a length penalty is applied: the score is divided
        by the square of the factor by which the value falls outside the examples' length range.
        """
        length_penalty = (
            min(1.0, len(value) / self.shortest, self.longest / len(value)) ** 2
        )
        return length_penalty * min(
            1.0, 2 ** (self.typical_bits - self.automaton.bits_per_symbol(value))
        )


def label_credentials_by_rule(docs: DataFrame) -> DataFrame:
    """Return each ``value`` matched by a rule, with its kind as ``label``, for use when no labelled data exists."""
    matches = docs.select(find_candidate_spans(RULES).alias("spans")).selectExpr(
        f"inline({filter_valid_spans('spans', RULES)})"
    )
    return matches.selectExpr("kind AS label", "value")


def infer_formats(
    credentials: DataFrame,
    sample_chars: int = 150_000,
    max_length: int = 512,
    significance: float = SIGNIFICANCE,
) -> list[CredentialFormat]:
    """Infer one format per ``label`` from its distinct entries in the ``value`` column.

    The automata are fitted on a sample of complete values totalling ``sample_chars`` characters, split
    equally across labels. Rows with nulls, values longer than ``max_length`` and values that could not be
    candidates (such as plain words) are excluded. Returns an empty list if no examples remain.
    """
    is_candidate = (
        f"{full_match('value', _TOKEN)} AND value RLIKE {literal(_LETTER_BY_DIGIT)}"
    )
    eligible = credentials.select("label", "value").where(
        f"length(value) <= {max_length} AND {is_candidate}"
    )
    sample = bounded_sample(
        materialize_to_parquet(eligible.distinct()),
        "value",
        sample_chars,
        "length(value)",
        "label",
    )
    examples = defaultdict(list)
    for label, value in sample.collect():
        examples[label].append(value)
    return [
        CredentialFormat.inferred(label, examples[label], significance)
        for label in sorted(examples)
    ]


def infer_published_formats(
    shapes: Mapping[str, str] = TOKEN_SHAPES, n_examples: int = 300
) -> list[CredentialFormat]:
    """Infer one format per shape from random synthetic examples, for token types rarely labelled in a corpus."""
    return [
        CredentialFormat.inferred(label, generate_examples(shape, n_examples))
        for label, shape in shapes.items()
    ]


def find_secrets(
    docs: DataFrame, formats: Sequence[CredentialFormat], threshold: float = 0.6
) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start``, ``end`` and ``score`` of each secret in the text.

    Every ``RULES`` match and candidate token is scored against its best-matching format. Rule matches are
    always kept. A candidate is kept, with kind ``like_<label>``, if it scores at least ``threshold`` and is
    not contained in the previous span. Spans are ordered by position, then by rule order. Use
    ``spans.redact`` to mask them. No shuffle is required.

    Null and empty texts have no spans, and long texts and tokens are not truncated. With no formats, every
    score is 0; ties go to the first format. Rows are processed independently, so duplicate rows and null ids
    are preserved, and empty input gives empty output. Other columns pass through, but an existing
    ``spans`` column is replaced.
    """

    @arrow_udf(from_arrow_type(pa.list_(_SCORED_SPAN_TYPE)))
    def with_scores(spans: pa.Array) -> pa.Array:
        return pa.array(
            [_score_spans(doc_spans, formats) for doc_spans in spans.to_pylist()],
            pa.list_(_SCORED_SPAN_TYPE),
        )

    patterns = (*RULES, CANDIDATE)
    is_rule_match = f"span.kind <> {literal(CANDIDATE.kind)}"
    meets_threshold = (
        f"span.format IS NOT NULL AND span.score >= {literal(float(threshold))}"
    )
    accepted_spans = f"filter({filter_valid_spans('spans', patterns)}, span -> {is_rule_match} OR {meets_threshold})"
    # Spans are sorted by start, so a candidate directly follows any rule match that contains it.
    deduped_spans = f"filter(spans, (span, place) -> {is_rule_match} OR place = 0 OR span.end > spans[place - 1].end)"
    kind = f"if({is_rule_match}, span.kind, concat('like_', span.format))"
    output_struct = f"struct({kind} AS kind, span.start AS start, span.end AS end, span.score AS score)"
    scored = docs.withColumn(
        "spans", with_scores(find_candidate_spans(patterns))
    ).withColumn("spans", expr(accepted_spans))
    return scored.withColumn(
        "spans", expr(f"transform({deduped_spans}, span -> {output_struct})")
    )


def _score_spans(spans: list[dict], formats: Sequence[CredentialFormat]) -> list[dict]:
    """Annotate one document's spans with their best-matching format and score, and return them sorted by start."""
    for span in spans:
        scores = ((fmt.label, fmt.score(span["value"])) for fmt in formats)
        span["format"], span["score"] = max(
            scores, key=itemgetter(1), default=(None, 0.0)
        )
    return sorted(spans, key=itemgetter("start"))
