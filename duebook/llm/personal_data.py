"""PII detection: match candidate spans by regex, validate them by checksum, and adjust scores by context words."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from duebook.functions.sql import literal, full_match
from duebook.llm.checksums import (
    extract_digits,
    passes_luhn,
    passes_mod_11,
    passes_mod_97,
)
from duebook.llm.spans import (
    SpanPattern,
    case_by_kind,
    filter_valid_spans,
    find_candidate_spans,
)

CONTEXT_BONUS = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.25

# Words suggesting that a nearby number identifies an item rather than a person.
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "dummy",
    "invoice",
    "isbn",
    "order",
    "pedido",
    "sample",
    "serial",
    "sku",
    "tracking",
    "version",
)

_CARD_WORDS = (
    "amex",
    "card",
    "carte",
    "cartão",
    "credit",
    "debit",
    "karte",
    "mastercard",
    "tarjeta",
    "visa",
)
_PHONE_WORDS = (
    "call",
    "celular",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "telefone",
    "teléfono",
    "téléphone",
)
_HOST_WORDS = ("address", "client", "host", "ip", "login", "server")
_CPF_WORDS = ("cpf", "contribuinte", "titular")
_CNPJ_WORDS = ("cnpj", "empresa", "mei")

# Country codes by IBAN length (ISO 13616).
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
# The country-specific length is the only way to tell where an IBAN ends and the next word begins.
_IBAN = "|".join(
    rf"(?:{'|'.join(countries.split())})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{n_groups}}} ?[A-Z0-9]{{{remainder + 1}}}"
    for length, countries in _IBAN_COUNTRIES.items()
    for n_groups, remainder in [divmod(length - 5, 4)]
)
_HEXTETS = r"\p{XDigit}+(?::\p{XDigit}+)"
_IPV6 = rf"{_HEXTETS}{{7}}|(?:{_HEXTETS}*)?::{_HEXTETS}*"

_DIGITS = extract_digits("span.value")
_VALUE_WITHOUT_SPACES = "replace(span.value, ' ', '')"
_IPV4_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


@dataclass(frozen=True)
class Recognizer(SpanPattern):
    """A pattern with a base ``score`` for validated spans and the context words (``support``) that boost it."""

    score: float = 0.75
    support: Sequence[str] = ()


# (*SKIP) skips a run that failed to match; retrying from each of its characters would take quadratic time.
# These four base scores meet the default threshold even after the negative context penalty.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        score=0.9,
        support=("contact", "contato", "correo", "courriel", "email", "mail"),
    ),
    Recognizer(
        "ip",
        r"[0-9]++(*SKIP)(?:\.[0-9]++){3}",
        hint=r"\.[0-9]+\.[0-9]",
        check=f"forall(split(span.value, '[.]'), part -> {full_match('part', _IPV4_OCTET)})",
        support=_HOST_WORDS,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){15,}+",
        hint=r"[0-9][ -]?[0-9]",
        check=f"length({_DIGITS}) <= 19 AND {passes_luhn(_DIGITS)}",
        score=0.8,
        support=_CARD_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint=r"\+[0-9]",
        check=f"length({_DIGITS}) BETWEEN 8 AND 15",
        support=_PHONE_WORDS,
    ),
)

# Recognizers with a strong checksum meet the default threshold on their own; the others need a context word.
EXTRA_RECOGNIZERS = (
    Recognizer(
        "iban",
        rf"(?i)\b(?=[A-Z]{{2}}[0-9])(?:{_IBAN})\b",
        hint=r"\b[A-Za-z]{2}[0-9]{2}",
        check=passes_mod_97(_VALUE_WITHOUT_SPACES),
        score=0.85,
        support=(
            "account",
            "banco",
            "bank",
            "compte",
            "conta",
            "cuenta",
            "iban",
            "konto",
        ),
    ),
    Recognizer(
        "cpf",
        r"(?<![0-9.])[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}\b",
        hint=r"[0-9]{3}",
        check=passes_mod_11(_DIGITS, length=11, top_weight=11),
        score=0.7,
        support=_CPF_WORDS,
    ),
    Recognizer(
        "cnpj",
        r"(?<![0-9.])[0-9]{2}\.[0-9]{3}\.[0-9]{3}/[0-9]{4}-[0-9]{2}\b",
        hint=r"[0-9]{3}",
        check=passes_mod_11(_DIGITS, length=14, top_weight=9),
        score=0.7,
        support=_CNPJ_WORDS,
    ),
    Recognizer(
        "bare_cpf",
        r"\b[0-9]{11}\b",
        hint=r"[0-9]{11}",
        check=passes_mod_11("span.value", length=11, top_weight=11),
        score=0.3,
        support=_CPF_WORDS,
    ),
    Recognizer(
        "bare_cnpj",
        r"\b[0-9]{14}\b",
        hint=r"[0-9]{11}",
        check=passes_mod_11("span.value", length=14, top_weight=9),
        score=0.3,
        support=_CNPJ_WORDS,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?!:?\w)",
        hint=r":[0-9A-Fa-f]{0,4}:",
        check=f"span.value RLIKE '[0-9]' AND {full_match('span.value', _IPV6)}",
        score=0.4,
        support=(*_HOST_WORDS, "ipv6"),
    ),
    # A card number directly followed by its expiry date or security code.
    Recognizer(
        "run_on_card",
        r"(?<![0-9][ -]?)[0-9]{4}(?:[ -]?[0-9]{4}){3}(?= [0-9])",
        hint=r"[0-9]{4} [0-9]",
        check=passes_luhn(_DIGITS),
        score=0.3,
        support=_CARD_WORDS,
    ),
    Recognizer(
        "short_card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        hint=r"[0-9][ -]?[0-9]",
        check=f"length({_DIGITS}) <= 15 AND {passes_luhn(_DIGITS)}",
        score=0.3,
        support=_CARD_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?!-?[0-9])",
        hint=r"[0-9]{3}",
        score=0.3,
        support=("social security", "ssn"),
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+][ .-]?|\()(?:\([0-9]{2,3}\) ?|[0-9]{2,3}[ .-])[0-9]{3,5}[ .-][0-9]{4}(?![ .-]?[0-9])",
        hint=r"[0-9]{3}",
        score=0.3,
        support=_PHONE_WORDS,
    ),
)

RECOGNIZERS = CORE_RECOGNIZERS + EXTRA_RECOGNIZERS


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = 0.5,
    context_chars: int = 40,
) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start``, ``end`` and ``score`` of each PII match in the full text.

    A candidate span that passes validation starts at its recognizer's base score. A supporting word within
    ``context_chars`` raises the score, and one of ``NEGATIVE_CONTEXT_WORDS`` lowers it. Spans that meet ``threshold``
    are ordered by recognizer, then by position. Use ``spans.redact`` to mask them. No shuffle is required.

    Null and empty texts have no spans, and runtime is linear in text length. Spans of different kinds may
    overlap or coincide. Rows are processed independently, so duplicate rows and null ids are kept, and empty
    input gives empty output. Other columns pass through, but an existing ``spans`` column is overwritten.
    """
    score_expr = case_by_kind(
        {recognizer.kind: _score(recognizer) for recognizer in recognizers}
    )
    scored_span_expr = f"struct(span.kind AS kind, span.start AS start, span.end AS end, {score_expr} AS score)"
    spans_expr = f"transform({filter_valid_spans('spans', recognizers)}, span -> {scored_span_expr})"
    candidates_df = docs.withColumn(
        "spans", find_candidate_spans(recognizers, context_chars)
    )
    return candidates_df.withColumn(
        "spans",
        expr(
            f"filter({spans_expr}, span -> span.score >= {literal(float(threshold))})"
        ),
    )


def _score(recognizer: Recognizer) -> str:
    bonus_expr = (
        f"if({_context_contains_any(recognizer.support)}, {literal(CONTEXT_BONUS)}, 0)"
    )
    penalty_expr = f"if({_context_contains_any(NEGATIVE_CONTEXT_WORDS)}, {literal(NEGATIVE_CONTEXT_PENALTY)}, 0)"
    return f"round(greatest(0, least(1, {literal(recognizer.score)} + {bonus_expr} - {penalty_expr})), 4)"


def _context_contains_any(words: Sequence[str]) -> str:
    """Build a SQL predicate that matches any of ``words`` in the span's context as a whole word, ignoring case."""
    alternatives = "|".join(rf"\Q{word}\E" for word in words)
    whole_word_pattern = rf"(?iu)(?<!\p{{L}})(?:{alternatives})(?!\p{{L}})"
    return f"span.context RLIKE {literal(whole_word_pattern)}" if words else "false"
