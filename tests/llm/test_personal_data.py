"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re
from collections import Counter

from duebook.llm import queries
from duebook.llm.personal_data import CORE_RECOGNIZERS, find_pii
from duebook.llm.spans import redact
from tests.helpers import get_data_dir, get_physical_plan, collect_sorted_tuples
from tests.llm.corpus import documents, create_edge_case_documents, read_sample_rows


def digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def is_valid_card_number(text: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits(text)))
    )
    return 16 <= len(digits(text)) <= 19 and luhn_sum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_valid_card_number),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 8 <= len(digits(text)) <= 15),
}


def reference_spans(text: str | None) -> list[tuple]:
    matches = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]


def collect_spans(spark, texts: list[str], **options) -> list[list]:
    result = find_pii(documents(spark, enumerate(texts)), **options)
    return [row.spans for row in result.sort("doc_id").collect()]


def test_core_recognizers_match_reference_regexes_on_fuzzed_text(spark):
    rng = random.Random(3)
    parts = [
        *"@@...-- +_(é😀\n٣",
        "a",
        "b.c",
        "1",
        "25",
        "255",
        "256",
        "007",
        "1.2",
        "+55 11",
        "4111 1111 1111 1111",
    ]
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(3000)]
    expected = list(map(reference_spans, texts))
    assert [
        [span[:3] for span in spans]
        for spans in collect_spans(spark, texts, recognizers=CORE_RECOGNIZERS)
    ] == expected
    assert {kind for spans in expected for kind, *_ in spans} == set(REFERENCE_PATTERNS)


def test_validates_checksums_and_scores_by_context(spark):
    cases = {
        "4111 1111 1111 1111": [("card", 0.8)],
        "Visa 4111-1111-1111-1111": [("card", 1.0)],
        "order 4111111111111111": [("card", 0.55)],
        "card 4111 1111 1111 1112": [],
        "version 1.2.3.4": [("ip", 0.5)],
        "GB82 WEST 1234 5698 7654 32 now": [("iban", 0.85)],
        "IBAN GB83WEST12345698765432": [],
        "529.982.247-25": [("cpf", 0.7)],
        "CPF 529.982.247-26 or 111.111.111-11": [],
        "11.222.333/0001-81": [("cnpj", 0.7)],
        "11.222.333/0001-82": [],
        "CARTÃO 378282246310005": [("short_card", 0.65)],
        "discard 378282246310005": [],
        "card for order 378282246310005": [],
        "078-05-1120 is the SSN": [("ssn", 0.65)],
        "ssn" + " " * 50 + "078-05-1120": [],
        "tel: (11) 91234-5678": [("local_phone", 0.65)],
        "call +1 (743) 555-3824": [("phone", 1.0)],
    }
    actual = collect_spans(spark, list(cases))
    assert {
        text: [(span.kind, span.score) for span in spans]
        for text, spans in zip(cases, actual)
    } == cases


def test_spans_exclude_trailing_text(spark):
    cases = {
        "IBAN BE68 5390 0754 7034 BIC GKCCBEBB": "IBAN [IBAN] BIC GKCCBEBB",
        "pay ES91 2100 0418 4502 0005 1332 100 EUR": "pay [IBAN] 100 EUR",
        "NO93 8601 1117 947 BE68 5390 0754 7034": "[IBAN] [IBAN]",
        "iban: de89370400440532013000.": "iban: [IBAN].",
        "card 4111 1111 1111 1111 12/27": "card [RUN_ON_CARD] 12/27",
        "cpf 52998224725, cnpj 11222333000181": "cpf [BARE_CPF], cnpj [BARE_CNPJ]",
        "host 2001:db8:85a3::8a2e:370:7334: down": "host [IPV6]: down",
        "IPv6 2001:db8:0:0:0:0:2:1": "IPv6 [IPV6]",
    }
    negative_cases = [
        "52998224725",
        "cpf 52998224726",
        "card 4111 1111 1111 1112 13/27",
        "login 12:30:45",
        "host add::face",
    ]
    cases |= dict(zip(negative_cases, negative_cases))
    redacted = redact(find_pii(documents(spark, enumerate(cases))))
    assert collect_sorted_tuples(redacted, "doc_id", "text") == list(
        enumerate(cases.values())
    )


def test_scans_long_repetitive_text_without_truncation(spark):
    prefixes = [
        "a" * 10**6,
        "7" * 10**6,
        "1 " * 10**6,
        "+1" + "(" * 10**6,
        "999." * 10**5,
        "@" * 10**6,
    ]
    actual = collect_spans(
        spark, [f"{prefix}\nx@y.z" for prefix in prefixes] + ["x@y" + ".z" * 10**5]
    )
    expected = [
        [("email", len(prefix) + 1, len(prefix) + 6)] for prefix in prefixes
    ] + [[("email", 0, 200_003)]]
    assert [[span[:3] for span in spans] for spans in actual] == expected


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    docs = documents(
        spark, enumerate(["😀 1.2.3.4@x.org, or 10.0.0.1.", None, "", "clean"])
    )
    assert collect_sorted_tuples(redact(find_pii(docs)), "doc_id", "text") == list(
        enumerate(["😀 [EMAIL], or [IP].", None, "", "clean"])
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = create_edge_case_documents(spark)
    result = find_pii(docs)
    assert result.filter("size(spans) <=> 0").count() == docs.count()
    assert Counter(result.drop("spans").collect()) == Counter(
        docs.drop("spans").collect()
    )
    assert find_pii(documents(spark, [])).collect() == []


def test_query_matches_reference_regexes_in_single_pass(spark):
    expected = []
    for doc_id, text in sorted(read_sample_rows("documents", "doc_id", "text")):
        spans = reference_spans(text)
        serialized_spans, counts = ",".join(
            "{}:{}:{}".format(*span) for span in spans
        ), Counter(kind for kind, *_ in spans)
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append(
            (
                doc_id,
                *(counts[kind] for kind in REFERENCE_PATTERNS),
                digest,
                serialized_spans,
            )
        )
    result = queries.personal_data(spark, get_data_dir("sf0.01"))
    assert collect_sorted_tuples(result) == expected
    assert get_physical_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result)
