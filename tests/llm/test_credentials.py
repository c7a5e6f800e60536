"""Tests for credential detection. All credentials are randomly generated or fake."""

import hashlib
import random
import re
import string
from collections import Counter

import pytest

from duebook.llm import queries
from duebook.llm.automata import infer_automaton
from duebook.llm.credentials import (
    label_credentials_by_rule,
    find_secrets,
    infer_formats,
    infer_published_formats,
)
from duebook.llm.token_shapes import TOKEN_SHAPES, generate_examples
from duebook.operators.small import create_local_df
from tests.helpers import get_data_dir, get_physical_plan, collect_sorted_tuples
from tests.llm.corpus import (
    documents,
    create_edge_case_documents,
    generate_text,
    read_sample_rows,
)

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}
CREDENTIAL_SPECS = {
    "service": ("demo_", string.ascii_letters + string.digits, 30),
    "account": ("ZKEY", string.ascii_uppercase + string.digits, 24),
    "session": ("", "0123456789ABCDEF", 32),
}


def reference_spans(text: str | None) -> list[tuple]:
    matches = (
        (kind, m, min_length)
        for kind, (pattern, min_length) in REFERENCE_PATTERNS.items()
        for m in re.finditer(pattern, text or "")
    )
    return sorted(
        (
            (kind, *m.span())
            for kind, m, min_length in matches
            if len(m[1]) >= min_length
        ),
        key=lambda span: span[1],
    )


def generate_fake_credential(label: str, seed: int) -> str:
    prefix, alphabet, length = CREDENTIAL_SPECS[label]
    return prefix + "".join(random.Random(seed).choices(alphabet, k=length)) + "7"


def collect_spans(spark, texts: list[str], formats: list) -> list[list[tuple]]:
    result = find_secrets(documents(spark, enumerate(texts)), formats).sort("doc_id")
    return [[span[:3] for span in row.spans] for row in result.collect()]


@pytest.fixture(scope="module")
def formats(spark) -> list:
    rows = [
        (label, generate_fake_credential(label, seed))
        for label in CREDENTIAL_SPECS
        for seed in range(150)
    ]
    edge_case_rows = [
        (None, generate_fake_credential("session", 1)),
        ("session", None),
        ("word", "swordfish"),
        *rows[:5] * 100,
    ]
    return infer_formats(
        create_local_df(spark, rows + edge_case_rows, "label string, value string")
    )


def test_state_merging_recovers_cycle_in_known_language():
    rng = random.Random(1)
    examples = ["x" + "ab" * int(rng.expovariate(0.7)) for _ in range(3000)]
    automaton = infer_automaton(examples)
    assert len(automaton.moves) == 3
    assert (
        automaton.bits_per_symbol("x" + "ab" * 200)
        < 0.6
        < 2
        < automaton.bits_per_symbol("xbaba")
    )
    assert automaton == infer_automaton(reversed(examples))


def test_transition_probabilities_sum_to_one():
    automaton = infer_automaton(
        generate_fake_credential("service", seed) for seed in range(50)
    )
    for transitions, unseen_bits in zip(automaton.moves, automaton.unseen_bits):
        assert sum(2**-bits for bits, _ in transitions.values()) + (
            96 - len(transitions)
        ) * 2**-unseen_bits == pytest.approx(1)


def test_inferred_formats_detect_held_out_credentials(spark, formats):
    assert [inferred.label for inferred in formats] == sorted(CREDENTIAL_SPECS)
    cases = [
        (label, generate_fake_credential(label, seed))
        for label in CREDENTIAL_SPECS
        for seed in range(1000, 1100)
    ]
    actual = collect_spans(
        spark, [f"é {value}. {generate_text(5, 1)}" for _, value in cases], formats
    )
    assert actual == [[(f"like_{label}", 2, 2 + len(value))] for label, value in cases]


def test_ignores_long_non_credential_tokens(spark, formats):
    texts = [
        "Donaudampfschifffahrtsgesellschaft and 4111111111111111111",
        "reports/2024/summary_final_v2.pdf python3.11-site-packages",
        "123e4567-e89b-12d3-a456-426614174000",
        generate_fake_credential("service", 5000).removeprefix("demo_"),
    ]
    assert collect_spans(spark, texts, formats) == [[]] * len(texts)


def test_detects_published_formats_without_corpus_examples(spark):
    cases = [
        (label, value)
        for label, shape in TOKEN_SHAPES.items()
        for value in generate_examples(shape, 100, seed=7)
    ]
    actual = collect_spans(
        spark, [f"use {value} here" for _, value in cases], infer_published_formats()
    )
    kinds_per_doc = [[kind for kind, *_ in spans] for spans in actual]
    true_positives = Counter(
        label
        for (label, _), kinds in zip(cases, kinds_per_doc)
        if kinds == [f"like_{label}"]
    )
    assert min(true_positives[label] for label in TOKEN_SHAPES) >= 90


def test_ignores_known_prefix_with_wrong_length(spark):
    oversized_tokens = generate_examples("ghp_{base62:5000}", 1)
    texts = [
        "npm_config_cache2",
        "npm_package_version2",
        "SG.Report-2024-final",
        "ghp_yourtokenhere123",
        *oversized_tokens,
    ]
    assert collect_spans(spark, texts, infer_published_formats()) == [[]] * len(texts)


def test_rules_match_reference_regexes_on_fuzzed_text(spark):
    rng = random.Random(4)
    parts = [
        *"=: \"'-é😀\n",
        "token",
        "API_key",
        "ſecret",
        "PassWd",
        "AKIA",
        "0123456789",
        "abcdef",
        "ABCDEFGH",
        "x",
    ]
    texts = ["".join(rng.choices(parts, k=50)) for _ in range(3000)] + [
        "token=token: abcdefgh"
    ]
    expected = list(map(reference_spans, texts))
    assert collect_spans(spark, texts, []) == expected
    assert {kind for spans in expected for kind, *_ in spans} == set(REFERENCE_PATTERNS)


def test_formats_inferred_from_rule_matches_detect_bare_credentials(spark):
    texts = [
        f"token = '{generate_fake_credential('service', seed)}'" for seed in range(40)
    ] + [f"use {generate_fake_credential('service', 99)}"]
    actual = collect_spans(
        spark,
        texts,
        infer_formats(label_credentials_by_rule(documents(spark, enumerate(texts)))),
    )
    assert actual == [[("assign", 0, 45)]] * 40 + [[("like_assign", 4, 40)]]


def test_handles_very_long_tokens_and_many_matches(spark, formats):
    many_credentials = " ".join(
        generate_fake_credential("session", seed) for seed in range(20_000)
    )
    actual = collect_spans(
        spark, ["a1" * 10**5, "x" + "-" * 10**6 + " 1a", many_credentials], formats
    )
    assert actual[:2] == [[("hex", 0, 200_000)], []] and len(actual[2]) == 20_000


def test_handles_edge_case_rows_and_empty_input(spark, formats):
    docs = create_edge_case_documents(spark)
    empty_df = documents(spark, [])
    assert (
        infer_formats(label_credentials_by_rule(docs))
        == infer_formats(label_credentials_by_rule(empty_df))
        == []
    )
    result = find_secrets(docs, formats)
    assert result.filter("size(spans) <=> 0").count() == docs.count()
    assert Counter(result.drop("spans").collect()) == Counter(
        docs.drop("spans").collect()
    )
    assert find_secrets(empty_df, formats).collect() == []


def test_query_matches_reference_regexes(spark):
    expected = []
    for doc_id, text in sorted(read_sample_rows("documents", "doc_id", "text")):
        spans = reference_spans(text)
        serialized_spans, counts = ",".join(
            "{}:{}:{}".format(*span) for span in spans
        ), Counter(kind for kind, *_ in spans)
        expected.append(
            (
                doc_id,
                *(counts[kind] for kind in REFERENCE_PATTERNS),
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
            )
        )
    result = queries.secret_scan(spark, get_data_dir("sf0.01"))
    assert collect_sorted_tuples(result.drop("spans")) == expected
    assert get_physical_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result)
