import math
from collections import Counter, defaultdict

import pytest

from duebook.llm import queries
from duebook.llm.mixing import MixConfig, mix_sources, plan_mix
from duebook.operators import joins
from tests.helpers import (
    get_data_dir,
    get_physical_plan,
    settings,
    collect_sorted_tuples,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    read_sample_rows,
)


def reference_mix_targets(rows: list[tuple[str | None, str | None]]) -> dict:
    """Compute default mix targets for (text, source) rows, iteratively redistributing capped sources' excess."""
    word_counts = Counter()
    for text, source in rows:
        word_counts[source] += len((text or "").encode().split())
    sorted_sources = sorted(word_counts, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, budget = {}, 1.5 * word_counts.total()
    while capped_sources := [
        source
        for source in weights
        if budget * weights[source] / sum(weights.values()) > 2 * word_counts[source]
    ]:
        for source in capped_sources:
            targets[source] = 2 * word_counts[source]
            budget -= targets[source]
            del weights[source]
    return targets | {
        source: budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }


def test_excess_budget_is_fully_redistributed(spark):
    rows = [
        (1, "w " * 10, None, "B"),
        (2, "w " * 30, None, "a"),
        (3, "w " * 100, None, "é"),
        (4, "w " * 60),
    ]
    plan = plan_mix(documents(spark, rows), queries.MIX_CONFIG)
    assert collect_sorted_tuples(plan, "source_size", "target") == [
        (10, 20),
        (30, 60),
        (60, 120),
        (100, 100),
    ]


def test_samples_by_weight_and_excludes_unlisted_sources(spark):
    docs = documents(
        spark,
        [
            (n, "a b c", None, ("web", "books", None, "spam")[n % 4])
            for n in range(8000)
        ],
    )
    copy_counts = Counter(
        collect_sorted_tuples(
            mix_sources(docs, MixConfig({"web": 1, "books": 6, None: 3})),
            "source",
            "doc_id",
        )
    )
    for source, rate in (("web", 0.4), ("books", 2.4), (None, 1.2), ("spam", 0)):
        copies = [
            count
            for (doc_source, _), count in copy_counts.items()
            if doc_source == source
        ]
        assert sum(copies) / 2000 == pytest.approx(rate, abs=0.04)
        assert set(copies) <= {math.floor(rate), math.ceil(rate)}


def test_sampling_edge_case_rows_is_deterministic_and_preserves_columns(
    spark, monkeypatch
):
    docs = create_edge_case_documents(spark)
    plan = plan_mix(docs, queries.MIX_CONFIG).collect()
    assert len(plan) == len(EDGE_CASE_ROWS)
    assert {doc.row.source: doc.target for doc in plan} == pytest.approx(
        reference_mix_targets([row[1::2] for row in EDGE_CASE_ROWS])
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        mixed_df = mix_sources(docs.repartition(5), queries.MIX_CONFIG)
        assert mixed_df.columns == docs.columns
        assert Counter(mixed_df.collect()) == Counter(
            doc.row for doc in plan for _ in range(doc.copies)
        )


def test_targets_are_capped_at_max_repeats(spark):
    docs = documents(spark, [(1, "a b", None, "x"), (2, "c", None, "y")])
    assert collect_sorted_tuples(
        plan_mix(docs, MixConfig([1], total_share=9, max_repeats=3)), "target", "copies"
    ) == [(3, 3), (6, 3)]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input_returns_no_rows(spark, rows):
    assert mix_sources(documents(spark, rows), queries.MIX_CONFIG).collect() == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixConfig({"web": -1})


def test_query_approximates_targets_without_shuffling_documents(spark):
    rows = read_sample_rows("documents", "doc_id", "text", "source")
    source_by_doc_id = {row[0]: row[2] for row in rows}
    targets = reference_mix_targets([row[1:] for row in rows])
    result = queries.source_mix(spark, get_data_dir("sf0.01"))
    docs_by_source = defaultdict(list)
    for doc in result.collect():
        docs_by_source[source_by_doc_id[doc.doc_id]].append(doc)
    for source, docs in docs_by_source.items():
        assert all(
            doc.target == pytest.approx(targets[source]) and doc.taken <= 2 * doc.size
            for doc in docs
        )
        assert abs(sum(doc.taken for doc in docs) - targets[source]) <= 2 * math.hypot(
            *(doc.size for doc in docs)
        )
    assert "Exchange hashpartitioning" not in get_physical_plan(result)
