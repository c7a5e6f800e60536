import hashlib
from collections import Counter
from functools import reduce

import duckdb
import pytest

from duebook.llm import queries
from duebook.llm.digest_runs import MergeTrees
from duebook.llm.exact_dedup import drop_duplicates, find_duplicate_groups
from duebook.operators import joins
from duebook.sql_definitions import read_definitions
from tests.helpers import (
    assert_same_rows,
    get_data_dir,
    settings,
    collect_sorted_tuples,
)
from tests.llm.corpus import documents, create_edge_case_documents, generate_text

DEDUP_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def run_reference_dedup(docs) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.register("documents", docs.select("doc_id", "text").toArrow())
        return connection.sql(read_definitions()["exact_duplicates"]).fetchall()


@pytest.mark.parametrize(
    "trees", [MergeTrees(2, 4), MergeTrees(5, 2), MergeTrees(7, 1)]
)
def test_merge_trees_route_each_digest_to_one_root_without_skew(trees):
    root_counts = Counter()
    for digest in (hashlib.sha256(str(n).encode()).digest() for n in range(2000)):
        (root,) = {
            reduce(
                lambda node, round_no: trees.parent(node, round_no, digest),
                range(trees.rounds),
                leaf,
            )
            for leaf in range(trees.nodes)
        }
        root_counts[root] += 1
    assert (
        len(root_counts) == trees.nodes
        and max(root_counts.values()) < 1.5 * 2000 / trees.nodes
    )


@pytest.mark.parametrize(
    "digest", ["unhex(sha2(text, 256))", "unhex(left(md5(text), 2))"]
)
def test_handles_hot_key_and_hash_collisions_across_nodes(spark, digest):
    docs = documents(
        spark,
        [(n * 7919 % 3001, generate_text(4, n % 3 and n % 1100)) for n in range(3000)],
        partitions=11,
    )
    result = find_duplicate_groups(docs, node_bytes=30_000, digest=digest)
    assert_same_rows(
        collect_sorted_tuples(result, *DEDUP_COLUMNS),
        [row[:4] for row in run_reference_dedup(docs)],
    )


@pytest.mark.parametrize("max_broadcast_rows", [-1, 1000])
def test_handles_edge_case_rows(spark, monkeypatch, max_broadcast_rows):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    docs = create_edge_case_documents(spark)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(
            collect_sorted_tuples(
                find_duplicate_groups(docs), *DEDUP_COLUMNS, "lower(hex(digest))"
            ),
            run_reference_dedup(docs),
        )
        deduped_df = drop_duplicates(docs)
        assert deduped_df.columns == docs.columns
        assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
            [-3, 5, None, 7, 9, 2**62, 11, 12, 13, 14]
        )


def test_normalization_only_collapses_ascii_whitespace(spark):
    texts = [
        "a b",
        "a \t\r\n b",
        "a\x0bb",
        " a b",
        "\n\na b",
        "a\u00a0b",
        "A b",
        "a b ",
    ]
    actual = collect_sorted_tuples(
        find_duplicate_groups(documents(spark, enumerate(texts))), "doc_id", "keep_id"
    )
    assert actual == list(enumerate([0, 0, 0, 3, 3, 5, 6, 7]))


def test_handles_empty_input(spark):
    assert drop_duplicates(documents(spark, [])).collect() == []


def test_query_matches_sql_definition(spark):
    data_dir = get_data_dir("sf0.01")
    expected = run_reference_dedup(queries.read_table(spark, data_dir, "documents"))
    assert_same_rows(queries.exact_duplicates(spark, data_dir).collect(), expected)
