"""Tests for URL classification and filtering. All URLs are synthetic."""

import math
import random
import re
from collections import Counter

import pytest

from duebook.llm import queries
from duebook.llm.boosting import BoostingParams, fit_boosted_trees
from duebook.llm.urls import (
    LEXICAL_FEATURES,
    filter_allowed_pages,
    classify_urls,
    label_urls,
    train_url_classifier,
)
from duebook.operators.small import create_local_df
from tests.helpers import get_data_dir, get_physical_plan, collect_sorted_tuples
from tests.llm.corpus import generate_text, read_sample_rows, add_conflicting_columns


def pages(spark, urls):
    return add_conflicting_columns(
        create_local_df(
            spark, [(None, url) for url in urls], "page_id long, url string"
        )
    )


def generate_labelled_url(seed: int) -> tuple[str, bool]:
    rng, (name, page) = random.Random(seed), generate_text(2, seed).split()
    benign_url = (
        f"https://{name}.{rng.choice(['com', 'org'])}/{page}/{rng.randrange(999)}"
    )
    suspicious_urls = [
        f"http://{rng.getrandbits(60):x}.com/{page}",
        f"https://{name}.xyz/{page}/1",
        f"{benign_url}?a=1&b=2&c=3&d",
    ]
    return (
        (rng.choice(suspicious_urls), True)
        if seed % 3 == 0
        else (benign_url + rng.choice(["", "?page=2"]), False)
    )


def test_computes_lexical_features(spark):
    url, host = "http://a-1.b.org/x//y/?p=1&q#z?r&s", "a-1.b.org"
    url_parts_df = create_local_df(
        spark,
        [(url, host, "/x//y/"), ("", "", "")],
        "url string, host string, path string",
    )
    entropies = [
        -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values())
        for text in (url, host)
    ]
    empty_features, features = collect_sorted_tuples(
        url_parts_df, *LEXICAL_FEATURES.values()
    )
    assert features == pytest.approx(
        (34, 9, 2, 3, 1, 2 / 34, 1 / 9, *entropies, 2, 3)
    ) and not any(empty_features)


def test_single_stump_leaf_values_match_newton_step(spark):
    train_df = spark.range(8).selectExpr("double(id DIV 4) AS x", "id >= 4 AS label")
    (tree,) = fit_boosted_trees(
        train_df, ["x"], "label", BoostingParams(trees=1, depth=1, learning_rate=1)
    ).trees
    assert tree.splits == {1: ("x", 0.0)} and tree.values == pytest.approx(
        {2: -2 / (1 + 1), 3: 2 / (1 + 1)}
    )


def test_boosting_outperforms_single_tree_and_is_independent_of_partitioning(spark):
    grid_df = spark.range(900).selectExpr(
        "double(id % 30) AS x", "double(id DIV 30) AS y", "x + y > 29 AS label"
    )
    single_tree_model, boosted_model, repartitioned_model = (
        fit_boosted_trees(
            grid_df.repartition(num_partitions),
            ["x", "y"],
            "label",
            BoostingParams(num_trees, depth=2),
        )
        for num_trees, num_partitions in ((1, 1), (8, 1), (8, 5))
    )
    error_counts = [
        grid_df.where(f"({model.probability()} > 0.5) <> label").count()
        for model in (single_tree_model, boosted_model)
    ]
    assert (
        error_counts[1] < error_counts[0] / 2 and boosted_model == repartitioned_model
    )


def test_classifies_held_out_urls_by_structure(spark):
    edge_cases = [
        (None, True),
        ("http://a.com/", None),
        *[generate_labelled_url(1)] * 500,
    ]
    labelled_df = create_local_df(
        spark,
        [*map(generate_labelled_url, range(1500)), *edge_cases],
        "url string, blocked boolean",
    )
    classifier = train_url_classifier(labelled_df, max_examples=1000)
    held_out = dict(map(generate_labelled_url, range(5000, 5500)))
    pages_df = pages(spark, held_out)
    allowed_df = filter_allowed_pages(pages_df, [], classifier)
    assert allowed_df.columns == pages_df.columns
    misclassified = {row.url for row in allowed_df.collect()} ^ {
        url for url, blocked in held_out.items() if not blocked
    }
    assert len(misclassified) < 0.03 * len(held_out)


def test_applies_longest_matching_rule_and_handles_edge_case_urls(spark):
    long_path = "/" + "x" * 200_000
    cases = {
        "HTTP://WWW.Example.NET/en/A?b#c": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "x://net/": ("net", "/", "net/", "block"),
        "http://a.net?/x": ("a.net", "", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "http://example.com/de/\n?u=ftp://org/fr/": (
            "example.com",
            "/de/\n",
            "example.com/de/",
            "block",
        ),
        "?://É.ORG/fr/#/": ("É.org", "/fr/", "org/fr/", "allow"),
        f"http://a.net{long_path}": ("a.net", long_path, "net/", "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    untrained_classifier = train_url_classifier(
        label_urls(pages(spark, []), queries.URL_RULES)
    )
    pages_df = pages(spark, [*cases, *cases])
    actual = collect_sorted_tuples(
        classify_urls(pages_df, queries.URL_RULES, untrained_classifier),
        "row.url",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert Counter(actual) == {(url, *expected): 2 for url, expected in cases.items()}
    trained_classifier = train_url_classifier(
        label_urls(pages_df, queries.URL_RULES), boosting=BoostingParams(trees=1)
    )
    assert classify_urls(pages_df, [], trained_classifier).where(
        "score BETWEEN 0 AND 1"
    ).count() == 2 * len(cases)
    assert (
        classify_urls(pages(spark, []), queries.URL_RULES, trained_classifier).collect()
        == []
    )


def test_query_classifies_all_pages_without_python_udfs_or_shuffle(spark):
    verdicts_df = queries.url_verdicts(spark, get_data_dir("sf0.1"))
    rows = verdicts_df.collect()
    assert sorted(row[:1] for row in rows) == sorted(
        read_sample_rows("pages", "page_id", scale="sf0.1")
    )
    model_verdict_counts = Counter(row.verdict for row in rows if row.rule is None)
    assert model_verdict_counts["allow"] > 5 * model_verdict_counts["block"] > 0
    assert not re.search(
        "Python|Arrow|Pandas|Exchange hashpartitioning", get_physical_plan(verdicts_df)
    )


def test_suffix_extraction_ignores_userinfo_and_port_and_handles_second_level_domains(
    spark,
):
    hosts_by_suffix = {
        "com": ["a.com", "a.com:8080", "a.com.", "ann:x.y@a.com"],
        "com.br": ["a.com.br", "b.a.COM.BR:443", "com.br"],
        "gov.br": ["a.gov.br", "b.gov.br"],
        "br": ["telecom.br"],
    }
    rows = [
        (f"https://{host}/", False)
        for hosts in hosts_by_suffix.values()
        for host in hosts
    ]
    classifier = train_url_classifier(
        create_local_df(spark, rows, "url string, blocked boolean")
    )
    assert collect_sorted_tuples(classifier.suffixes, "suffix_share") == [
        (0.1,),
        (0.2,),
        (0.3,),
        (0.4,),
    ]
