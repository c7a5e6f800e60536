"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from duebook import tables
from duebook.plans.book import RawBook
from duebook.plans.catalog import discover_queries
from duebook.reporting.queries import dash_trend_terms
from duebook.segments.queries import payer_profile_at_issue
from duebook.streaming.receivables import read_existing_scores
from tests.helpers import get_data_dir, get_physical_plan, settings


@pytest.fixture(scope="module")
def folder():
    return get_data_dir("sf0.001")


@pytest.mark.parametrize(
    "name",
    [
        "asof_known_at_issue",
        "asof_state_coverage",
        "dash_payer_alerts",
        "market_mood",
        "search_dates_free_text",
    ],
)
def test_range_lookups_use_equi_joins_without_python_udfs(spark, folder, name):
    plan = get_physical_plan(discover_queries()[name](spark, folder))
    assert not re.search("CartesianProduct|NestedLoop|Python|Arrow|Pandas", plan)


def test_scoring_scans_and_shuffles_receivables_once(spark, folder):
    plan = get_physical_plan(RawBook(spark, folder).scored)
    assert plan.count("FileScan parquet [id_boleto") == 1
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\([^)]*(id_boleto|id_pagador|dt_vencimento)",
                plan,
            )
        )
        == 1
    )


def test_payer_history_reuses_receivables_exchange(spark, folder):
    profiles_df = payer_profile_at_issue(spark, folder)
    profiles_df.collect()
    assert get_physical_plan(profiles_df).count("FileScan parquet [id_boleto") == 1


def test_top_terms_apply_group_limit_before_shuffle(spark, folder):
    plan = get_physical_plan(dash_trend_terms(spark, folder))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_read_existing_scores_pushes_down_batch_id_range(spark, warehouse):
    warehouse.table(tables.VERSION_SCORES).empty_draft().publish()
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            read_existing_scores(warehouse, spark.range(70, 80).toDF("update_id"))
        )
    assert "GreaterThanOrEqual(update_id,70), LessThanOrEqual(update_id,79)" in plan
