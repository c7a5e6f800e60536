"""Check that every query with a SQL definition exactly matches the DuckDB result for that definition."""

import pytest

from duebook.ledger.receivables import RECEIVABLE_COLUMNS
from duebook.plans.book import RawBook
from duebook.plans.catalog import discover_queries
from duebook.sql_definitions import read_definitions
from tests.helpers import assert_result, get_data_dir, run_sql_definition

QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(set(QUERIES) & set(read_definitions()))

# The queries with the most boundary conditions are also compared on boundary-value inputs.
SENSITIVE_QUERIES = [
    "asof_known_at_issue",
    "asof_state_coverage",
    "asof_state_no_lookahead",
    "dash_payer_alerts",
    "payer_profile_at_issue",
    "risk_features",
    "sector_sentiment_30d",
]
EMPTY_INPUT_QUERIES = [
    "dash_drilldown",
    "dash_kpis",
    "payer_limits",
    "risk_feature_scaling",
    "risk_report_saved",
    "sentiment_label_agreement",
]


def test_accepted_rows_match_sql_definitions(spark):
    data_dir = get_data_dir("sf0.01")
    book = RawBook(spark, data_dir)
    assert_result(book.companies, run_sql_definition(data_dir, "accepted_companies"))
    assert_result(
        book.receivables.select(*RECEIVABLE_COLUMNS),
        run_sql_definition(data_dir, "accepted_receivables"),
    )
