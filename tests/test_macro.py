from datetime import date, datetime

from duebook import tables
from duebook.macro.indicators import (
    aggregate_monthly_selic,
    parse_responses,
    get_indicators_by_run,
)
from duebook.macro.lookups import (
    build_indicator_timeline,
    with_indicators,
    with_rates_known_at_issue,
)
from duebook.macro.responses import parse_bank_series
from duebook.operators.small import create_local_df
from tests.helpers import create_raw_df, collect_sorted_tuples
from tests.samples import make_bank_response

JANUARY, APRIL, JULY = (datetime(2025, month, 10) for month in (1, 4, 7))
SELIC, DOLAR, RETAIL = 11, 3698, 8880


def responses(spark, *rows):
    return create_raw_df(spark, "macro_responses", rows)


def test_rejects_response_with_any_invalid_observation_except_unparseable_selic_date(
    spark,
):
    valid_observation = ("01/01/2025", "1")
    responses_df = responses(
        spark,
        make_bank_response(
            1,
            JANUARY,
            SELIC,
            ("31/02/2025", "9"),
            valid_observation,
            valid_observation,
            ("15/04/2025", "2"),
        ),
        make_bank_response(2, JANUARY, SELIC, valid_observation, ("", "1,5")),
        make_bank_response(3, JANUARY, DOLAR, valid_observation, ("1/2/2025", "1")),
        make_bank_response(4, JANUARY, DOLAR, valid_observation, ("01/02/2025", None)),
        make_bank_response(5, JANUARY, 999, valid_observation),
        make_bank_response(6, JANUARY, DOLAR, valid_observation, ("01/02/2025", 1.5)),
        make_bank_response(7, JANUARY, SELIC, valid_observation, (20250201, "1")),
    )
    series_df = parse_bank_series(responses_df)
    assert collect_sorted_tuples(series_df, "response_id", "pos") == [
        (1, 1),
        (1, 2),
        (1, 3),
    ]
    monthly_rates = collect_sorted_tuples(
        aggregate_monthly_selic(series_df),
        "month(month_start)",
        "observations",
        "mean_rate",
    )
    assert monthly_rates == [(1, 2, 1.0), (2, 0, None), (3, 0, None), (4, 1, 2.0)]


def test_indicator_fallbacks_with_and_without_lookahead(spark):
    march, may = date(2025, 3, 1), date(2025, 5, 1)
    indicator_rows = [
        ("SP", march, "IND_AGRO", 1),
        ("SP", march, "IND_AGRO", 2),
        ("BA", may, "IND_AGRO", 9),
        ("BR", march, "IND_INDUSTRIA", 7),
    ]
    indicators_df = create_local_df(
        spark, [(0, *row) for row in indicator_rows], tables.INDICATORS.schema
    )
    lookup_keys = [("BA", march), ("SP", date(2025, 2, 28)), ("SP", march)]
    due_dates_df = create_local_df(
        spark, lookup_keys, "sg_uf string, dt_vencimento date"
    )
    expected_by_lookahead = {
        True: [(4.0, 7.0), (4.0, None), (2.0, 7.0)],
        False: [(1.5, 7.0), (None, None), (2.0, 7.0)],
    }
    for lookahead, expected in expected_by_lookahead.items():
        enriched_df = with_indicators(
            due_dates_df, build_indicator_timeline(indicators_df, lookahead)
        )
        assert [
            row[2:]
            for row in collect_sorted_tuples(
                enriched_df, "sg_uf", "dt_vencimento", "var_agro", "var_industria"
            )
        ] == expected


def test_run_takes_effect_next_day_and_supersedes_earlier_runs(spark):
    responses_df = responses(
        spark,
        make_bank_response(1, JANUARY, DOLAR, ("01/01/2025", "5")),
        make_bank_response(2, APRIL, DOLAR, ("01/05/2025", "6")),
    )
    expected = {(1, 10): None, (1, 11): 5, (4, 10): 5, (4, 11): None, (5, 1): 6}
    issue_dates_df = create_local_df(
        spark, [[date(2025, *month_day)] for month_day in expected], "dt_emissao date"
    )
    enriched_df = with_rates_known_at_issue(
        issue_dates_df, get_indicators_by_run(parse_responses(responses_df))
    )
    assert [
        rate
        for _, rate in collect_sorted_tuples(enriched_df, "dt_emissao", "tax_dolar")
    ] == list(expected.values())
