"""Tests for dashboard and model metrics, using datasets small enough to verify by hand."""

import math
from datetime import date
from decimal import Decimal

import pytest

from duebook.operators import metrics
from duebook.operators.small import create_local_df
from duebook.reporting import portfolio
from duebook.reporting.arrears import roll_rates
from duebook.risk.drift import score_drift
from duebook.risk.scoring import SCORE
from tests.helpers import build_forest, collect_sorted_tuples


def create_df_from_values(spark, columns: str, *rows: str):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(f'({row})' for row in rows)} AS rows({columns})"
    )


def test_roll_rates_track_each_receivable_until_paid(spark):
    receivables_df = create_df_from_values(
        spark,
        "dt_emissao, dt_vencimento, dt_pagamento, vl_nominal",
        "DATE'2025-08-31', DATE'2025-08-31', NULL, 10.00",
        "DATE'2025-09-01', DATE'2025-09-29', DATE'2025-10-31', -4.00",
        "DATE'2025-10-01', DATE'2025-10-02', DATE'2025-10-31', 1.00",
        "DATE'2025-11-30', DATE'2026-03-01', DATE'2026-01-01', 2.00",
        "DATE'2025-12-01', DATE'2025-12-02', NULL, 3.00",
    )
    assert collect_sorted_tuples(roll_rates(receivables_df, date(2025, 12, 31))) == [
        (date(2025, 8, 31), "current", "1-30", 1, 10, 1.0),
        (date(2025, 9, 30), "1-30", "61-90", 1, 10, 0.5),
        (date(2025, 9, 30), "1-30", "paid", 1, -4, 0.5),
        (date(2025, 10, 31), "61-90", "over 90", 1, 10, 1.0),
        (date(2025, 11, 30), "current", "current", 1, 2, 1.0),
        (date(2025, 11, 30), "over 90", "over 90", 1, 10, 1.0),
    ]


def test_score_drift_handles_duplicate_bin_edges_empty_bins_and_missing_baseline(spark):
    scores_by_date = {
        "2025-06-30": ["0.1000"] * 3 + ["0.5000"],
        "2025-07-01": ["0.5000", "1.0000"],
    }
    scored_df = create_df_from_values(
        spark,
        f"dt_vencimento, {SCORE}",
        *(
            f"DATE'{day}', {s}"
            for day, scores in scores_by_date.items()
            for s in scores
        ),
    )
    psi = sum(
        (p - q) * math.log(p / q)
        for p, q in ((0.0001, 0.75), (0.5, 0.25), (0.5, 0.0001))
    )
    june, july = (
        row[1:]
        for row in collect_sorted_tuples(score_drift(scored_df, date(2025, 7, 1)))
    )
    assert june == pytest.approx((4, 0.2, 0.2, 0, 0)) and july == pytest.approx(
        (2, 0.75, 0.2, psi, 0.75)
    )
    assert {
        row[3:]
        for row in collect_sorted_tuples(score_drift(scored_df, date(2020, 1, 1)))
    } == {(None, None, None)}


def test_feature_contributions_are_additive_and_round_away_from_zero(spark):
    forest = build_forest(
        (0, 1, "vl_nominal", 5.0, 0.5),
        (0, 2, "tax_selic", 1.0, 0.499999),
        (0, 5, None, None, 0.9),
        (0, 3, "vl_nominal", 7.0, 0.6),
        (0, 7, None, None, 0.800001),
        (1, 1, None, None, 0.2),
    )
    features_df = create_local_df(
        spark,
        [(None, 2.0), (5.0, 1.0), (8.0, None)],
        "vl_nominal double, tax_selic double",
    )
    assert collect_sorted_tuples(
        forest.with_contributions(features_df),
        "vl_nominal",
        "base_score",
        "from_vl_nominal",
        "from_tax_selic",
    ) == [
        (None, Decimal("0.35"), Decimal("-0.000001"), Decimal("0.200001")),
        (5.0, Decimal("0.35"), Decimal("-0.000001"), 0),
        (8.0, Decimal("0.35"), Decimal("0.150001"), 0),
    ]


def test_auc_counts_ties_as_half_and_missing_class_gives_null_metrics(spark):
    outcomes = [
        "'a', 1, 0.9",
        "'a', 1, 0.5",
        "'a', 0, 0.5",
        "'a', 0, 0.1",
        "'b', 0, 0.6",
    ]
    scored_df = create_df_from_values(spark, "sector, target, score", *outcomes)
    assert collect_sorted_tuples(metrics.confusion_and_auc(scored_df, ["sector"])) == [
        ("a", 1, 0, 1, 2, 0.875),
        ("b", 0, 1, 0, 0, None),
    ]
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            metrics.threshold_curve(scored_df.filter("sector = 'a'"), "1")
        )
    ] == [
        (2, 2, 4, 1, 1, 0.5),
        (2, 1, 3, 1, 0.5, 2 / 3),
        (1, 0, 1, 0.5, 0, 1),
    ]
    assert collect_sorted_tuples(
        metrics.threshold_curve(scored_df.filter("sector = 'b'"), "1"), "recall_score"
    ) == [(None,)]


def test_dashboards_handle_ties_and_empty_input(spark):
    scored_df = create_df_from_values(
        spark,
        f"id_pagador, sg_uf, {SCORE}, st_faixa_risco, vl_sentimento_setor, vl_nominal, nr_dias_atraso, dt_pagamento",
        "'b', 'SP', 0.1000, 'BAIXO', 0.0000, 5.00, 0, NULL",
        "'a', 'RJ', 0.1000, 'BAIXO', 0.2000, 5.00, 0, DATE'2025-01-01'",
        "'c', 'BA', 0.0001, 'BAIXO', -0.0001, 9.00, 0, NULL",
        "'c', 'BA', 0.9000, 'ALTO', 0.2001, -9.00, 3, NULL",
    ).selectExpr(
        "*", "'AGRO' AS ds_setor", "int(nr_dias_atraso > 0) AS vl_inadimplencia"
    )
    assert collect_sorted_tuples(
        portfolio.opportunities(scored_df), "sg_uf", "volume_rank"
    ) == [("RJ", 1), ("SP", 1)]
    assert collect_sorted_tuples(portfolio.payer_risk(scored_df)) == [
        ("a", 1, 0, Decimal("0.1"), 0, 0, 2),
        ("b", 1, 0, Decimal("0.1"), 5, 0, 3),
        ("c", 2, 1, Decimal("0.4501"), 0, -9, 1),
    ]
    assert collect_sorted_tuples(portfolio.default_by_state(scored_df))[0] == (
        "BA",
        2,
        1,
        0.5,
        0,
        -9,
    )
    assert collect_sorted_tuples(portfolio.risk_bands(scored_df)) == [
        ("ALTO", 1, 0.25, -9, 0.9, 1),
        ("BAIXO", 3, 0.75, 19, 0.0667, 0),
    ]
    assert collect_sorted_tuples(portfolio.key_figures(scored_df)) == [
        (4, 3, 10, 0.275025, 0.25, 0.1)
    ]
    assert collect_sorted_tuples(portfolio.key_figures(scored_df.limit(0))) == [
        (0, 0, None, None, None, None)
    ]
