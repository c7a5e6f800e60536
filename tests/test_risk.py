import math
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from duebook.operators.lineage import checkpoint
from duebook.operators.small import create_local_df
from duebook.risk import queries
from duebook.risk.logistic import PENALTY, odds_ratios
from duebook.risk.scoring import SCORE, SCORE_COLUMNS, ReasonThresholds, with_scores
from tests import brute_force
from tests.helpers import (
    get_data_dir,
    run_sql_definition_as_pandas,
    build_forest,
    compute_pairwise_auc,
    collect_sorted_tuples,
)

FIRST_RUN = datetime(2025, 12, 31)
SECOND_RUN = datetime(2026, 1, 31)


def build_constant_forest(*probabilities):
    return build_forest(
        *(
            (tree_id, 1, None, None, probability)
            for tree_id, probability in enumerate(probabilities)
        )
    )


@pytest.fixture(scope="module")
def features(spark):
    """Return a labeled DataFrame with only four features, of which one is constant and one has nulls."""
    df = spark.range(600).selectExpr(
        "string(id) AS id_boleto",
        "date_add('2025-01-01', int(id)) AS dt_vencimento",
        "pmod(hash(id), 1000) AS vl_score_quantidade",
        "nullif(id % 7, 3) AS var_agro",
        "id AS vl_nominal",
        "0.1D AS tax_selic",
    )
    return checkpoint(
        df.selectExpr(
            "*", "int(vl_score_quantidade + pmod(hash(id_boleto), 200) < 350) AS target"
        )
    )


@pytest.mark.parametrize("inline", [False, True])
def test_tree_traversal_stops_at_missing_nodes_and_bands_use_rounded_score(
    spark, inline
):
    splits = {1: (1.0, 0.0), 3: (2.0, 0.0), 7: (3.0, 0.70004)}
    leaves = {2: (None, 0.30004), 6: (None, 0.30005), 15: (None, 0.70005)}
    orphan_node = (1, 2, None, None, 1.0)
    forest = build_forest(
        *(
            (0, node_id, "vl_nominal", *node)
            for node_id, node in (splits | leaves).items()
        ),
        orphan_node,
    )
    forest = replace(forest, inline=inline)
    assert collect_sorted_tuples(
        with_scores(spark.sql("SELECT double('NaN') AS vl_nominal"), forest), SCORE
    ) == [(Decimal("0.3"),)]
    df = create_local_df(
        spark, [[None], [1.0], [2.0], [3.0], [3.01]], "vl_nominal double"
    )
    assert collect_sorted_tuples(
        with_scores(df, forest), "vl_nominal", *SCORE_COLUMNS
    ) == [
        (None, Decimal("0.3"), "BAIXO", "Bons indicadores gerais."),
        (1.0, Decimal("0.3"), "BAIXO", "Bons indicadores gerais."),
        (2.0, Decimal("0.3001"), "MEDIO", "Bons indicadores gerais."),
        (3.0, Decimal("0.7"), "MEDIO", "Análise estatística geral de risco."),
        (3.01, Decimal("0.7001"), "ALTO", "Análise estatística geral de risco."),
    ]
    assert with_scores(df, build_constant_forest(0.0001, 0.0002)).first()[
        SCORE
    ] == Decimal("0.0002")


def test_risk_reasons_are_ordered_and_use_exclusive_thresholds(spark):
    feature_schema = "vl_score_quantidade double, vl_sentimento_setorial double, var_agro double, tax_selic double"
    rows = [
        (1, 99.99, -0.2, -1.0, 12.01),
        (1, 100.0, -0.15, None, 12.0),
        (5, 100.0, -0.2, -1.0, None),
    ]
    df = create_local_df(spark, rows, f"vl_setor_macro int, {feature_schema}")
    assert [
        row.ds_principal
        for row in with_scores(df, build_constant_forest(0.5)).collect()
    ] == [
        "Histórico de pagamentos insuficiente. Notícias negativas no setor (AGRO). "
        "Quebra de safra. Pressão de Juros Altos.",
        "Bons indicadores gerais.",
        "Notícias negativas no setor (OUTROS).",
    ]
    no_crop_rule_df = with_scores(
        df, build_constant_forest(0.5), ReasonThresholds(crop_failure_below=None)
    )
    assert "safra" not in no_crop_rule_df.first().ds_principal


def test_logistic_regression_converges_to_optimum(features):
    fitted = odds_ratios(features).collect()
    features_pdf = features.toPandas().fillna(0)
    feature_matrix = features_pdf[[row.term for row in fitted[:-1]]].to_numpy(float)
    expected = brute_force.fit_balanced_logistic_regression(
        feature_matrix, features_pdf.target.to_numpy(), PENALTY
    )
    assert np.allclose([row.coefficient for row in fitted], expected, atol=1e-3)
    assert np.allclose([row.odds_ratio for row in fitted], np.exp(expected), rtol=2e-3)
    assert odds_ratios(features.where("target = 1")).isEmpty()


def test_full_size_forest_meets_out_of_time_auc_threshold(spark):
    forecast_df = queries.risk_forecast_open(spark, get_data_dir("sf0.01")).where(
        "outcome IS NOT NULL"
    )
    assert compute_pairwise_auc(forecast_df.select("outcome", SCORE).collect()) >= 0.72


def test_full_size_benchmark_metrics_are_within_bounds(spark):
    data_dir = get_data_dir("sf0.01")
    on_time, late, _, overall = queries.risk_model_report(spark, data_dir).collect()
    assert (
        0.28
        <= overall.support
        / len(run_sql_definition_as_pandas(data_dir, "accepted_receivables"))
        <= 0.32
    )
    assert (
        overall.accuracy >= 0.67
        and min(on_time.recall_score, late.recall_score) >= 0.55
    )
