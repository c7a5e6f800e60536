"""Feature engineering for the default-risk models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from duebook.functions.numbers import zero_if_missing
from duebook.macro.lookups import NATIONAL_RATES, STATE_INDICES, with_indicators
from duebook.news.windows import with_sentiment
from duebook.sources.warehouse import publish_view

VIEW_NAME = "risk_features"

VIEW_COLUMNS = (
    "id_boleto",
    "vl_nominal",
    "nr_prazo_dias",
    "cd_cnae",
    "sg_uf",
    "vl_score_materialidade",
    "vl_score_quantidade",
    "vl_setor_macro",
    *NATIONAL_RATES,
    *STATE_INDICES,
    "vl_sentimento_setorial",
    "target",
)
FEATURES = tuple(
    name
    for name in VIEW_COLUMNS
    if name not in ("id_boleto", "cd_cnae", "sg_uf", "target")
)


def with_features(
    portfolio: DataFrame, timeline: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Add payment term, target, macro indicators and news sentiment to receivables already joined to their payers."""
    base_features = portfolio.selectExpr(
        "*",
        "datediff(dt_vencimento, dt_emissao) AS nr_prazo_dias",
        "vl_inadimplencia AS target",
    )
    return with_sentiment(with_indicators(base_features, timeline), calendar)


def publish_features(features: DataFrame) -> DataFrame:
    """Publish the training view for the risk models."""
    return publish_view(VIEW_NAME, features.selectExpr(*VIEW_COLUMNS))


def available_features(df: DataFrame) -> Sequence[str]:
    """Return the model features present in ``df``."""
    column_names = set(df.columns)
    return [name for name in FEATURES if name in column_names]


def model_input_expr(feature: str) -> str:
    """Return a SQL expression that casts a feature to double and replaces null or NaN with 0."""
    return zero_if_missing(f"double({feature})")
