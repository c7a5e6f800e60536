"""Convert model probabilities into scores, risk bands and human-readable reasons."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from duebook.functions.sectors import REASON_SECTORS, sector_name
from duebook.functions.sql import case_when, literal
from duebook.news.windows import NEGATIVE_NEWS_BELOW
from duebook.risk.features import FEATURES, available_features

SCORE = "vl_probabilidade_inadimplencia"
SCORE_COLUMNS = (SCORE, "st_faixa_risco", "ds_principal")

REASON_SEPARATOR = ". "


class RiskModel(Protocol):
    def with_probability(self, df: DataFrame) -> DataFrame:
        """Add ``probability``, the probability of default, to a DataFrame containing the feature columns."""


@dataclass(frozen=True)
class ReasonThresholds:
    """Thresholds at which a feature is reported as a risk reason. A threshold of None disables its reason."""

    thin_history_below: float | None = 100
    negative_news_below: float | None = NEGATIVE_NEWS_BELOW
    crop_failure_below: float | None = 0
    high_rates_above: float | None = 12

    def text(self) -> str:
        """Build SQL that emits one sentence per matching reason, falling back to a generic one based on the score."""
        sector = sector_name("vl_setor_macro", REASON_SECTORS)
        # Reason text as shown on the dashboards, in display order.
        reasons = {
            "'Histórico de pagamentos insuficiente'": f"vl_score_quantidade < {literal(self.thin_history_below)}",
            f"'Notícias negativas no setor (' || {sector} || ')'": (
                f"vl_sentimento_setorial < {literal(self.negative_news_below)}"
            ),
            "'Quebra de safra'": f"{sector} = 'AGRO' AND var_agro < {literal(self.crop_failure_below)}",
            "'Pressão de Juros Altos'": f"tax_selic > {literal(self.high_rates_above)}",
        }
        fallback_expr = f"if({SCORE} > 0.5, 'Análise estatística geral de risco', 'Bons indicadores gerais')"
        reason_exprs = ", ".join(
            f"if({condition}, {reason}, NULL)" for reason, condition in reasons.items()
        )
        return f"coalesce(nullif(concat_ws({literal(REASON_SEPARATOR)}, {reason_exprs}), ''), {fallback_expr}) || '.'"


def risk_band(score: str) -> str:
    """Build SQL that maps a score to the high, medium or low risk band."""
    return case_when({"ALTO": f"{score} > 0.7", "MEDIO": f"{score} > 0.3"}, "BAIXO")


def with_scores(
    features_df: DataFrame,
    model: RiskModel,
    thresholds: ReasonThresholds = ReasonThresholds(),
) -> DataFrame:
    """Add the four-decimal score, risk band and reason text. A missing feature column never triggers a reason."""
    missing_features = sorted(set(FEATURES) - set(available_features(features_df)))
    scored_df = model.with_probability(features_df).selectExpr(
        "*",
        f"cast(probability AS decimal(5,4)) AS {SCORE}",
        *(f"int(NULL) AS {name}" for name in missing_features),
    )
    return scored_df.selectExpr(
        *features_df.columns,
        SCORE,
        f"{risk_band(SCORE)} AS st_faixa_risco",
        f"{thresholds.text()} AS ds_principal",
    )
