"""Payer behaviour profiles aggregated from receivables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from duebook.functions.numbers import exact_mean, exact_ratio
from duebook.functions.sql import columns, is_in
from duebook.operators.joins import broadcast_if_small, detect_hot_keys, lookup_join
from duebook.operators.lineage import materialize_to_parquet
from duebook.sources.warehouse import publish_view

VIEW_NAME = "payer_profiles"

FREQUENCY, TICKET, DAYS_LATE = BEHAVIOUR = (
    "nr_frequencia_compra",
    "vl_ticket_medio",
    "vl_medio_dias_atraso",
)
PROFILE_COLUMNS = ("id_pagador", *BEHAVIOUR, "vl_maior_boleto")

# Receivable columns required to build a profile.
PROFILE_INPUTS = ("id_pagador", "vl_nominal", "nr_dias_atraso")

# Input and output columns of the point-in-time profile (see with_profile_at_issue).
HISTORY_INPUTS = (
    "id_pagador",
    "vl_nominal",
    "dt_emissao",
    "dt_pagamento",
    "nr_dias_atraso",
)
HISTORY_COLUMNS = (
    "prior_count",
    "prior_mean_ticket",
    "prior_max_ticket",
    "paid_count",
    "paid_mean_days_late",
)


def profile_payers(receivables: DataFrame, *payer_columns: str) -> DataFrame:
    """Compute each payer's receivable count, mean amount, mean days late, maximum amount and total ``volume``."""
    agg_exprs = {
        FREQUENCY: "count(*)",
        TICKET: exact_mean("vl_nominal"),
        DAYS_LATE: "avg(nr_dias_atraso)",
        "vl_maior_boleto": "max(vl_nominal)",
        "volume": "sum(vl_nominal)",
    }
    return receivables.groupBy("id_pagador", *payer_columns).agg(*columns(**agg_exprs))


def publish_profiles(profiles: DataFrame) -> DataFrame:
    """Publish the training view for segmentation."""
    return publish_view(VIEW_NAME, profiles.selectExpr(*PROFILE_COLUMNS))


def with_profile_at_issue(receivables: DataFrame) -> DataFrame:
    """Add the payer's point-in-time profile, using only issue and payment events before the issue date.

    Non-skewed payers use window functions directly, which takes one shuffle and no join.
    Hot keys are pre-aggregated by day, so their window covers at most one row per calendar day, even if
    one payer holds a third of the portfolio. Their running totals are then joined back to the receivables.
    """
    hot_key_hashes = detect_hot_keys(receivables, "id_pagador")
    if not hot_key_hashes:
        return _with_windowed_history(receivables)
    is_hot_key = is_in("hash(id_pagador)", hot_key_hashes)
    return _with_windowed_history(
        receivables.filter(f"NOT ({is_hot_key})")
    ).unionByName(_with_joined_history(receivables.filter(is_hot_key)))


def _with_windowed_history(receivables: DataFrame) -> DataFrame:
    passthrough_cols = [
        name for name in receivables.columns if name not in ("id_pagador", "dt_emissao")
    ]
    events = _to_events(receivables).select(
        "id_pagador",
        "day",
        "is_issue",
        "amount",
        "days_late",
        *columns(
            issued="int(amount IS NOT NULL)",
            largest="amount",
            paid="int(days_late IS NOT NULL)",
        ),
        *columns(**{name: f"if(is_issue, {name}, NULL)" for name in passthrough_cols}),
    )
    history = _with_running_totals(events).filter("is_issue")
    return history.selectExpr(
        "id_pagador", "day AS dt_emissao", *passthrough_cols, *HISTORY_COLUMNS
    )


def _with_joined_history(receivables: DataFrame) -> DataFrame:
    agg_exprs = columns(
        issued="count(amount)",
        amount="sum(amount)",
        largest="max(amount)",
        paid="count(days_late)",
        days_late="sum(days_late)",
    )
    daily_totals = _with_running_totals(
        _to_events(receivables).groupBy("id_pagador", "day").agg(*agg_exprs)
    )
    history = materialize_to_parquet(
        daily_totals.selectExpr("id_pagador", "day AS dt_emissao", *HISTORY_COLUMNS)
    )
    return lookup_join(
        receivables,
        broadcast_if_small(history, history.count()),
        ["id_pagador", "dt_emissao"],
    )


def _to_events(receivables: DataFrame) -> DataFrame:
    """Unpivot receivables into issue events (with ``amount``) and payment events (with ``days_late``), dated by ``day``."""
    # Clamp the payment date to the issue date: a payment can't be known before its receivable is issued.
    return receivables.selectExpr(
        "*",
        "stack(2, true, dt_emissao, vl_nominal, NULL,"
        " false, if(dt_pagamento IS NULL, NULL, greatest(dt_emissao, dt_pagamento)), NULL, nr_dias_atraso)"
        " AS (is_issue, day, amount, days_late)",
    ).filter("id_pagador IS NOT NULL AND day IS NOT NULL")


def _with_running_totals(events: DataFrame) -> DataFrame:
    prior_window = "OVER (PARTITION BY id_pagador ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return events.select(
        "*",
        *columns(
            prior_count=f"coalesce(sum(issued) {prior_window}, 0)",
            prior_mean_ticket=exact_ratio(
                f"sum(amount) {prior_window}", f"sum(issued) {prior_window}"
            ),
            prior_max_ticket=f"max(largest) {prior_window}",
            paid_count=f"coalesce(sum(paid) {prior_window}, 0)",
            paid_mean_days_late=f"try_divide(sum(days_late) {prior_window}, sum(paid) {prior_window})",
        ),
    )
