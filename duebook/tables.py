"""Warehouse table definitions and their schemas."""

from duebook.sources.raw import SCHEMAS
from duebook.sources.warehouse import TableSpec

_RECEIVABLE_SCHEMA = (
    "id_boleto string, id_pagador string, id_beneficiario string, vl_nominal decimal(15,2), vl_baixa decimal(15,2), "
    "dt_emissao date, dt_vencimento date, dt_pagamento date, tp_baixa string, nr_dias_atraso int, vl_inadimplencia int"
)
_INDICATOR_SCHEMA = (
    "sg_uf string, dt_referencia date, nm_indicador string, vl_indicador decimal(20,6)"
)
_SCORE_SCHEMA = "vl_probabilidade_inadimplencia decimal(5,4), st_faixa_risco string, ds_principal string"
_FILE_RECORD_SCHEMA = "file_id bigint, received_at timestamp_ntz, record_no int"
_REJECT_SCHEMA = "unreadable string, failed_rules string"

# The six core tables. The three with one row per receivable are bucketed identically, so they join without a shuffle.

COMPANIES = TableSpec(
    "companies",
    "id_empresa string, cd_cnae string, sg_uf string, "
    "vl_score_materialidade decimal(10,2), vl_score_quantidade decimal(10,2)",
)
RECEIVABLES = TableSpec(
    "receivables",
    f"{_RECEIVABLE_SCHEMA}, action string, update_id bigint, changed_at timestamp_ntz",
    bucket_key="id_boleto",
)
INDICATORS = TableSpec("indicators", f"id_macro_economia bigint, {_INDICATOR_SCHEMA}")
NEWS = TableSpec(
    "news",
    "id_noticia bigint, ds_setor string, tx_titulo string, vl_sentimento decimal(5,2), "
    "dt_publicacao timestamp_ntz, tx_link string, file_id bigint, pos int",
)
PREDICTIONS = TableSpec(
    "predictions",
    f"id_boleto string, dt_processamento timestamp_ntz, {_SCORE_SCHEMA}, update_id bigint",
    bucket_key="id_boleto",
    joined_to=RECEIVABLES,
)
SEGMENTS = TableSpec(
    "segments",
    "id_boleto string, id_pagador string, dt_processamento timestamp_ntz, "
    "nr_cluster int, ds_perfil string, flag_anomalia int",
    bucket_key="id_boleto",
    joined_to=RECEIVABLES,
)

# The payer's company columns, denormalized per loaded receivable so that later runs can skip the lookup.
RECEIVABLE_PAYERS = TableSpec(
    "receivable_payers",
    COMPANIES.schema.replace("id_empresa", "id_boleto"),
    journal="receivable_payers",
    bucket_key="id_boleto",
    joined_to=RECEIVABLES,
)

RISK_MODEL = TableSpec("risk_model", SCHEMAS["risk_trees"])
SEGMENT_MODEL = TableSpec(
    "segment_model",
    "feature string, mean_value double, std_value double, centres array<double>",
)

# Quarantine tables: rejected input, with the rejection reason.

COMPANY_REJECTS = TableSpec(
    "company_rejects", f"{SCHEMAS['companies']}, {_REJECT_SCHEMA}"
)
RECEIVABLE_REJECTS = TableSpec(
    "receivable_rejects", f"{SCHEMAS['receivables']}, {_REJECT_SCHEMA}"
)
UPDATE_REJECTS = TableSpec(
    "update_rejects", f"{SCHEMAS['receivable_updates']}, failed_rules string"
)
UNSCORED_UPDATES = TableSpec(
    "unscored_updates", UPDATE_REJECTS.schema, journal="version_scores"
)
RECORD_REJECTS = TableSpec(
    "record_rejects", f"{_FILE_RECORD_SCHEMA}, {RECEIVABLE_REJECTS.schema}"
)
UNREADABLE_FILES = TableSpec(
    "unreadable_files",
    "file_id bigint, received_at timestamp_ntz, kind string, sector string, problem string",
)
SECTORLESS_NEWS = TableSpec("sectorless_news", "file_id bigint, pos int, title string")
UNDATED_INDICATORS = TableSpec(
    "undated_indicators",
    "response_id bigint, pos int, run_at timestamp_ntz, nm_indicador string, sg_uf string, "
    "period_text string, vl_indicador decimal(20,6)",
)
FAILED_RESPONSES = TableSpec(
    "failed_responses", "response_id bigint, run_at timestamp_ntz, api string, code int"
)

# Tables for incremental and streaming jobs. A stream with its own journal can run concurrently with other jobs.

DELIVERIES = TableSpec(
    "deliveries", "file_id bigint, received_at timestamp_ntz, kind string"
)
FILE_LOADS = TableSpec(
    "file_loads",
    "file_id bigint, status string, records bigint, bad_records bigint, "
    "loaded_records bigint, loaded_volume decimal(25,2)",
)
FILE_RECEIVABLES = TableSpec(
    "file_receivables", f"{_RECEIVABLE_SCHEMA}, file_id bigint"
)
INBOX_RECEIVABLES = TableSpec(
    "inbox_receivables", f"{_RECEIVABLE_SCHEMA}, {_FILE_RECORD_SCHEMA}"
)
INDICATOR_SERIES = TableSpec(
    "indicator_series", f"{_INDICATOR_SCHEMA}, run_at timestamp_ntz"
)
INDICATOR_HISTORY = TableSpec(
    "indicator_history",
    "nm_indicador string, sg_uf string, dt_referencia date, vl_indicador decimal(20,6), initial_value decimal(20,6), "
    "first_run_at timestamp_ntz, last_run_at timestamp_ntz, revisions bigint, "
    "vintages array<struct<run_at: timestamp_ntz, vl_indicador: decimal(20,6)>>",
)
PAYER_PROFILES = TableSpec(
    "payer_profiles",
    "id_pagador string, nr_frequencia_compra bigint, vl_ticket_medio double, vl_medio_dias_atraso double, "
    "vl_maior_boleto decimal(15,2), batch_no bigint",
)
VERSION_SCORES = TableSpec(
    "version_scores",
    f"update_id bigint, id_boleto string, id_pagador string, {_SCORE_SCHEMA}, is_alert boolean",
    journal="version_scores",
)
STORIES = TableSpec(
    "stories",
    "ds_setor string, tx_titulo string, vl_sentimento decimal(5,2), dt_publicacao timestamp_ntz, "
    "first_seen_at timestamp_ntz, last_seen_at timestamp_ntz, sightings bigint",
    journal="stories",
)
SECTOR_WINDOWS = TableSpec(
    "sector_windows",
    "ds_setor string, window_day date, news_count bigint, sentiment_sum decimal(18,2), "
    "mean_sentiment double, negative_news boolean",
    journal="sector_windows",
)

# Tables for dashboards and plots.

REPORT = TableSpec(
    "report",
    "id_boleto string, vl_nominal decimal(15,2), dt_emissao date, dt_vencimento date, nr_dias_atraso int, "
    "st_pagamento string, id_empresa string, cd_cnae string, sg_uf string, ds_setor_economico string, "
    "vl_score_risco decimal(5,4), ds_faixa_risco string, ds_motivo_risco string, ds_perfil_comportamental string, "
    "vl_sentimento_setor decimal(5,4), ds_humor_mercado string",
    bucket_key="id_boleto",
    joined_to=RECEIVABLES,
)
DRILLDOWN = TableSpec(
    "drilldown",
    "sg_uf string, ds_setor string, due_month string, receivables bigint, payers bigint, defaulted bigint, "
    "volume decimal(25,2), mean_days_late double",
)
CONFUSION = TableSpec(
    "confusion", "line string, predicted_0 bigint, predicted_1 bigint"
)
SEGMENT_MAP = TableSpec(
    "segment_map",
    "id_pagador string, c1 double, c2 double, nr_cluster int, perfil string",
)
