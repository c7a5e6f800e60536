"""The raw inputs and their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from duebook.operators.validation import require_columns
from duebook.sources.exports import read_export

_RECEIVABLE_SCHEMA = (
    "id_boleto string, id_pagador string, id_beneficiario string, vlr_nominal double, vlr_baixa double, "
    "dt_emissao string, dt_vencimento string, dt_pagamento string, tipo_baixa string"
)

SCHEMAS = {
    "companies": (
        "id_cnpj string, cd_cnae_prin double, uf string, score_materialidade_v2 double, score_quantidade_v2 double"
    ),
    "receivables": _RECEIVABLE_SCHEMA,
    "receivable_updates": f"update_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz, {_RECEIVABLE_SCHEMA}",
    "macro_responses": "response_id bigint, run_at timestamp_ntz, api string, code int, body string",
    "rss_items": (
        "sector string, fetched_at timestamp_ntz, title string, link string, source string, pub_date string"
    ),
    "search_items": (
        "search_id bigint, pos int, fetched_at timestamp_ntz, sector string, term string, "
        "title string, url string, source string, date_text string"
    ),
    "inbox_files": "file_id bigint, received_at timestamp_ntz, kind string, sector string, body string",
    "headline_labels": "title string, label string",
    "word_lists": "list_name string, entry string",
    "risk_trees": "tree_no bigint, node_no bigint, feature string, threshold double, probability double",
    "segment_model": (
        "feature string, mean_value double, std_value double, "
        "centre_0 double, centre_1 double, centre_2 double, centre_3 double"
    ),
}


@dataclass(frozen=True)
class RawInputs:
    """Reader for raw inputs at ``<folder>/<name>.parquet``, unless ``exports`` maps the name to a CSV path."""

    spark: SparkSession
    folder: str
    exports: Mapping[str, str] = field(default_factory=dict)
    multiline_csv: bool = False

    def read(self, name: str) -> DataFrame:
        """Read the named input. Fail fast on a missing input or column, before any job modifies data."""
        if name in self.exports:
            return read_export(
                self.spark,
                self.exports[name],
                SCHEMAS[name],
                multiline=self.multiline_csv,
            )
        path = f"{self.folder}/{name}.parquet"
        df = self.spark.read.schema(SCHEMAS[name]).parquet(path)
        # A declared column missing from the files would silently be read as null.
        require_columns(
            self.spark.read.parquet(path).columns, df.columns, f"the input {path}"
        )
        return df
