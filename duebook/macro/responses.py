"""Parsers for stored API responses from the central bank and the statistics office."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from duebook.functions.dates import parse_day_first_date, parse_period_start
from duebook.functions.numbers import parse_decimal
from duebook.functions.places import location_code
from duebook.functions.sql import columns, literal, map_lookup, is_in
from duebook.sources.json_arrays import explode_items, parse_object_array

SELIC = "SELIC"

# Central bank series codes and statistics office table codes, mapped to indicator names.
BANK_SERIES = {11: SELIC, 433: "IPCA", 3698: "DOLAR", 24363: "IBC-BR"}
STATISTICS_TABLES = {
    1092: "IND_PECUARIA",
    5906: "IND_SERVICOS",
    6381: "TAX_DESEMPREGO",
    6588: "IND_AGRO",
    8880: "IND_VAREJO",
    8888: "IND_INDUSTRIA",
}

_LINEAGE_COLUMNS = ("response_id", "run_at", "nm_indicador")


def _answers(
    responses: DataFrame, api: str, indicators: Mapping[int, str], fields: Sequence[str]
) -> DataFrame:
    filtered_df = responses.filter(
        f"api = {literal(api)} AND {is_in('code', indicators)}"
    )
    mapped_df = filtered_df.selectExpr(
        "response_id",
        "run_at",
        f"{map_lookup('code', indicators)} AS nm_indicador",
        "body",
    )
    return parse_object_array(mapped_df, fields, only_text=api == "bank")


def parse_bank_series(responses: DataFrame) -> DataFrame:
    """Parse central bank responses into one row per observation.

    An invalid value or date rejects the whole response, except that an invalid date in the daily
    SELIC series only drops that observation.
    """
    observation = f"struct({parse_day_first_date('item.data')} AS dt_referencia, {parse_decimal('item.valor')} AS vl_indicador)"
    is_valid = f"item.vl_indicador IS NOT NULL AND (item.dt_referencia IS NOT NULL OR nm_indicador = {literal(SELIC)})"
    series = (
        _answers(responses, "bank", BANK_SERIES, ["data", "valor"])
        .selectExpr(
            *_LINEAGE_COLUMNS, f"transform(items, item -> {observation}) AS items"
        )
        .selectExpr(
            *_LINEAGE_COLUMNS,
            f"CASE WHEN forall(items, item -> {is_valid}) THEN items END AS items",
        )
    )
    return (
        explode_items(series)
        .selectExpr("response_id", "pos", "run_at", "nm_indicador", "item.*")
        .filter("dt_referencia IS NOT NULL")
    )


def parse_statistics(responses: DataFrame) -> DataFrame:
    """Parse statistics office responses into one row per location and period, skipping the header element.

    Suppressed or unparseable values default to 0. An unparseable period leaves ``dt_referencia`` null.
    """
    exploded_df = explode_items(
        _answers(responses, "statistics", STATISTICS_TABLES, ["V", "D1N", "D3N", "D4N"])
    )
    return exploded_df.filter("pos > 0").select(
        "response_id",
        "pos",
        "run_at",
        "nm_indicador",
        *columns(
            sg_uf=location_code("coalesce(item.D4N, item.D3N)"),
            period_text="item.D1N",
            dt_referencia=parse_period_start("item.D1N"),
            vl_indicador=f"coalesce({parse_decimal('item.V')}, 0)",
        ),
    )


def failed_responses(responses: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Return the responses that have no rows in ``parsed_df``."""
    return responses.drop("body").join(
        parsed_df.select("response_id").distinct(), "response_id", "left_anti"
    )
