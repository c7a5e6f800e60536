"""Raw test records. All companies, outlets, headlines and figures are synthetic, and many are intentionally invalid."""

from __future__ import annotations

import json
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from duebook.functions.dates import PORTUGUESE_MONTHS
from duebook.sources.raw import SCHEMAS

NAN, INF = float("nan"), float("inf")
POLL_TIME = datetime(2025, 6, 10, 12)

WORD_LISTS = [
    {"list_name": name, "entry": entry}
    for name, entries in {
        "source": ["gazeta", "nota.viva"],
        "positive": ["alta", "lucro", "lucro", "surpreende"],
        "negative": ["crise", "prejuízo", "surpreende"],
        "stop": ["com"],
    }.items()
    for entry in entries
]

RISK_TREES = [
    dict(zip(("tree_no", "node_no", "feature", "threshold", "probability"), node))
    for node in [
        (0, 1, "vl_score_quantidade", 300.0, 0.5),
        (0, 2, None, None, 0.9),
        (0, 3, "vl_sentimento_setorial", 0.0, 0.3),
        (0, 6, None, None, 0.4001),
        (1, 1, "var_agro", 0.0, 0.5),
        (1, 2, "no_such_feature", 1.0, 0.6),
        (1, 3, "vl_nominal", None, 0.1),
        (1, 4, None, None, 1.0),
    ]
]

SEGMENT_MODEL = [
    dict(
        zip(
            (
                "feature",
                "mean_value",
                "std_value",
                "centre_0",
                "centre_1",
                "centre_2",
                "centre_3",
            ),
            row,
        )
    )
    for row in [
        ("vl_medio_dias_atraso", 20.0, 40.0, 0.0, 0.0, 0.0, 3.0),
        ("nr_frequencia_compra", 6.0, 0.0, -1.0, 0.0, 5.0, 0.0),
        ("vl_ticket_medio", 2500.0, 900.0, 0.0, 2.0, 0.0, 0.0),
    ]
]

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_inputs(data_dir: Path, inputs: Mapping[str, Sequence[dict]]) -> str:
    """Write every raw input table as Parquet. Tables missing from `inputs` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, ddl.split(","))
        )
        pq.write_table(
            pa.Table.from_pylist(inputs.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def make_company(key: str | None = "payer", **overrides: object) -> dict:
    scores = {"score_materialidade_v2": 500.0, "score_quantidade_v2": 500.0}
    return {
        "id_cnpj": key,
        "cd_cnae_prin": 4711302.0,
        "uf": "SP",
        **scores,
        **overrides,
    }


def make_receivable(key: str | None, **overrides: object) -> dict:
    ids = {"id_boleto": key, "id_pagador": "payer", "id_beneficiario": "payee"}
    return {
        **ids,
        "vlr_nominal": 100.0,
        "dt_emissao": "2025-05-01",
        "dt_vencimento": "2025-06-01",
        **overrides,
    }


def update(update_no: int, key: str, day: int, **overrides: object) -> dict:
    timestamps = {
        "changed_at": datetime(2026, 1, day),
        "received_at": datetime(2026, 1, 31 - day),
    }
    return {"update_id": update_no, **timestamps, **make_receivable(key, **overrides)}


def make_bank_response(
    response_id: int,
    run_at: datetime,
    code: int,
    *observations: tuple[str | None, str | None],
) -> dict:
    body = json.dumps([{"data": day, "valor": value} for day, value in observations])
    return {
        "response_id": response_id,
        "run_at": run_at,
        "api": "bank",
        "code": code,
        "body": body,
    }


def make_statistics_response(
    response_id: int, run_at: datetime, code: int, *rows: tuple[str | None, ...]
) -> dict:
    body = json.dumps(
        [
            dict(zip(("D1N", "V", "D3N", "D4N"), row))
            for row in [("Período", "Valor", "Local"), *rows]
        ]
    )
    return {
        "response_id": response_id,
        "run_at": run_at,
        "api": "statistics",
        "code": code,
        "body": body,
    }


def make_feed_item(
    title: str | None, published_at: datetime | None = None, **overrides: object
) -> dict:
    pub_date = published_at and published_at.strftime("%a, %d %b %Y %H:%M:%S GMT")
    metadata = {
        "sector": "VAREJO",
        "fetched_at": POLL_TIME,
        "link": "https://feed.example/1",
        "source": "Gazeta",
    }
    return {**metadata, "title": title, "pub_date": pub_date, **overrides}


def make_search_hit(
    search_id: int, pos: int, title: str | None, **overrides: object
) -> dict:
    metadata = {
        "fetched_at": POLL_TIME,
        "sector": "AGRO",
        "term": "safra",
        "url": "https://gazeta.example/1",
    }
    return {
        "search_id": search_id,
        "pos": pos,
        **metadata,
        "title": title,
        "date_text": "2025-06-01",
        **overrides,
    }


def make_inbox_file(file_id: int, kind: str, body: str | None, day: int = 1) -> dict:
    sector = None if kind == "receivables" else "AGRO"
    return {
        "file_id": file_id,
        "received_at": datetime(2026, 1, day),
        "kind": kind,
        "sector": sector,
        "body": body,
    }


def _generate_edge_case_companies(
    rng: random.Random, payers: Sequence[str]
) -> list[dict]:
    valid = [
        make_company(
            payer,
            cd_cnae_prin=rng.choice(
                [
                    None,
                    NAN,
                    111301.9,
                    399999.0,
                    400000.0,
                    3399999.0,
                    4500000.0,
                    9999999.9,
                ]
            ),
            uf=rng.choice(["SP", " rj\t", "ba", None, "", "BR"]),
            score_quantidade_v2=rng.choice(
                [None, 99.995, 99.99, 300.0, 300.01, 800.125]
            ),
        )
        for payer in payers
    ]
    invalid = [
        make_company("c4", uf="XX"),
        make_company(None),
        make_company("huge", score_quantidade_v2=INF),
    ]
    return [*valid, valid[2], make_company("c3", uf="AC"), *invalid]


def _random_receivable(rng: random.Random, key: str, payers: Sequence[str]) -> dict:
    due_date = date(2025, 1, 1) + timedelta(
        days=rng.choice([-20000, -1, *range(0, 420, 15), 30000])
    )
    delay_days = rng.choice([None, -400, -1, 0, 0, 0, 1, 45])
    return make_receivable(
        key,
        id_pagador=(
            payers[0]
            if rng.random() < 1 / 3
            else rng.choice([*payers, "huge", "C1", None])
        ),
        id_beneficiario=rng.choice("xyz"),
        vlr_nominal=rng.choice(
            [
                NAN,
                0.0,
                -5.125,
                1e13,
                *(rng.randrange(1, 500000) / 100 for _ in range(30)),
            ]
        ),
        dt_emissao=str(due_date - timedelta(days=rng.choice([-1, 0, 30, 30, 90]))),
        dt_vencimento=str(due_date),
        dt_pagamento=(
            None if delay_days is None else str(due_date + timedelta(days=delay_days))
        ),
    )


def _generate_edge_case_responses(rng: random.Random) -> list[dict]:
    def random_value() -> str:
        return rng.choice(["12", "12.0000005", "-3.5", "0", "101.25"])

    responses = []
    for run_at in (
        datetime(2025, 1, 31),
        datetime(2025, 4, 30, 6),
        datetime(2025, 9, 1, 6),
    ):
        for code in rng.sample([11, 11, 433, 3698, 24363], 4):
            observations = (
                (
                    f"{rng.choice([1, 16]):02}/{rng.randint(1, 12):02}/2025",
                    random_value(),
                )
                for _ in range(9)
            )
            responses.append(
                make_bank_response(len(responses), run_at, code, *observations)
            )
        for code in rng.sample([1092, 5906, 6381, 6588, 8880, 8888], 5):
            periods = [
                *(f"{month} 2025" for month in PORTUGUESE_MONTHS),
                "3º trimestre 2025",
                "maio 1970",
                "sem ano",
            ]
            locations = ["São Paulo", "Bahia", "Brasil", "Nordeste"]
            rows = (
                (
                    rng.choice(periods),
                    rng.choice([random_value(), "..."]),
                    rng.choice(locations),
                )
                for _ in range(20)
            )
            responses.append(
                make_statistics_response(len(responses), run_at, code, *rows)
            )
    return [
        *responses,
        make_statistics_response(
            len(responses), datetime(2025, 12, 31), 8880, ("sem ano", "1", "Brasil")
        ),
    ]


def _random_title(rng: random.Random) -> str:
    words = [
        "alta",
        "LUCRO",
        "crise",
        "Prejuízo",
        "surpreende",
        "safra",
        "com",
        "3crise",
        "feira",
    ]
    return " ".join(rng.choices(words, k=rng.choice([0, 1, 2, 3, 3, 8, 90])))


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(2025, 1, 1) + timedelta(
        days=rng.randrange(0, 420, 15), seconds=rng.choice([-1, 0, 1])
    )
