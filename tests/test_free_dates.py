from datetime import datetime

from duebook.news import queries
from duebook.news.free_dates import with_free_text_dates
from duebook.operators.small import create_local_df
from tests.helpers import get_data_dir, run_sql_definition

# Reference time for relative and partial dates (a Monday).
NOW = datetime(2025, 3, 10, 9, 30)

PARSING_CASES = {
    "absolute": {
        "2024-03-05T14:05:09.123-03:00": (2024, 3, 5, 17, 5, 9),
        "Tue, 05 Mar 2024 14:05:00 GMT": (2024, 3, 5, 14, 5),
        "terça-feira, dia 5 de Março de 2024 às 14h30": (2024, 3, 5, 14, 30),
        "March 5th, 2024 at 2 PM": (2024, 3, 5, 14),
        "5. März 2024": (2024, 3, 5),
        "1er août 2024": (2024, 8, 1),
        "5 ago 2024 10:00 BRT": (2024, 8, 5, 13),
        "2024年3月5日": (2024, 3, 5),
        "20240305": (2024, 3, 5),
        "05.03.24": (2024, 3, 5),
        "05/03/99": (1999, 3, 5),
        "03/25/2024": (2024, 3, 25),
        "fim de dezembro de 2023": (2023, 12, 28),
        "07/2024": (2024, 7, 1),
        "2024": (2024, 1, 1),
        "5 dez 2024": (2024, 12, 5),
        "5 марта 2024 г.": (2024, 3, 5),
        "1709647500": (2024, 3, 5, 14, 5),
    },
    "partial": {
        "meados de março": (2024, 3, 15),
        "10 de marzo": (2025, 3, 10),
        "29/02": (2024, 2, 29),
        "no mês de agosto": (2024, 8, 1),
    },
    "relative": {
        "Ontem": (2025, 3, 9, 9, 30),
        "ontem às 18h": (2025, 3, 9, 18),
        "avant-hier": (2025, 3, 8, 9, 30),
        "agora há pouco": (2025, 3, 10, 9, 30),
        "hace tres días": (2025, 3, 7, 9, 30),
        "vor 2 Wochen": (2025, 2, 24, 9, 30),
        "il y a un an": (2024, 3, 10, 9, 30),
        "due mesi fa": (2025, 1, 10, 9, 30),
        "an hour ago": (2025, 3, 10, 8, 30),
        "3h ago": (2025, 3, 10, 6, 30),
        "1 day,\N{NO-BREAK SPACE}2 hours ago": (2025, 3, 9, 7, 30),
        "semana passada": (2025, 3, 3, 9, 30),
        "in 2 days": (2025, 3, 12, 9, 30),
        "segunda-feira": (2025, 3, 3),
        "last Friday 17:00": (2025, 3, 7, 17),
        "22:15": (2025, 3, 9, 22, 15),
        "há dez dias": (2025, 2, 28, 9, 30),
        "há quinze dias": (2025, 2, 23, 9, 30),
        "há vinte e um dias": (2025, 2, 17, 9, 30),
        "thirty minutes ago": (2025, 3, 10, 9),
        "ten months ago": (2024, 5, 10, 9, 30),
        "2w ago": (2025, 2, 24, 9, 30),
        "a week ago": (2025, 3, 3, 9, 30),
        "il y a sept jours": (2025, 3, 3, 9, 30),
        "gestern um 14:00 Uhr": (2025, 3, 9, 14),
        "em 2 dias": (2025, 3, 12, 9, 30),
        "drie dagen geleden": (2025, 3, 7, 9, 30),
        "5 дней назад": (2025, 3, 5, 9, 30),
        "3日前": (2025, 3, 7, 9, 30),
    },
    "unknown": dict.fromkeys(
        [
            None,
            "",
            "data desconhecida",
            "31/02/2025",
            "99:99",
            "9999 years ago",
            "9" * 30,
        ]
        + [
            "long ago",
            "bom dia",
            "há dias",
            "dia 5",
            "two hundred days ago",
            "quatre-vingt jours",
            "may contain nuts",
        ]
    ),
}


def test_parses_dates_in_multiple_languages_and_formats(spark):
    expected = {
        text: (kind, parts and datetime(*parts))
        for kind, cases in PARSING_CASES.items()
        for text, parts in cases.items()
    }
    input_df = create_local_df(
        spark, [(text, NOW) for text in expected], "text string, fetched timestamp_ntz"
    )
    parsed_rows = with_free_text_dates(input_df, "text", "fetched").collect()
    assert {
        row.text: (row.date_kind, row.published_at) for row in parsed_rows
    } == expected


def test_lenient_parser_matches_strict_parser_and_parses_more_dates(spark):
    data_dir = get_data_dir("sf0.01")
    lenient_dates = {
        (r.search_id, r.pos): r.published_at
        for r in queries.search_dates_free_text(spark, data_dir).collect()
    }
    strict_dates = {
        (search_id, pos): ts
        for search_id, pos, _, ts in run_sql_definition(data_dir, "search_dates")[1]
    }
    assert lenient_dates.keys() == strict_dates.keys()
    assert all(ts in (None, lenient_dates[key]) for key, ts in strict_dates.items())
    assert any(ts is None and lenient_dates[key] for key, ts in strict_dates.items())
