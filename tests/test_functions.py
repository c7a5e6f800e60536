from datetime import date, datetime
from decimal import Decimal

from duebook.functions import dates, numbers, text
from duebook.functions.places import location_code
from duebook.functions.sectors import sector_name, sector_number
from duebook.functions.sql import literal
from tests.helpers import evaluate_expression


def check(spark, expression, expected):
    assert evaluate_expression(spark, expression, expected) == expected


def test_literals_round_trip_through_sql_parser(spark):
    special_chars = "it's \\ ${spark.app.name} \\u0041 \\% \n"
    values = [
        special_chars,
        0.1 + 0.2,
        -1e-300,
        float("inf"),
        True,
        None,
        date(1, 1, 1),
        [1, 2],
    ]
    assert (
        list(spark.sql(f"SELECT {', '.join(map(literal, values))}").first()) == values
    )


def test_parse_iso_date_requires_exact_format_and_valid_date(spark):
    padded = ["2024-02-01 ", "2024-02-01\n", "2024-02-01T00"]
    invalid_dates = [
        *padded,
        "2023-02-29",
        "2024-2-01",
        "0000-01-01",
        "٢٠٢٤-٠٢-٠١",
        "",
        None,
    ]
    valid_dates = {"2024-02-29": date(2024, 2, 29), "9999-12-31": date.max}
    check(
        spark, dates.parse_iso_date("text"), valid_dates | dict.fromkeys(invalid_dates)
    )


def test_converts_rss_timestamps_to_utc(spark):
    expected = {
        "Tue, 02 Dec 2025 14:05:00 GMT": datetime(2025, 12, 2, 14, 5),
        "SUN, 02 dec 2025 14:05:00 gmt": datetime(2025, 12, 2, 14, 5),
        "Wed, 31 Dec 2025 22:00:00 -0330": datetime(2026, 1, 1, 1, 30),
        "Wed, 31 Dec 2025 22:00:00 -0030": datetime(2025, 12, 31, 22, 30),
        # This local time falls in a daylight saving gap in the session time zone.
        "Sun, 04 Nov 2018 01:30:00 +0100": datetime(2018, 11, 4, 0, 30),
        "Tue, 31 Nov 2025 14:05:00 GMT": None,
        "Tue, 2 Dec 2025 14:05:00 GMT": None,
        "Tue, 02 Dez 2025 14:05:00 GMT": None,
        "Tue, 02 Dec 2025 24:00:00 GMT": None,
        "Tue, 02 Dec 2025 14:05:00 UTC": None,
    }
    check(spark, dates.parse_rss_timestamp("text"), expected)


def test_parses_absolute_and_relative_search_dates(spark):
    expected = {
        "2025-03-01t10:00:00-03:00": datetime(2025, 3, 1, 13),
        "2025-03-01t10:00:00z": datetime(2025, 3, 1, 10),
        "01/03/2025": datetime(2025, 3, 1),
        "1 month ago": datetime(2025, 2, 28, 8),
        "há 13 meses": datetime(2024, 2, 29, 8),
        "há 2 semana": datetime(2025, 3, 17, 8),
        "0090 minutes ago": datetime(2025, 3, 31, 6, 30),
        **dict.fromkeys(["30/02/2025", "2025-03-01 10:00:00"]),
        **dict.fromkeys(["10000 days ago", "2  days ago", "1 year ago", "há 1 mes"]),
    }
    relative_expr = dates.parse_relative_time("text", literal(datetime(2025, 3, 31, 8)))
    check(
        spark,
        f"coalesce({dates.parse_absolute_time('text')}, {relative_expr})",
        expected,
    )


def test_parses_month_and_quarter_periods(spark):
    expected = {
        "MARÇO 2024": date(2024, 3, 1),
        "nov-dez-jan 2024": date(2024, 1, 1),
        "ago de 2024": date(2024, 8, 1),
        "2º trimestre 2024": date(2024, 1, 1),
        **dict.fromkeys(["março", "março 0999", "março 2024 ", "", None]),
    }
    check(spark, dates.parse_period_start("text"), expected)
    quarters = {
        "2º trimestre 2024": date(2024, 6, 1),
        "5º trimestre 2024": None,
        "1º trimestre 0001": None,
    }
    check(spark, dates.parse_quarter_last_month("text"), quarters)


def test_sector_boundaries(spark):
    divisions_by_sector = {
        "MERCADO": "00 04 34 40 44 48",
        "AGRO": "01 03",
        "INDUSTRIA": "05 33 41 43",
        "VAREJO": "45 47",
        "SERVICOS": "49 99",
    }
    expected = {
        f"{division}99999": sector
        for sector, divisions in divisions_by_sector.items()
        for division in divisions.split()
    }
    check(spark, sector_name(sector_number("text")), expected)


def test_location_code_requires_exact_name_match(spark):
    check(
        spark,
        location_code("text"),
        {"Pará": "PA", "Brasil": "BR", "Para": "ND", "Nordeste": "ND", None: "ND"},
    )


def test_parse_decimal_rounds_half_away_from_zero(spark):
    expected = {
        "-1.0000005": Decimal("-1.000001"),
        "7": Decimal(7),
        f"0.0000004{'9' * 50}": Decimal(0),
    }
    expected |= dict.fromkeys(["1,5", "1e3", ".5", "5.", "+1", " 1", "1" * 14])
    check(spark, numbers.parse_decimal("text"), expected)


def test_exact_mean_avoids_floating_point_error(spark):
    values_df = spark.sql("SELECT explode(array(0.10, 0.20, -0.15)) AS value")
    assert (
        values_df.selectExpr(numbers.exact_mean("value")).first()[0]
        == 0.05
        != (0.10 + 0.20 - 0.15) / 3
    )


def test_tokenizes_on_non_letter_characters(spark):
    title = "AÇÃO\N{NO-BREAK SPACE}sobe2x, pre\N{COMBINING ACUTE ACCENT}via"
    check(
        spark,
        text.words("text"),
        {title: ["ação", "sobe", "x", "pre", "via"], "123": []},
    )


def test_contains_any_matches_literal_substrings(spark):
    expected = {"A NOTA.VIVA": True, "notaxviva": False, "d'oeste": True, None: False}
    check(spark, text.contains_any("text", ["nota.viva", "d'o"]), expected)
    check(spark, text.contains_any("text", []), {"anything": False})
