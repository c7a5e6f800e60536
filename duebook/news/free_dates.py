"""Reading dates as people write them, preferring the past.

The text is rewritten word by word into a small neutral vocabulary, so that one set of patterns
serves all languages: ``hace tres días`` and ``vor drei Tagen`` both become ``3 DAY``. Text with a word
outside that vocabulary is not guessed at. All of it is built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from duebook.functions.dates import start_of_day, to_utc
from duebook.functions.sql import columns, case_when, literal, map_lookup, full_match
from duebook.news.date_words import WORD_TO_TOKEN, PHRASE_REPLACEMENTS

_ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñ"
_PLAIN = "aaaaaeeeeiiiiooooouuuucn"

_TIME_OF_DAY = (
    r"(?<!\d)(\d{1,2})[:h](\d\d)(?::(\d\d)(?:[.,]\d+)?|min)?(?!\d)"
    r" ?([ap]m\b)? ?(?:z\b|utc|gmt)?([+-]\d\d:?\d\d)?"
)
_YEAR_FIRST = r"(?<!\d)(\d{4})(?:[-/.年]|(?=\d{4}(?!\d)))(\d{1,2})(?:[-/.月]|(?=\d\d(?!\d)))(\d{1,2})(?!\d)"
_DAY_FIRST = r"(?<![\d/.-])(\d{1,2})[-/.](\d{1,2})(?:[-/.](\d{4}|\d\d))?(?!\d)"
_YEAR_MONTH = r"^(\d{4})(?:[-/](\d{1,2}))?$|^(\d{1,2})[-/](\d{4})$"
_EPOCH = r"1\d{9}(\d{3})?"
_TOKEN = r"\p{L}+|\d+"
_SPACES = r"[\s\p{Z}]+"

_UNIT_SECONDS = {"SECOND": 1, "MINUTE": 60, "HOUR": 3600, "DAY": 86400, "WEEK": 604800}
_UNIT_MONTHS = {"MONTH": 1, "YEAR": 12}
_PART_OF_MONTH = {"EARLY": 1, "MIDDLE": 15, "LATE": 28}
_UNIT = f"(?:{'|'.join([*_UNIT_SECONDS, *_UNIT_MONTHS])})"
_UNKNOWN = "?"

# How tokens change each other's meaning, as patterns with their replacements, in this order.
_CONTEXT_REPLACEMENTS = {
    rf"(?<={_UNIT}) AGO": "",
    rf"DEZ(?= {_UNIT})": "10",
    rf"SEPT(?= {_UNIT})": "7",
    "AGO": "M8",
    "SEPT": "M9",
    "DEZ": "M12",
    r"\bT(\d) ([1-9])\b": "$1$2",
    r"\bT(\d)": r"$1\0",
}
# Counted units, as in "in 2 days"; or one unit or weekday, as in "last week". A bare "days" says too little.
_RELATIVE = rf"(AHEAD )?(\d{{1,4}} {_UNIT} ?){{1,7}}(AHEAD)?|(LAST|AHEAD) {_UNIT}|{_UNIT} (LAST|AHEAD)|(LAST )?W\d( LAST)?"

# A 29 February without a year may lie this many years back.
_MAX_YEARS_BACK = 8


def _extract_group(text: str, pattern: str, index: int = 1) -> str:
    return f"regexp_extract({text}, {literal(pattern)}, {index})"


def _extract_int(text: str, pattern: str, index: int = 1) -> str:
    return f"int(nullif({_extract_group(text, pattern, index)}, ''))"


def _apply_replacements(text: str, replacements: dict[str, str]) -> str:
    for pattern, replacement in replacements.items():
        text = f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"
    return text


def _normalize_text(text: str) -> str:
    plain = f"translate(lower({text}), {literal(_ACCENTED)}, {literal(_PLAIN)})"
    return f"trim({_apply_replacements(plain, {_SPACES: ' ', **PHRASE_REPLACEMENTS})})"


def _duration_expr(units: dict[str, int]) -> str:
    """The summed length of the units that ``_tokens`` names. A unit without a number, as in ``last week``, is one."""
    pattern = rf"(\b\d{{1,4}} )?({'|'.join(units)})"
    length = f"coalesce({_extract_int('part', '[0-9]+', 0)}, 1L) * {map_lookup(_extract_group('part', '[A-Z]+', 0), units)}"
    return f"aggregate(regexp_extract_all(_tokens, {literal(pattern)}, 0), 0L, (total, part) -> total + {length})"


def _time_columns() -> list[Column]:
    """The time of day in ``_text``, its zone, and the ``_rest`` of the text."""
    hour = _extract_int("_text", _TIME_OF_DAY, 1)
    half = _extract_group("_text", _TIME_OF_DAY, 4)
    return columns(
        _hour=f"CASE {half} WHEN 'am' THEN {hour} % 12 WHEN 'pm' THEN {hour} % 12 + 12 ELSE {hour} END",
        _minute=f"coalesce({_extract_int('_text', _TIME_OF_DAY, 2)}, 0)",
        _second=f"coalesce({_extract_int('_text', _TIME_OF_DAY, 3)}, 0)",
        _zone=_extract_group("_text", _TIME_OF_DAY, 5),
        _rest=f"trim(regexp_replace(_text, {literal(_TIME_OF_DAY)}, ' '))",
    )


def _tokens() -> str:
    """The numbers of ``_rest`` and the meanings of its words, separated by spaces."""
    meaning = (
        f"word -> if(word < 'a', word, {map_lookup('word', WORD_TO_TOKEN, _UNKNOWN)})"
    )
    tokens = f"array_join(array_remove(transform(regexp_extract_all(_rest, {literal(_TOKEN)}, 0), {meaning}), ''), ' ')"
    return _apply_replacements(tokens, _CONTEXT_REPLACEMENTS)


def _date_parts_expr(now: str) -> str:
    """The struct of year, month and day that the text names; the year may be missing."""
    first, second, short_year = (
        _extract_int("_rest", _DAY_FIRST, index) for index in (1, 2, 3)
    )
    full_year = f"if({short_year} < 100, year({now}) - pmod(year({now}) - {short_year}, 100), {short_year})"
    part = map_lookup(
        _extract_group("_tokens", "|".join(_PART_OF_MONTH), 0), _PART_OF_MONTH, 1
    )
    year, month, day = (
        _extract_int("_tokens", pattern)
        for pattern in (r"\b(\d{4})\b", r"\bM(\d+)", r"\b(\d{1,2})\b")
    )
    years, months = (
        ", ".join(_extract_int("_rest", _YEAR_MONTH, index) for index in pair)
        for pair in ((1, 4), (2, 3))
    )
    layouts = {
        f"_rest RLIKE {literal(_YEAR_FIRST)}": [
            _extract_int("_rest", _YEAR_FIRST, index) for index in (1, 2, 3)
        ],
        "_tokens RLIKE 'M[0-9]'": [year, month, f"coalesce({day}, {part})"],
        f"_rest RLIKE {literal(_YEAR_MONTH)}": [
            f"coalesce({years})",
            f"coalesce({months}, 1)",
            "1",
        ],
        f"{second} <= 12": [full_year, second, first],
        f"{second} > 12": [full_year, first, second],
    }
    cases = (
        f"WHEN {test} THEN struct({y} AS year, {m} AS month, {d} AS day)"
        for test, (y, m, d) in layouts.items()
    )
    return f"CASE {' '.join(cases)} END"


def _relative_timestamp_expr(now: str) -> str:
    """``now`` moved by the span in the text, or the start of the weekday that it names."""
    sign = "if(contains(_tokens, 'AHEAD'), 1, -1)"
    span = f"make_interval(0, int({sign} * ({_duration_expr(_UNIT_MONTHS)})), 0, 0, 0, 0, {sign} * ({_duration_expr(_UNIT_SECONDS)}))"
    weekday = f"date_sub(date({now}), 1 + pmod(weekday(date({now})) - 1 - {_extract_int('_tokens', 'W([0-6])')}, 7))"
    moment = (
        f"if(_tokens RLIKE {literal(_UNIT)}, {now} + {span}, {start_of_day(weekday)})"
    )
    return f"CASE WHEN {full_match('_tokens', _RELATIVE)} THEN {moment} END"


def _timestamp_candidates(now: str) -> dict[str, str]:
    """The local time for each kind of date; at most one of them is not null."""

    def in_year(year: str) -> str:
        return f"try_make_timestamp_ntz({year}, _date.month, _date.day, coalesce(_hour, 0), _minute, _second)"

    def on_day(day: str) -> str:
        return f"try_make_timestamp_ntz(year({day}), month({day}), day({day}), _hour, _minute, _second)"

    def last_before_now(times: str) -> str:
        return f"array_max(filter({times}, time -> time <= {now}))"

    epoch = "timestampadd(SECOND, int(left(_text, 10)), TIMESTAMP_NTZ'1970-01-01')"
    recent_years = f"transform(sequence(0, {_MAX_YEARS_BACK}), back -> {in_year(f'year({now}) - back')})"
    recent_days = (
        f"array({on_day(f'date({now})')}, {on_day(f'date_sub(date({now}), 1)')})"
    )
    return {
        "absolute": f"if({full_match('_text', _EPOCH)}, {epoch}, {in_year('_date.year')})",
        "partial": f"CASE WHEN _date IS NOT NULL AND _date.year IS NULL THEN {last_before_now(recent_years)} END",
        "relative": (
            "CASE WHEN _date IS NOT NULL THEN NULL WHEN _hour IS NULL THEN _moment"
            f" WHEN _moment IS NOT NULL THEN {on_day('date(_moment)')}"
            f" WHEN _tokens = '' THEN {last_before_now(recent_days)} END"
        ),
    }


def with_free_text_dates(rows: DataFrame, text: str, now: str) -> DataFrame:
    """Add ``published_at`` (UTC) as read from ``text`` at the time ``now``, and its ``date_kind``.

    The kinds are 'absolute', 'partial' (no year, so its last occurrence), 'relative' and 'unknown'.
    Numbers are read day first unless that is impossible. A weekday is the last one before today.
    """
    readings = _timestamp_candidates(now)
    understood = f"NOT contains(_tokens, {literal(_UNKNOWN)})"
    kinds = {
        "unknown": "published_at IS NULL",
        **{kind: f"_{kind} IS NOT NULL" for kind in readings},
    }
    return (
        rows.select("*", *columns(_text=_normalize_text(text)))
        .select("*", *_time_columns())
        .select("*", *columns(_tokens=_tokens()))
        .select(
            "*",
            *columns(
                _date=_date_parts_expr(now), _moment=_relative_timestamp_expr(now)
            ),
        )
        .select(
            "*", *columns(**{f"_{kind}": reading for kind, reading in readings.items()})
        )
        .select(
            "*",
            *columns(_utc=to_utc("coalesce(_absolute, _partial, _relative)", "_zone")),
        )
        .select(
            "*",
            *columns(
                published_at=f"if({understood} AND year(date(_utc)) BETWEEN 1 AND 9999, _utc, NULL)"
            ),
        )
        .selectExpr(*rows.columns, f"{case_when(kinds)} AS date_kind", "published_at")
    )
