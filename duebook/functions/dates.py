"""Strict date and timestamp parsers.

Each returns null unless the input is a valid date in exactly the expected format. Timestamps are
TIMESTAMP_NTZ values in UTC, so results do not depend on the session time zone.
"""

from __future__ import annotations

from duebook.functions.sql import literal, map_lookup, full_match

# Month names used by the statistics office, and month abbreviations used in RSS feeds.
PORTUGUESE_MONTHS = "janeiro fevereiro março abril maio junho julho agosto setembro outubro novembro dezembro".split()
RSS_MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()

# Minutes per relative time unit, keyed by the first three letters of its English or Portuguese name.
_UNIT_MINUTES = {
    "min": 1,
    "hou": 60,
    "hor": 60,
    "day": 1440,
    "dia": 1440,
    "wee": 10080,
    "sem": 10080,
}

_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_DAY_FIRST_DATE = rf"\d\d/\d\d/{_YEAR}"
_HOUR = r"([01]\d|2[0-3])"
_TIME_OF_DAY = rf"{_HOUR}:[0-5]\d:[0-5]\d"
_ISO_TIMESTAMP = rf"(?i){_ISO_DATE}T{_TIME_OF_DAY}(Z|[+-]{_HOUR}:[0-5]\d)?"
_RSS_TIMESTAMP = rf"(?i)(mon|tue|wed|thu|fri|sat|sun), \d\d [a-z]{{3}} {_YEAR} {_TIME_OF_DAY} (GMT|[+-]{_HOUR}[0-5]\d)"
_RELATIVE_TIME = r"\d{1,4} (minute|hour|day|week|month)s? ago|há \d{1,4} ((minuto|hora|dia|semana)s?|mês|meses)"


def start_of_day(date_expr: str) -> str:
    """Convert a date to a timestamp at midnight."""
    return f"cast({date_expr} AS timestamp_ntz)"


def year_month(date_expr: str) -> str:
    """Format a date as yyyy-MM."""
    return f"substr(string({date_expr}), 1, 7)"


def parse_iso_date(text: str) -> str:
    """Parse a yyyy-MM-dd date."""
    return f"CASE WHEN {full_match(text, _ISO_DATE)} THEN try_cast({text} AS date) END"


def parse_day_first_date(text: str) -> str:
    """Parse a dd/MM/yyyy date."""
    iso_text = (
        f"concat_ws('-', substr({text}, 7), substr({text}, 4, 2), substr({text}, 1, 2))"
    )
    return f"CASE WHEN {full_match(text, _DAY_FIRST_DATE)} THEN try_cast({iso_text} AS date) END"


def to_utc(local_ts: str, offset: str) -> str:
    """Convert a local timestamp to UTC given an ``offset`` such as -0300 or -03:00; other values mean UTC."""
    hhmm = f"if(left({offset}, 1) IN ('+', '-'), try_cast(replace({offset}, ':') AS int), 0)"
    return f"timestampadd(MINUTE, -int({hhmm} DIV 100 * 60 + {hhmm} % 100), {local_ts})"


def parse_iso_timestamp(text: str) -> str:
    """Parse a yyyy-MM-ddTHH:mm:ss timestamp with an optional Z or UTC offset."""
    local_ts = f"try_cast(concat(substr({text}, 1, 10), ' ', substr({text}, 12, 8)) AS timestamp_ntz)"
    return f"CASE WHEN {full_match(text, _ISO_TIMESTAMP)} THEN {to_utc(local_ts, f'substr({text}, 20)')} END"


def parse_rss_timestamp(text: str) -> str:
    """The time in ``Tue, 02 Dec 2025 14:05:00 GMT``, also with an offset; the weekday is not checked."""
    month_numbers = {
        name: str(number) for number, name in enumerate(RSS_MONTHS, start=1)
    }
    month = map_lookup(f"lower(substr({text}, 9, 3))", month_numbers)
    timestamp_text = f"concat(substr({text}, 13, 4), '-', {month}, '-', substr({text}, 6, 2), substr({text}, 17, 9))"
    utc_ts = to_utc(
        f"try_cast({timestamp_text} AS timestamp_ntz)", f"substr({text}, 27)"
    )
    return f"CASE WHEN {full_match(text, _RSS_TIMESTAMP)} THEN {utc_ts} END"


def parse_absolute_time(text: str) -> str:
    """Parse an ISO timestamp, falling back to midnight on a yyyy-MM-dd or dd/MM/yyyy date."""
    return f"coalesce({parse_iso_timestamp(text)}, {start_of_day(parse_iso_date(text))}, {start_of_day(parse_day_first_date(text))})"


def parse_relative_time(text: str, now: str) -> str:
    """Parse lowercase text such as ``3 hours ago`` or ``há 2 meses`` into a timestamp relative to ``now``."""
    count = f"try_cast(regexp_extract({text}, '[0-9]+', 0) AS int)"
    unit_minutes = map_lookup(
        f"regexp_extract({text}, '[0-9] (...)', 1)", _UNIT_MINUTES
    )
    resolved_ts = f"coalesce(timestampadd(MINUTE, -{count} * {unit_minutes}, {now}), timestampadd(MONTH, -{count}, {now}))"
    return f"CASE WHEN {full_match(text, _RELATIVE_TIME)} THEN {resolved_ts} END"


def parse_period_year(text: str) -> str:
    """Extract the trailing year (1000 to 9999) from a period label such as ``março 2024``."""
    last_word = f"substring_index({text}, ' ', -1)"
    return f"CASE WHEN {full_match(last_word, '[1-9][0-9]{3}')} THEN try_cast({last_word} AS int) END"


def parse_period_start(text: str) -> str:
    """The first day of ``março 2024``, or of the last month of ``nov-dez-jan 2024``.

    A period that has a year but does not begin with a month is dated in January.
    """
    month_numbers = {
        spelling: number
        for number, name in enumerate(PORTUGUESE_MONTHS, start=1)
        for spelling in (name, name[:3])
    }
    month = map_lookup(
        f"substring_index(lower(substring_index({text}, ' ', 1)), '-', -1)",
        month_numbers,
        1,
    )
    return f"make_date({parse_period_year(text)}, {month}, 1)"


def parse_quarter_last_month(text: str) -> str:
    """The first day of the last month of ``2º trimestre 2024``; null for any other period."""
    first_day = f"make_date({parse_period_year(text)}, 3 * instr({literal('1234')}, substr({text}, 1, 1)), 1)"
    return f"CASE WHEN {full_match(text, '[1-4]º trimestre [0-9]{4}')} THEN {first_day} END"
