"""SQL expressions for string processing."""

from __future__ import annotations

from collections.abc import Iterable

from duebook.functions.sql import literal

_WHITESPACE = " \t\r\n"
_LETTER_RUN = r"\p{L}+"


def is_missing(text: str) -> str:
    """Check whether the text is null or empty."""
    return f"({text} IS NULL OR {text} = '')"


def strip_whitespace(text: str) -> str:
    """Trim leading and trailing spaces, tabs and line breaks."""
    return f"btrim({text}, {literal(_WHITESPACE)})"


def strip_bom(text: str) -> str:
    """Remove a leading byte order mark (BOM), if present."""
    return f"if(startswith({text}, '\\uFEFF'), substr({text}, 2), {text})"


def words(text: str) -> str:
    """Tokenize the text into lowercase runs of Unicode letters; all other characters are delimiters."""
    return f"regexp_extract_all(lower({text}), {literal(_LETTER_RUN)}, 0)"


def contains_any(text: str, substrings: Iterable[str]) -> str:
    """Check whether the lowercased text contains any of the literal substrings. Returns false for null."""
    substring_array = literal(sorted(substrings))
    # The outer lambda only binds the lowercased text, so it is computed once for all substrings.
    return f"(exists(array(lower({text})), lowered -> exists({substring_array}, part -> contains(lowered, part))) IS TRUE)"
