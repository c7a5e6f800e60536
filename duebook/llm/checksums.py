"""SQL predicates for check digit validation. Each takes a SQL expression for a short string without separators."""

from __future__ import annotations


def extract_digits(text: str) -> str:
    """Return a SQL expression that removes all non-digit characters."""
    return f"regexp_replace({text}, '[^0-9]', '')"


def passes_luhn(digits: str) -> str:
    """Build the payment card Luhn check: with every second digit from the right doubled, the digit sum ends in 0."""
    term = "if(place % 2 = 0, int(digit), 2 * int(digit) - if(digit > '4', 9, 0))"
    return f"({_sum_from_right(digits, term)} % 10 = 0)"


def passes_mod_97(iban: str) -> str:
    """Build the IBAN check: with the first four characters moved to the end and A-Z as 10-35, mod 97 equals 1."""
    rotated = f"split(concat(substr({iban}, 5), left({iban}, 4)), '')"
    step = "(rest * if(symbol > '9', 100, 10) + int(conv(symbol, 36, 10))) % 97"
    return f"(aggregate({rotated}, 0, (rest, symbol) -> {step}) = 1)"


def passes_mod_11(digits: str, length: int, top_weight: int) -> str:
    """Validate both check digits of a Brazilian tax id. Weights cycle from 2 to ``top_weight``, right to left."""
    term = f"int(digit) * (2 + place % {top_weight - 1})"
    checks = (
        f"{_sum_from_right(f'left({digits}, {offset})', term)} * 10 % 11 % 10 = int(substr({digits}, {offset + 1}, 1))"
        for offset in (length - 2, length - 1)
    )
    return (
        f"({' AND '.join(checks)} AND {digits} <> repeat(left({digits}, 1), {length}))"
    )


def _sum_from_right(digits: str, term: str) -> str:
    """Return a SQL expression that sums ``term`` over each ``digit`` and its 0-based ``place`` from the right."""
    terms = f"transform(split(reverse({digits}), ''), (digit, place) -> {term})"
    return f"aggregate({terms}, 0, (total, term) -> total + term)"
