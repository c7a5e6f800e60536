"""Numeric parsers and order-independent aggregates."""

from __future__ import annotations

from duebook.functions.sql import full_match


def zero_if_missing(value: str) -> str:
    """Replace a null or NaN double with 0."""
    return f"coalesce(nanvl({value}, 0D), 0D)"


def to_money(value: str) -> str:
    """The double as decimal(15,2); null if it does not fit. Spark's cast goes through text, which whole cents skip."""
    cents = f"rint({value} * 100)"
    fast_cast = f"cast(cast(bigint({cents}) AS decimal(15,0)) * 0.01 AS decimal(15,2))"
    return f"if(abs({value}) < 1e12 AND {cents} / 100 = {value}, {fast_cast}, try_cast({value} AS decimal(15,2)))"


def parse_double(text: str) -> str:
    """Parse a string such as ``-12.50`` as a double; null for any other notation."""
    pattern = r"-?\d+(\.\d+)?"
    return f"CASE WHEN {full_match(text, pattern)} THEN try_cast({text} AS double) END"


def parse_decimal(text: str) -> str:
    """Parse like ``parse_double``, but with up to 13 integer digits, rounding half away from zero to six places."""
    pattern = r"-?\d{1,13}(\.\d+)?"
    return f"CASE WHEN {full_match(text, pattern)} THEN try_cast({text} AS decimal(20,6)) END"


def exact_ratio(total: str, count: str, scale: int = 2) -> str:
    """Return the double nearest to ``total / count`` for a decimal total with the given ``scale``.

    Both operands are scaled to integers before dividing, so the result is rounded only once. A mean of
    exactly 0.05 therefore equals the literal 0.05, and casting it to a decimal breaks ties as
    exact arithmetic would. Returns null when ``count`` is 0.
    """
    scale_factor = 10**scale
    return (
        f"try_divide(double(({total}) * {scale_factor}), ({count}) * {scale_factor}D)"
    )


def exact_mean(value: str, scale: int = 2) -> str:
    """Average a decimal column using ``exact_ratio``."""
    return exact_ratio(f"sum({value})", f"count({value})", scale)


def mean_score(value: str) -> str:
    """Average scale-4 scores up to 1 like ``exact_mean``, avoiding a decimal sum that would overflow at 10 ** 11."""
    return f"try_divide(double(sum(bigint({value} * 10000))), count({value}) * 10000D)"


def money_sum(amount: str, condition: str | None = None) -> str:
    """Sum amounts as decimal(25,2). With ``condition``, sum only matching rows and return 0 if there are none."""
    total = (
        f"coalesce(sum(if({condition}, {amount}, NULL)), 0)"
        if condition
        else f"sum({amount})"
    )
    return f"cast({total} AS decimal(25,2))"
