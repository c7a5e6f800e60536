"""Economic sectors by CNAE industry code."""

from __future__ import annotations

from duebook.functions.sql import case_when, literal

# CNAE division ranges (the first two digits) for each sector, ordered by sector number.
DIVISIONS = {
    "AGRO": [(1, 3)],
    "INDUSTRIA": [(5, 33), (41, 43)],
    "VAREJO": [(45, 47)],
    "SERVICOS": [(49, 99)],
}
SECTORS = (*DIVISIONS, "MERCADO")
REASON_SECTORS = (*DIVISIONS, "OUTROS")


def sector_number(cnae: str) -> str:
    """Map a CNAE code to its 1-based index in ``SECTORS``; unmatched divisions default to the last sector."""
    division = f"substr({cnae}, 1, 2)"
    conditions = {
        number: " OR ".join(
            f"{division} BETWEEN '{low:02}' AND '{high:02}'" for low, high in ranges
        )
        for number, ranges in enumerate(DIVISIONS.values(), start=1)
    }
    return case_when(conditions, len(SECTORS))


def sector_name(number: str, names: tuple[str, ...] = SECTORS) -> str:
    """Look up the name for a sector number."""
    return f"element_at({literal(names)}, {number})"
