"""Brazilian state names and codes."""

from __future__ import annotations

from duebook.functions.sql import map_lookup

NATIONAL_CODE = "BR"
UNKNOWN_LOCATION = "ND"

# The 26 states and the Federal District, with their official codes.
STATES = {
    "Acre": "AC",
    "Alagoas": "AL",
    "Amapá": "AP",
    "Amazonas": "AM",
    "Bahia": "BA",
    "Ceará": "CE",
    "Distrito Federal": "DF",
    "Espírito Santo": "ES",
    "Goiás": "GO",
    "Maranhão": "MA",
    "Mato Grosso": "MT",
    "Mato Grosso do Sul": "MS",
    "Minas Gerais": "MG",
    "Pará": "PA",
    "Paraíba": "PB",
    "Paraná": "PR",
    "Pernambuco": "PE",
    "Piauí": "PI",
    "Rio de Janeiro": "RJ",
    "Rio Grande do Norte": "RN",
    "Rio Grande do Sul": "RS",
    "Rondônia": "RO",
    "Roraima": "RR",
    "Santa Catarina": "SC",
    "São Paulo": "SP",
    "Sergipe": "SE",
    "Tocantins": "TO",
}

LOCATION_CODES = (*STATES.values(), NATIONAL_CODE, UNKNOWN_LOCATION)


def location_code(name: str) -> str:
    """Map an exact state name to its code, ``Brasil`` to BR, and anything else to ND."""
    return map_lookup(name, {**STATES, "Brasil": NATIONAL_CODE}, UNKNOWN_LOCATION)
