"""Parsing of variable names: ``[code and category][subcategory][measure][gas][parameter][unit]``.

Matching is exact and case-sensitive, and whitespace is not trimmed.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ghg_ledger.functions.text import recode
from ghg_ledger.vocabulary import (
    GAS_CODES,
    LAND_KEYWORDS,
    LAND_SECTORS,
    MEASURE_KEYWORDS,
    ROLE_SECTORS,
)

MAX_NAME_LENGTH = 500

# Placeholders stored when a variable's name contains no measure, and when the name is missing.
UNCLASSIFIED_MEASURE = "Sin clasificar"
NAMELESS_PREFIX = "[sin nombre] uid="

# Match a bracketed token, and a category code such as 3.A.1.a or 4(II).A.1 at the start of a token.
_TOKEN_PATTERN = r"\[([^\]]+)\]"
_CATEGORY_CODE_PATTERN = (
    r"\A[0-9]+(\([A-Z]+\))?\.?[A-Z]?[0-9]*(\.[0-9]+)*+(\.[a-z]){0,3}"
)


def role_sector(role_node_uid: Column) -> Column:
    """Look up the sector for a role uid by exact match; null if not found."""
    return recode(role_node_uid, ROLE_SECTORS)


def name_tokens(name: Column) -> Column:
    """Extract the non-empty tokens between ``[`` and the next ``]``; a null name gives an empty array."""
    return F.regexp_extract_all(F.coalesce(name, F.lit("")), F.lit(_TOKEN_PATTERN))


def category_code(tokens: Column) -> Column:
    """Return the category code at the start of the first token, or null."""
    return F.regexp_substr(F.get(tokens, 0), F.lit(_CATEGORY_CODE_PATTERN))


def _first_matching_token(tokens: Column, keywords: Iterable[str]) -> Column:
    return F.get(F.filter(tokens, lambda token: token.isin(*keywords)), 0)


def gas_label(tokens: Column) -> Column:
    """Return the first token that is a gas label, including the label for no gas."""
    return _first_matching_token(tokens, GAS_CODES)


def measure_keyword(tokens: Column, sector: Column) -> Column:
    """Return the first token that is a measure keyword of ``sector``, or null."""
    land_keyword = _first_matching_token(tokens, MEASURE_KEYWORDS + LAND_KEYWORDS)
    return F.when(sector.isin(*LAND_SECTORS), land_keyword).otherwise(
        _first_matching_token(tokens, MEASURE_KEYWORDS)
    )


def display_name(name: Column, uid: Column) -> Column:
    """Return the name truncated to the catalogue's limit, or a placeholder with the uid if it is null or empty."""
    placeholder = F.concat(F.lit(NAMELESS_PREFIX), F.coalesce(uid, F.lit("None")))
    return F.when(name != "", F.substring(name, 1, MAX_NAME_LENGTH)).otherwise(
        placeholder
    )
