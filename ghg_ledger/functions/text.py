"""Normalization and value mapping for manually entered text."""

import unicodedata
from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The alphabets, their accents and the letter-like symbols lie below this code point.
_FOLDING_CODE_POINT_LIMIT = 0x2190


@cache
def _build_translation_table() -> tuple[str, str]:
    """Return arguments for ``translate`` that lowercase letters, strip accents and remove combining marks."""
    replacements, combining_marks = {}, []
    for char in map(chr, range(_FOLDING_CODE_POINT_LIMIT)):
        decomposed = unicodedata.normalize("NFD", char)
        normalized = "".join(
            part for part in decomposed if not unicodedata.combining(part)
        ).lower()
        if not normalized:
            combining_marks.append(char)
        elif len(normalized) == 1 and normalized != char:
            replacements[char] = normalized
    return "".join([*replacements, *combining_marks]), "".join(replacements.values())


def fold_name(name: Column) -> Column:
    """Trim and lowercase ``name``, and strip both precomposed and combining accents."""
    return F.translate(F.trim(name), *_build_translation_table())


def is_blank(text: Column) -> Column:
    """Return whether ``text`` is null, empty or only spaces."""
    return text.isNull() | (F.trim(text) == "")


def recode(value: Column, mapping: Mapping[object, object]) -> Column:
    """Look up ``value`` in ``mapping`` by exact match; null if not found."""
    (first_key, first_code), *remaining_items = mapping.items()
    recoded = F.when(value == first_key, first_code)
    for key, code in remaining_items:
        recoded = recoded.when(value == key, code)
    return recoded
