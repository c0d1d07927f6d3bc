"""Column expressions for reported values, whose type, ``valor_tipo``, selects one of three payload columns.

Functions without arguments read those columns by name.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ghg_ledger.functions.numbers import plain_digits
from ghg_ledger.functions.text import recode
from ghg_ledger.vocabulary import (
    LAND_SECTORS,
    LAND_SUBMISSION,
    NOTATION_KEYS,
    OTHER_SECTORS,
    PAYLOAD_COLUMNS,
)


def payload() -> Column:
    """Return a struct for comparing values: the type and its payload, with the other payload columns set to null."""
    fields = [
        f"if(valor_tipo = '{value_type}', {col}, NULL) AS {col}"
        for value_type, col in PAYLOAD_COLUMNS.items()
    ]
    return F.expr(f"struct(valor_tipo, {', '.join(fields)})")


def has_payload() -> Column:
    """Return whether the payload column for the value's type is non-null; false for an unknown type."""
    conditions = [
        f"valor_tipo <=> '{value_type}' AND {col} IS NOT NULL"
        for value_type, col in PAYLOAD_COLUMNS.items()
    ]
    return F.expr(" OR ".join(conditions))


def has_unexpected_payload() -> Column:
    """Return whether any payload column that does not match the value's type is non-null."""
    conditions = [
        f"NOT valor_tipo <=> '{value_type}' AND {col} IS NOT NULL"
        for value_type, col in PAYLOAD_COLUMNS.items()
    ]
    return F.expr(" OR ".join(conditions))


def value_display() -> Column:
    """Format the payload as text; a notation key value gives null unless it is a single known key."""
    display_by_type = {
        "numeric": plain_digits(F.col("valor_numerico")),
        "NK": recode(F.col("valor_nk"), NOTATION_KEYS),
        "dropdown": F.col("valor_dropdown"),
    }
    return recode(F.col("valor_tipo"), display_by_type)


def notation_labels(mask: Column) -> Column:
    """Return the distinct labels of the keys set in ``mask``, sorted and joined by commas."""
    labels = []
    for label in sorted(set(NOTATION_KEYS.values())):
        bits = sum(bit for bit, name in NOTATION_KEYS.items() if name == label)
        labels.append(F.when(mask.bitwiseAND(bits) != 0, label))
    return F.when(mask.isNotNull(), F.concat_ws(",", *labels))


def unknown_notation_bits(mask: Column) -> Column:
    """Return ``mask`` with the bits of all known keys cleared."""
    return mask.bitwiseAND(~sum(NOTATION_KEYS))


def submission_sector(sector: Column) -> Column:
    """Map a catalogue sector to the submission that reports it; null for an unknown sector."""
    return F.when(sector.isin(*LAND_SECTORS), LAND_SUBMISSION).when(
        sector.isin(*OTHER_SECTORS), sector
    )
