"""Normalization and validation of variable and node identifiers, which are UUIDs in various formats."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_CANONICAL_UID_PATTERN = (
    r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
)
_HEX_UID_PATTERN = r"\A[0-9a-f]{32}\z"


def canonical_uid(text: Column) -> Column:
    """Normalize ``text`` to a lowercase 8-4-4-4-12 UUID; null if it is not a valid UUID.

    ``urn:`` and ``uuid:`` markers, enclosing braces, hyphens in any position and uppercase hex digits are accepted;
    whitespace is not.
    """
    stripped = F.replace(F.replace(text, F.lit("urn:")), F.lit("uuid:"))
    hex_digits = F.translate(F.btrim(stripped, F.lit("{}")), "ABCDEF-", "abcdef")
    hyphenated = F.regexp_replace(
        hex_digits, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
    )
    return F.when(text.rlike(_CANONICAL_UID_PATTERN), text).when(
        hex_digits.rlike(_HEX_UID_PATTERN), hyphenated
    )


def is_valid_uid(text: Column) -> Column:
    """Return whether ``text`` can be normalized to a UUID; false for null."""
    return canonical_uid(text).isNotNull()


def is_malformed_uid(text: Column) -> Column:
    """Return whether ``text`` is present but cannot be normalized to a UUID; false for null."""
    return text.isNotNull() & canonical_uid(text).isNull()


def pack_uid(uid: Column) -> Column:
    """Encode a canonical uid as 16 bytes, preserving sort order. The 36-character form won't compress in a shuffle."""
    return F.unhex(F.replace(uid, F.lit("-"), F.lit("")))


def unpack_uid(packed: Column) -> Column:
    """Decode the output of :func:`pack_uid` back to a canonical uid."""
    byte_groups = ((1, 4), (5, 2), (7, 2), (9, 2), (11, 6))
    return F.lower(
        F.concat_ws("-", *(F.hex(F.substring(packed, *group)) for group in byte_groups))
    )
