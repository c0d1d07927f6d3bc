"""Strict parsing of JSON whose fields may be missing, null or of the wrong type.

Leaf fields are parsed as variants, which preserve their JSON type and distinguish a JSON null from a
missing key. The ``json_*`` functions then accept one type each.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)

from ghg_ledger.functions.numbers import parse_decimal
from ghg_ledger.schemas import DECIMAL

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

# Key for the fields this module injects into JSON text. Randomly generated per process to avoid collisions with input.
_SENTINEL_KEY = f"k{uuid.uuid4().hex}"

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NEXT_BARE_SCALAR = rf'\G((?:"{_STRING_BODY}"|[^-"\w]++)*+)([-+.\w]++)'
_INEXACT_NUMBER = r"(?=-?[0-9.]{39}|-?[0-9.]++[eE])-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once no matter how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def _parse_wrapped(text: Column, schema: StructType) -> Column:
    """Parse ``text`` as an array element followed by a sentinel, since from_json would ignore trailing content."""
    item_schema = StructType([*schema, StructField(_SENTINEL_KEY, BooleanType())])
    wrapper_schema = StructType(
        [
            StructField(_SENTINEL_KEY, ArrayType(item_schema)),
            StructField("misfit", StringType()),
        ]
    )
    return F.from_json(
        F.concat(
            F.lit(f'{{"{_SENTINEL_KEY}":['),
            text,
            F.lit(f',{{"{_SENTINEL_KEY}":true}}]}}'),
        ),
        wrapper_schema,
        _STRICT_JSON_OPTIONS,
    )


def _is_fully_parsed(frame: Column) -> Column:
    items = frame[_SENTINEL_KEY]
    return (
        frame["misfit"].isNull()
        & (F.array_size(items) == 2)
        & F.get(items, 1)[_SENTINEL_KEY]
    )


def _unwrap_value(frame: Column) -> Column:
    return frame[_SENTINEL_KEY][0].dropFields(_SENTINEL_KEY)


def _tag_scalars(text: Column) -> Column:
    """Prefix every string in valid JSON with ``s``, and convert other scalars to strings prefixed with ``j``."""
    return F.regexp_replace(
        F.regexp_replace(text, f'"({_STRING_BODY})"', '"s$1"'),
        _NEXT_BARE_SCALAR,
        '$1"j$2"',
    )


def _parse_leniently(tagged: Column, data_type: DataType) -> Column:
    """Parse tagged JSON one level at a time as strings, so that a type mismatch in one field cannot affect others."""
    if isinstance(data_type, StructType):

        def parse_fields(raw_fields: Column) -> Column:
            return F.struct(
                *(
                    _parse_leniently(
                        raw_fields[f"s{field.name}"], field.dataType
                    ).alias(field.name)
                    for field in data_type
                )
            )

        string_schema = StructType(
            [StructField(f"s{name}", StringType()) for name in data_type.names]
        )
        return F.when(
            tagged.startswith("{"),
            _bind_once(F.from_json(tagged, string_schema), parse_fields),
        )
    if isinstance(data_type, ArrayType):
        items = F.transform(
            F.from_json(tagged, "array<string>"),
            lambda item: _parse_leniently(item, data_type.elementType),
        )
        return F.when(tagged.startswith("["), items)
    untagged = F.substr(tagged, F.lit(2))
    if isinstance(data_type, StringType):
        return F.when(tagged.rlike("^(s|j(?!null))"), untagged)
    # The only array or object ever read from a leaf field is the wrapper added by preserve_number_precision.
    number_wrapper = F.when(
        tagged.startswith(f'{{"s{_SENTINEL_KEY}"'),
        F.replace(tagged, F.lit('"s'), F.lit('"')),
    )
    non_string_json = F.when(tagged.startswith("j"), untagged).when(
        tagged.isNotNull(), number_wrapper.otherwise("{}")
    )
    return F.when(tagged.startswith("s"), untagged.cast("variant")).otherwise(
        F.parse_json(non_string_json)
    )


def parse_json(text: Column, schema_ddl: str) -> Column:
    """Parse ``text`` into the struct defined by ``schema_ddl``; null unless the entire text is a valid JSON object.

    A field that does not match the schema becomes null without affecting other fields. For duplicate
    keys, the last value is used.
    """
    schema = DataType.fromDDL(schema_ddl)

    def parse(text: Column) -> Column:
        is_valid = _bind_once(_parse_wrapped(text, StructType()), _is_fully_parsed)
        fallback = F.when(
            is_valid,
            _bind_once(
                _tag_scalars(text), lambda tagged: _parse_leniently(tagged, schema)
            ),
        )
        return _bind_once(
            _parse_wrapped(text, schema),
            lambda frame: F.when(
                _is_fully_parsed(frame), _unwrap_value(frame)
            ).otherwise(fallback),
        )

    return _bind_once(text, parse)


def preserve_number_precision(text: Column, key: str) -> Column:
    """Preprocess JSON so that :func:`json_number` reads the numbers under ``key`` at full precision.

    Spark parses numbers with an exponent or more than 38 digits as doubles, so those are wrapped as strings.
    """
    key_pattern = "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in key)
    return F.regexp_replace(
        text,
        rf'("{key_pattern}"\s*+:\s*+)({_INEXACT_NUMBER})',
        f'$1{{"{_SENTINEL_KEY}":"$2"}}',
    )


def _cast_if_type(field: Column, expected_type: str, result_type: str) -> Column:
    return F.when(
        F.schema_of_variant(field) == expected_type, field.try_cast(result_type)
    )


def json_string(field: Column) -> Column:
    """Return the field if it is a JSON string, else null."""
    return _cast_if_type(field, "STRING", "string")


def json_boolean(field: Column) -> Column:
    """Return the field if it is JSON ``true`` or ``false``, else null."""
    return _cast_if_type(field, "BOOLEAN", "boolean")


def json_integer(field: Column, result_type: str = "int") -> Column:
    """Return the field if it is a JSON integer that fits ``result_type``, else null."""
    return _cast_if_type(field, "BIGINT", result_type)


def json_number(field: Column) -> Column:
    """Return the field if it is a JSON number that fits ``decimal(38,18)``, else null."""
    decimal_value = F.when(
        ~F.schema_of_variant(field).isin("STRING", "BOOLEAN"), field.try_cast(DECIMAL)
    )
    return F.coalesce(
        decimal_value,
        parse_decimal(F.try_variant_get(field, f"$.{_SENTINEL_KEY}", "string")),
    )
