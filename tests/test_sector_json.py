"""Tests for reading and writing sector JSON. The malformed documents are synthetic."""

import json
from decimal import ROUND_HALF_UP, Context, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ghg_ledger.sources.sector_json import (
    with_document_stats,
    flatten_values,
    parse_documents,
)
from tests.deliveries import document, element
from tests.support import collect_rows, create_table_df, uid


def parse_json_texts(spark, *texts):
    return parse_documents(
        create_table_df(
            spark, "raw_sector_json", [{"contenido": text} for text in texts]
        )
    )


def flatten(spark, *elements):
    return flatten_values(
        parse_json_texts(spark, f'{{"data": {{"values": [{", ".join(elements)}]}}}}')
    )


def test_only_well_formed_documents_with_values_array_are_readable(spark):
    valid_doc = document(element(uid(1), 1990, 1))
    readable = [
        valid_doc,
        f" {valid_doc}\n",
        '{"data": {"values": []}}',
        '{"version": 3, "data": {"values": [7]}}',
    ]
    unreadable = [
        valid_doc[:-1],
        valid_doc[:-20],
        valid_doc + "}",
        valid_doc + " x",
        valid_doc + valid_doc,
        f"[{valid_doc}]",
        valid_doc.replace('"', "'"),
    ]
    unreadable += [
        "",
        "null",
        '{"data": {"values": {}}}',
        '{"data": {"values": ""}}',
        valid_doc.replace(": 1}", ": NaN}"),
    ]
    unreadable += [
        valid_doc + suffix
        for suffix in (',"x":1', ',"closed":true} garbage', ",1", '],"x":[1', "]}")
    ]
    readable_flags = [
        is_readable
        for _, is_readable in collect_rows(
            parse_json_texts(spark, *readable, *unreadable), "id", "legible"
        )
    ]
    assert readable_flags == [True] * len(readable) + [False] * len(unreadable)


def test_document_stats_use_only_integer_years_and_are_null_for_malformed_json(spark):
    text = document(
        *[element(uid(1), year, 1) for year in (1800, 2001, "1700", 3000.0, None)]
    )
    stats_df = with_document_stats(
        parse_json_texts(spark, text, text[:-2], '{"data": {"values": []}}')
    )
    assert collect_rows(
        stats_df,
        "id",
        "anho_desde",
        "anho_hasta",
        "metadata_ver",
        "data_version",
        "valores",
    ) == [
        (1, 1800, 2001, "1.30.4", "1", 5),
        (2, None, None, None, None, None),
        (3, None, None, None, None, 0),
    ]


def test_numeric_values_preserve_decimal_precision(spark):
    cases = {
        "28547.297770043415132798": "28547.297770043415132798",
        "1.234567890123456789012E+3": "1234.567890123456789012",
        "-0.0000000000000000005": "-0.000000000000000001",
        "12345678901234567890": "12345678901234567890",
        "1." + "1" * 50: "1.111111111111111111",
        "5e-400": "0",
    }
    invalid_values = [
        "1e20",
        "99999999999999999999.9999999999999999995",
        '"12.5"',
        "true",
        "[1]",
        '{"value": 1e3}',
    ]
    values_df = flatten(
        spark,
        *[
            f'{{"type": "numeric", "value" : {value}}}'
            for value in [*cases, *invalid_values]
        ],
    )
    actual = [number for _, number in collect_rows(values_df, "pos", "valor_numerico")]
    assert actual == [*map(Decimal, cases.values()), *[None] * len(invalid_values)]


def test_invalid_field_or_element_does_not_affect_others(spark):
    values_df = flatten(
        spark,
        '{"variable_uid": 5, "year": "1990", "type": "NK", "value": 256}',
        '"text"',
        "null",
        '{"year": 1991, "type": "NK", "value": 256.0}',
        '{"year": 4294967296, "type": "dropdown", "value": "\\"value\\":1e3"}',
        '{"variable_uid": "u", "type": "dropdown", "value": null}',
    )
    assert collect_rows(
        values_df,
        "pos",
        "variable_uid",
        "anho",
        "valor_nk",
        "valor_dropdown",
        "con_valor",
    ) == [
        (0, None, None, 256, None, True),
        (1, None, None, None, None, False),
        (2, None, None, None, None, False),
        (3, None, 1991, None, None, True),
        (4, None, None, None, '"value":1e3', True),
        (5, "u", None, None, None, False),
    ]


def test_duplicate_key_uses_last_value(spark):
    assert collect_rows(flatten(spark, '{"year": 1990, "year": 1991}'), "anho") == [
        (1991,)
    ]


def test_other_input_keys_cannot_override_value(spark):
    values_df = flatten(
        spark,
        '{"type": "numeric", "value": 1, "_digits": "999"}',
        '{"type": "numeric", "value": "abc", "_digits": "5"}',
        '{"type": "numeric", "value": 1e3, "value": 5}',
    )
    assert collect_rows(values_df, "pos", "valor_numerico") == [
        (0, 1),
        (1, None),
        (2, 5),
    ]


def test_non_object_element_alongside_duplicate_keys_causes_no_data_loss(spark):
    values_df = flatten(
        spark,
        "7",
        '{"year": 1990, "year": 1991}',
        '{"type": [{"a": 1, "a": 2}], "year": 1992}',
    )
    assert collect_rows(values_df, "pos", "anho") == [(0, None), (1, 1991), (2, 1992)]


def json_object(pairs):
    return "{" + ", ".join(f'"{key}" :{value}' for key, value in pairs) + "}"


def json_list(items):
    return f"[{','.join(items)}]"


KEYS = st.sampled_from(
    ["variable_uid", "year", "type", "value", "valu\\u0065", "description", "_digits"]
)
NUMBERS = st.from_regex(
    r"-?(0|[1-9][0-9]{0,21})(\.[0-9]{1,30})?([eE][+-]?[0-9])?", fullmatch=True
)
STRINGS = st.text('{}[]",:\\ej1é', max_size=6).map(json.dumps)
SCALARS = NUMBERS | STRINGS | st.sampled_from(["null", "true", "1990", '"NK"'])
JSON_VALUES = st.recursive(
    SCALARS,
    lambda children: st.lists(children).map(json_list)
    | st.lists(st.tuples(KEYS, children)).map(json_object),
    max_leaves=3,
)
TYPES = st.sampled_from(['"numeric"', '"NK"', '"dropdown"'])
TYPED_ELEMENT_PARTS = st.tuples(
    TYPES, SCALARS, st.lists(st.tuples(KEYS, JSON_VALUES), max_size=3)
)
ELEMENTS = TYPED_ELEMENT_PARTS.map(
    lambda parts: json_object([("type", parts[0]), ("value", parts[1]), *parts[2]])
)
DOCUMENTS = (
    st.lists(ELEMENTS, max_size=3) | st.lists(ELEMENTS | JSON_VALUES, max_size=3)
).map(
    lambda items: json_object([("data", json_object([("values", json_list(items))]))])
)
CORRUPTED_DOCUMENTS = st.tuples(
    DOCUMENTS, st.integers(0, 200), st.text('{}[]",:0x ', max_size=2)
).map(lambda parts: parts[0][: parts[1]] + parts[2] + parts[0][parts[1] + 1 :])


def parse_reference_elements(text):
    """Return the typed elements of a document, or None if it is unreadable."""
    try:
        items = json.loads(text, parse_float=Decimal)["data"]["values"]
    except (ValueError, KeyError, TypeError):
        return None

    def parse_element(item):
        value_type = item.get("type")
        value = item.get("value")
        number = None
        if (
            value_type == "numeric"
            and type(value) in (int, Decimal)
            and abs(value) < 10**21
        ):
            number = Decimal(value).quantize(
                Decimal("1e-18"), ROUND_HALF_UP, Context(prec=60)
            )
        raw_fields = map(item.get, ("variable_uid", "type", "description", "value"))
        variable_uid, value_type, description, dropdown_value = (
            field if isinstance(field, str) else None for field in raw_fields
        )
        year, notation_key = (
            x if type(x) is int and -(2**31) <= x < 2**31 else None
            for x in (item.get("year"), value)
        )
        number = number if number is not None and number.adjusted() < 20 else None
        return (
            variable_uid,
            year,
            value_type,
            number,
            notation_key if value_type == "NK" else None,
            dropdown_value if value_type == "dropdown" else None,
            description,
        )

    return (
        [parse_element(item if isinstance(item, dict) else {}) for item in items]
        if isinstance(items, list)
        else None
    )


def test_generated_documents_match_python_reference_parser(spark):
    texts = []

    # Only collect the examples here so that a single Spark job can parse them all.
    @settings(
        max_examples=600,
        database=None,
        derandomize=True,
        suppress_health_check=list(HealthCheck),
    )
    @given(DOCUMENTS | CORRUPTED_DOCUMENTS)
    def draw(text):
        texts.append(text)

    draw()
    parsed_df = parse_json_texts(spark, *texts)
    actual = {
        doc_id: [] if is_readable else None
        for doc_id, is_readable in collect_rows(parsed_df, "id", "legible")
    }
    for doc_id, _, *fields in collect_rows(
        flatten_values(parsed_df, "id").drop("con_valor")
    ):
        actual[doc_id].append(tuple(fields))
    for doc_id, text in enumerate(texts, 1):
        assert actual[doc_id] == parse_reference_elements(text), text
