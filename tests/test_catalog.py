"""Tests for reading, parsing and loading the variable catalog. The corrupt files are synthetic."""

import csv
import json
import lzma
from pathlib import Path

import pyarrow as pa
import pytest

from ghg_ledger.operators.catalog import parse_variables
from ghg_ledger.operators.sector_classifier import predict_sectors
from ghg_ledger.plans.catalog_load import add_other_variables, load_land_variables
from ghg_ledger.queries import catalog, load_equivalent_sql
from ghg_ledger.sources.catalog_files import (
    RECORD_FLAG_KEYS,
    RECORD_TEXT_KEYS,
    read_catalogs,
    records_from_files,
    release_info,
)
from ghg_ledger.sources.tables import read_table
from ghg_ledger.table_names import VARIABLES
from tests.deliveries import (
    read_archived_files,
    build_catalog_file,
    inbox,
    read_reference_release,
    record,
)
from tests.support import (
    assert_same_rows,
    collect_rows,
    get_sample_extract_path,
    run_equivalent_sql,
    create_table_df,
    uid,
)

# Maps each variable name to its expected (code, measure, gas, parameter, unit, measure fallback flag).
VARIABLE_NAME_CASES = {
    "[3.A.1.a. Dairy][Total][Emissions][CH₄][none][kt]": (
        "3.A.1.a",
        "Emissions",
        "CH4",
        "none",
        "kt",
        False,
    ),
    "[3. Farms][Total][Method][no gas][Population][1000s]": (
        "3.",
        "Population",
        None,
        "Population",
        "1000s",
        False,
    ),
    "[4(II).A.1 Drained][Organic][Method][N₂O][none][kt]": (
        "4(II).A.1",
        "Method",
        "N2O",
        "none",
        "kt",
        False,
    ),
    "[1.A.3.b.iii. Trucks][Diesel][Emissions][CO2][none][kt]": (
        "1.A.3.b.i",
        "Emissions",
        None,
        "none",
        "kt",
        False,
    ),
    "[Dairy][no gas][Area][CO₂][ha]": (None, "Area", None, "CO₂", "ha", False),
    "[2006 method][x][y]": ("2006", "y", None, "x", "y", False),
    "[5.A][][kt]": ("5.A", "5.A", None, "5.A", "kt", True),
    "[a [b] c][d]": (None, "a [b", None, "a [b", "d", True),
    "[Subtotal]": (None, "Subtotal", None, None, "Subtotal", True),
    "[Area]": (None, "Area", None, None, "Area", False),
    "plain text": (None, "Sin clasificar", None, None, None, True),
}


def parse_catalog_records(spark, *records):
    parsed_df = parse_variables(
        records_from_files(
            read_catalogs(inbox(spark, {"a.json.lzma": build_catalog_file(*records)}))
        )
    )
    return parsed_df.orderBy("orden").collect()


def read_csv_rows(warehouse, report_name):
    files = Path(warehouse.root.path, "reports", report_name).glob("*/*.csv")
    return [
        row
        for file in files
        for row in csv.DictReader(file.read_text(encoding="utf-8-sig").splitlines())
    ]


def test_parses_variable_names_into_components(spark):
    rows = parse_catalog_records(
        spark, *[record(uid(1), name=name) for name in VARIABLE_NAME_CASES]
    )
    components = [
        (
            r.codigo_ipcc,
            r.medida,
            r.gas_codigo,
            r.parametro,
            r.unidad,
            r.medida_fallback,
        )
        for r in rows
    ]
    assert (
        dict(zip(VARIABLE_NAME_CASES, components, strict=True)) == VARIABLE_NAME_CASES
    )


def test_parser_handles_land_keywords_long_names_placeholders_and_flags(spark):
    wood_name = "[4.G][Sawnwood][Other][Annual domestic harvest][m3]"
    land_row, energy_row, long_name_row, empty_name_row, null_name_row = (
        parse_catalog_records(
            spark,
            record(uid(1), "lulucf", wood_name),
            record(uid(2), "energy", wood_name, is_editable=None, is_calculated=True),
            record(uid(3), name="🌳" * 600 + "[kt]"),
            record("u", name=""),
            record(None, name=None),
            record(uid(4), "no such role"),
            "not a record",
        )
    )
    assert (land_row.medida, energy_row.medida) == ("Annual domestic harvest", "Other")
    assert (land_row.es_calculada, land_row.es_editable, land_row.nke_permitido) == (
        False,
        True,
        True,
    )
    assert (energy_row.es_calculada, energy_row.es_editable) == (True, None)
    assert (long_name_row.nombre_completo, long_name_row.unidad) == ("🌳" * 500, "kt")
    assert (empty_name_row.nombre_completo, null_name_row.nombre_completo) == (
        "[sin nombre] uid=u",
        "[sin nombre] uid=None",
    )


def test_only_intact_files_with_variable_list_are_readable(spark):
    valid_content = build_catalog_file(record(uid(1)), container=lzma.FORMAT_ALONE)
    readable = {
        "a": valid_content,
        "b": lzma.compress(b'{"Metadata": [{"variable": [1, null]}, 7]}'),
    }
    invalid_payloads = [
        b'{"Metadata": []}',
        b'{"Metadata": [{"version": {"name": "x"}}]}',
        b'{"Metadata": [{"variable": []}]',
        b"\xff",
    ]
    unreadable = dict(
        zip(
            "cdefgh",
            [valid_content[:-4], b"", *map(lzma.compress, invalid_payloads)],
            strict=True,
        )
    )
    files_df = inbox(
        spark,
        {
            f"{name}.json.lzma": content
            for name, content in (readable | unreadable).items()
        },
    )
    assert [row[1:] for row in collect_rows(release_info(read_catalogs(files_df)))] == [
        (True, "1.30.4", "2025-01-31", 1),
        (True, None, None, 2),
        *[(False, None, None, None)] * len(unreadable),
    ]


def test_incremental_load_is_idempotent(spark, warehouse):
    warehouse.replace(
        VARIABLES,
        create_table_df(
            spark, VARIABLES, [{"variable_etf_id": 2**40, "variable_uid": uid(1)}]
        ),
    )
    files_df = inbox(
        spark,
        {
            "a.json.lzma": build_catalog_file(
                record(uid(1), "energy"), record(uid(2), "ippu"), record(uid(3))
            )
        },
    )
    outcomes = [add_other_variables(warehouse, files_df) for _ in range(2)]
    assert [
        (outcome.result, outcome.counters["total_insertadas"]) for outcome in outcomes
    ] == [("ok", 1), ("ok", 0)]
    assert collect_rows(
        warehouse.read(VARIABLES), "variable_etf_id", "variable_uid"
    ) == [(2**40, uid(1)), (2**40 + 1, uid(2))]


@pytest.fixture(scope="module")
def releases(data_dir):
    return {
        path: read_reference_release(content)
        for path, content in read_archived_files(data_dir, ".json.lzma").items()
    }


@pytest.fixture(scope="module")
def records(releases):
    return [
        (path, pos, item)
        for path, release in releases.items()
        if release
        for pos, item in enumerate(release["variable"])
    ]


def test_release_info_matches_reference_parser(spark, data_dir, releases):
    def summarize_release(release):
        version = release.get("version", {})
        return (
            True,
            version.get("name"),
            version.get("publication_date"),
            len(release["variable"]),
        )

    expected = [
        (path, *(summarize_release(release) if release else (False, None, None, None)))
        for path, release in releases.items()
    ]
    assert collect_rows(catalog.catalog_release_info(spark, data_dir)) == expected


def test_records_match_reference_parser(spark, data_dir, records):
    expected = [
        (path, pos, *map(item.get, RECORD_TEXT_KEYS + RECORD_FLAG_KEYS))
        for path, pos, item in records
    ]
    assert collect_rows(catalog.catalog_read_records(spark, data_dir)) == expected


@pytest.mark.parametrize("incremental", [False, True])
def test_file_loads_match_sql_over_reference_records(
    spark, data_dir, duck, records, incremental
):
    raw_rows = [
        {
            "registro_id": record_id,
            "atributos": json.dumps(item),
            **{key: item.get(key) for key in RECORD_TEXT_KEYS},
        }
        for record_id, (_, _, item) in enumerate(records)
    ]
    duck.register("raw_catalogo", pa.Table.from_pylist(raw_rows))
    expected = duck.sql(
        f"""WITH stored AS (SELECT * FROM dim_variables_etf WHERE {incremental})
            SELECT * REPLACE (canonical AS variable_uid, canonical_node AS node_uid),
                   (SELECT coalesce(max(variable_etf_id), 0) FROM stored)
                   + row_number() OVER (ORDER BY registro_id) AS variable_etf_id
            FROM ({load_equivalent_sql("load_verdicts")}) WHERE verdict = 'loaded' AND incremental = {incremental}
            UNION ALL BY NAME SELECT * FROM stored"""
    ).to_arrow_table()
    actual_df = (
        catalog.catalog_incremental_load if incremental else catalog.catalog_full_load
    )(spark, data_dir)
    assert_same_rows(actual_df, expected.select(actual_df.columns))


def test_load_audit_matches_sql_and_includes_json_counters(spark, data_dir, duck):
    audit_df = catalog.catalog_load_audit(spark, data_dir)
    assert_same_rows(
        audit_df.drop("detalle"), run_equivalent_sql(duck, "catalog_load_counters")
    )
    for row in audit_df.collect():
        detail = json.loads(row.detalle)
        assert (detail["metadata_ver"], detail["total_insertadas"]) == (
            "1.30.4",
            row.total_insertadas,
        )
        assert detail["tiempo_seg"] >= 0
        assert sum(detail["por_sector"].values()) >= row.total_insertadas


@pytest.mark.parametrize(("scale", "accuracy"), [("sf0.001", 0.7), ("sf0.01", 0.9)])
def test_classifier_meets_accuracy_threshold_on_held_out_roles(spark, scale, accuracy):
    predictions = collect_rows(
        catalog.variable_sector_classifier(spark, get_sample_extract_path(scale))
    )
    matches = [
        declared == predicted for _, declared, predicted in predictions if declared
    ]
    assert sum(matches) >= accuracy * len(matches)
    assert all(predicted for *_, predicted in predictions)
    assert (
        len(predictions)
        == read_table(spark, get_sample_extract_path(scale), "raw_catalogo")
        .filter("name != ''")
        .count()
    )


def test_classifier_handles_sectors_missing_from_training_data(spark):
    examples = {
        "[5.A Landfills]": "waste",
        "[1.A Boilers]": "energy",
        "[9 Boilers]": "unknown",
    }
    variables_df = create_table_df(
        spark,
        VARIABLES,
        [{"nombre_completo": name, "sector": s} for name, s in examples.items()],
    )
    records_df = create_table_df(
        spark,
        "raw_catalogo",
        [{"name": name} for name in ("old LANDFILLS", "[1.B Other]", "", None)],
    )
    predictions_df = predict_sectors(
        variables_df, records_df.withColumnRenamed("registro_id", "orden")
    )
    assert collect_rows(predictions_df) == [(1, None, "waste"), (2, None, "energy")]


def test_classifier_retains_all_predictive_terms_in_large_vocabulary(spark):
    word_expr = "'w' || translate(string(id DIV 12), '0123456789', 'abcdefghij')"
    variables_df = spark.range(12 * 21_000).selectExpr(
        "id",
        f"{word_expr} AS nombre_completo",
        "if(id DIV 12 % 2 = 0, 'waste', 'energy') AS sector",
    )
    unique_terms_df = variables_df.filter("id % 12 = 0")
    records_df = unique_terms_df.selectExpr(
        "id AS orden", "nombre_completo AS name", "string(NULL) AS role_node_uid"
    )
    assert collect_rows(
        predict_sectors(variables_df, records_df), "orden", "sector_propuesto"
    ) == collect_rows(unique_terms_df, "id", "sector")
