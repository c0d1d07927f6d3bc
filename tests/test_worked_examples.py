"""Hand-computed test cases covering ties and nulls, for reports otherwise verified only against their SQL."""

import hashlib
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ghg_ledger.queries import all_queries
from ghg_ledger.schemas import TABLES
from tests.deliveries import document, element
from tests.support import collect_rows, uid

MAY, JUNE = (datetime(2025, month, 1, tzinfo=UTC) for month in (5, 6))
VERSIONS = [
    {
        "nombre_version": name,
        "activa": name == "new",
        "anho_base_desde": 1990,
        "anho_base_hasta": 1994,
    }
    for name in ("old", "new")
]
EMISSION_ATTRIBUTES = {
    "medida": "Emissions",
    "unidad": "kt",
    "gas_codigo": "CO2",
    "sector": "energy",
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on tables built from partial rows, with sequential IDs starting at 1."""

    def run_query(name, **tables):
        for table, rows in tables.items():
            schema = to_arrow_schema(StructType.fromDDL(TABLES[table].ddl))
            rows_with_ids = [
                {schema.names[0]: row_id} | row for row_id, row in enumerate(rows, 1)
            ]
            pq.write_table(
                pa.Table.from_pylist(rows_with_ids, schema),
                tmp_path / f"{table}.parquet",
            )
        return collect_rows(all_queries()[name](spark, str(tmp_path)))

    return run_query


def number(variable_id, year, value, version=2):
    key = {"version_id": version, "variable_etf_id": variable_id, "anho": year}
    return key | {"valor_tipo": "numeric", "valor_numerico": value}


def built(content, generated_at=None, **overrides):
    return {
        "version_id": 2,
        "sector": "waste",
        "contenido": content,
        "generado_en": generated_at,
    } | overrides


def fact(category_id, value, department=None, data_type="emision"):
    key = {
        "version_id": 1,
        "anho": 2000,
        "categoria_id": category_id,
        "departamento_id": department,
    }
    return key | {"tipo_dato": data_type, "unidad": "kt", "valor": value}


def test_validation_counts_overlap_and_null_flags_pass(run):
    variables = [
        {"variable_uid": uid(1)},
        {"variable_uid": uid(2), "nke_permitido": False, "es_editable": False},
    ]
    invalid = [
        element(uid(2), 1990, 8, "NK"),
        element(uid(2).upper(), 1990, 1),
        *[element(None, None, 1)] * 2,
    ]
    payloads = [document(element(uid(1), 1991, 8, "NK")), document(*invalid), "{"]
    documents = [
        built(payload, anho_desde=1990, anho_hasta=1991) for payload in payloads
    ]
    assert run(
        "submission_validate", json_generados=documents, dim_variables_etf=variables
    ) == [
        (1, True, 0, 0, 0, 0, 0, True),
        (2, True, 2, 2, 1, 1, 2, False),
        (3, False, 0, 0, 0, 0, 0, False),
    ]


def test_checksums_order_by_timestamp_nulls_first_then_id(run):
    rows = run(
        "submission_checksums",
        json_generados=[built("a", MAY), built("b", MAY), built("a")],
    )
    assert [row[4:] for row in rows] == [
        (3, "unchanged"),
        (1, "changed"),
        (None, "first"),
    ]
    assert rows[1][3] == hashlib.sha256(b"b").hexdigest()


def test_value_diff_keeps_last_duplicate_and_skips_malformed_documents(run):
    old = document(
        element("a", 1990, 1),
        element("b", 1990, None),
        element("c", 1990, 1),
        element("d", 1990, 1),
    )
    new = [
        element("a", 1990, 9),
        element("a", 1990, 1.0),
        element("b", 1990, None),
        element("c", 1990, 2),
    ]
    new += [element("e", 1990, 1), element(None, 1990, 1)]
    documents = [built(old, MAY), built("{", MAY), built(document(*new), MAY)]
    assert run("submission_value_diff", json_generados=documents) == [
        (3, 1, 1, 1, 1, 2)
    ]


def test_reconciliation_counts_duplicates_and_uses_null_safe_equality(run):
    matching = element(uid(1).upper(), 1990, 5.0)
    null_value = element(uid(1), 1991, None)
    stale = document(
        matching,
        matching,
        null_value,
        element(uid(1), 1991, 1),
        element(uid(1), 1992, 1),
        element(None, 1990, 5),
    )
    assert run(
        "submission_reconcile",
        json_generados=[built(stale), built(document()), built("{")],
        fact_valores_etf=[
            number(1, 1990, 5),
            number(1, 1991, None),
            number(1, 1992, 1, version=1),
        ],
        dim_variables_etf=[{"variable_uid": uid(1)}],
    ) == [(1, 6, 3, 1, 2, False), (2, 0, 0, 0, 0, True)]


def test_failure_stays_open_until_later_success(run):
    runs = [
        ("a", "error", None),
        ("a", "ok", MAY),
        ("a", "error", MAY),
        ("a", "error", JUNE),
        ("a", "OK", JUNE),
    ]
    runs += [("b", "error", MAY), ("b", "warning", MAY), ("c", "error", None)]
    log = [
        {"etapa": stage, "resultado": result, "ejecutado_en": executed_at}
        for stage, result, executed_at in runs
    ]
    assert run("audit_open_failures", log_etapas=log) == [
        (4, "a", None, None, None, None, 2, MAY),
        (8, "c", None, None, None, None, 1, None),
    ]


def test_stage_summary_counts_duplicates_and_sums_only_integer_counters(run):
    dup = {
        "resultado": "warning",
        "ejecutado_en": MAY,
        "duracion_ms": 10,
        "detalle": '{"total_insertadas": 4}',
    }
    err = {
        "resultado": "error",
        "ejecutado_en": MAY,
        "detalle": '{"total_insertadas": "9", "filas_en_cuarentena": 1}',
    }
    log = [
        {"etapa": "a"} | row
        for row in (dup, dup, err, {"resultado": "ok", "detalle": "{"})
    ]
    assert run("audit_stage_summary", log_etapas=log) == [
        ("a", None, 1, 0, 0, None, None, 0, 0),
        ("a", "2025-05", 3, 2, 1, 10.0, 10, 8, 1),
    ]


def test_trend_percent_change_divides_by_absolute_earlier_total(run):
    totals = [
        (1, 1990, -2),
        (2, 1990, -2),
        (1, 1991, 0),
        (2, 1991, None),
        (1, 1992, 2),
        (1, 1994, 4),
    ]
    tables = {"dim_versiones": VERSIONS, "dim_variables_etf": [EMISSION_ATTRIBUTES] * 2}
    rows = run(
        "emission_trends",
        fact_valores_etf=[number(*total) for total in totals],
        **tables,
    )
    assert [row[3:] for row in rows] == [
        (1990, -4, 2, None, 0.0),
        (1991, 0, 1, 100.0, 100.0),
        (1992, 2, 1, None, 150.0),
        (1994, 4, 1, None, 200.0),
    ]


def test_national_totals_prefer_last_non_null_national_value_and_do_not_sum_factors(
    run,
):
    facts = [fact(1, 7), fact(1, 8), fact(1, None), fact(1, 1, department=1)]
    facts += [
        fact(2, None),
        fact(2, 3, 1),
        fact(2, 3, 2),
        fact(2, None, 3),
        fact(3, 2, 1, "factor_emision"),
    ]
    rows = run("national_totals", fact_datos_actividad=facts)
    assert [row[5:] for row in rows] == [
        (8, "national", 1),
        (6, "summed", 2),
        (None, "none", 1),
    ]


def test_rollup_includes_each_category_once_in_cyclic_hierarchy(run):
    parents = {"3": None, "3.A": "3", "3.B": "3", "x": "y", "y": "x"}
    rows = run(
        "category_rollup",
        dim_categorias_ipcc=[
            {"codigo_ipcc": code, "codigo_padre": parent}
            for code, parent in parents.items()
        ],
        fact_datos_actividad=[fact(1, None), fact(2, 5), fact(3, 5), fact(4, 1)],
    )
    expected = [
        ("3", 10, 2, None),
        ("3.A", 5, 1, 5),
        ("3.B", 5, 1, 5),
        ("x", 1, 1, 1),
        ("y", 1, 1, None),
    ]
    assert [(row[2], *row[5:]) for row in rows] == expected


def test_bridge_selects_nearest_reporting_ancestor_even_if_ambiguous(run):
    tree = [
        ("3", None, "Agricultura"),
        ("3.A", "3", "Agricultura"),
        ("3.A.1", "3.A", "Agricultura"),
        ("4", "3", "x"),
    ]
    variables = [("3", "CH4"), ("3.A", "CH4"), ("3.A", "CH4"), ("3.A.1", None)]
    assert run(
        "bridge_nearest_ancestor",
        dim_categorias_ipcc=[
            {"codigo_ipcc": code, "codigo_padre": parent, "sector": sector}
            for code, parent, sector in tree
        ],
        dim_variables_etf=[
            {
                "variable_uid": uid(n),
                "codigo_ipcc": code,
                "gas_codigo": gas,
                "medida": "Emissions",
            }
            for n, (code, gas) in enumerate(variables)
        ],
    ) == [
        ("3", "CH4", "3", 0, 1, uid(0)),
        ("3.A", "CH4", "3.A", 0, 2, None),
        ("3.A.1", "CH4", "3.A", 1, 2, None),
        ("4", "CO2", None, None, 0, None),
    ]


def test_reporting_gaps_flag_null_payloads_but_not_duplicate_years(run):
    values = [
        number(1, 1991, 0),
        number(1, 1991, 0),
        number(1, 1992, None),
        number(1, 1993, 1),
        number(2, 2000, 1),
    ]
    assert run("reporting_gaps", fact_valores_etf=values, dim_versiones=VERSIONS) == [
        (1, 1990, 1990, 1, "start"),
        (1, 1992, 1992, 1, "interior"),
        (1, 1994, 1994, 1, "end"),
        (2, 1990, 1994, 5, "all"),
    ]


def test_key_categories_rank_removals_by_absolute_value_and_break_ties_by_code(run):
    rows = run(
        "key_category_levels",
        dim_versiones=VERSIONS,
        dim_variables_etf=[
            EMISSION_ATTRIBUTES | {"codigo_ipcc": code}
            for code in ("1.A", "1.B", None, "1.C")
        ],
        fact_valores_etf=[
            number(1, 1994, -92),
            number(2, 1994, 4),
            number(3, 1994, 4),
            number(4, 1994, None),
        ],
    )
    assert [row[2:] for row in rows] == [
        (None, 4, 0.04, 0.96, True),
        ("1.A", -92, 0.92, 0.92, True),
        ("1.B", 4, 0.04, 1.0, False),
    ]


def test_recalculated_totals_include_unchanged_changed_and_missing_years(run):
    values = [
        number(1, year, value, version=1)
        for year, value in ((1990, 4), (1991, -4), (1992, 4))
    ]
    values += [
        number(1, 1990, 4),
        number(1, 1991, -3),
        number(1, 1992, None),
        number(1, 1995, 1),
    ]
    tables = {
        "dim_versiones": VERSIONS,
        "dim_variables_etf": [EMISSION_ATTRIBUTES],
        "fact_valores_etf": values,
    }
    assert [row[2:] for row in run("version_recalculation_totals", **tables)] == [
        (1990, 4, 4, 0, 0.0),
        (1991, -4, -3, 1, 25.0),
        (1992, 4, None, None, None),
    ]


def test_variable_with_only_null_payloads_is_unreported(run):
    values = [
        number(1, 1990, 1),
        number(2, 1990, None),
        number(2, 1990, 1, version=1),
        number(2, 1991, 1, version=1),
    ]
    variables = [{}, {}, {}, {"es_calculada": True}, {"es_editable": False}]
    rows = run(
        "unreported_variables",
        dim_versiones=VERSIONS,
        dim_variables_etf=variables,
        fact_valores_etf=values,
    )
    assert [(row[0], row[-1]) for row in rows] == [(2, 1), (3, None)]
