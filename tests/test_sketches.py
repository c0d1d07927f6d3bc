"""Tests that sketch estimates stay within their documented error bounds of the exact counts."""

import math
from bisect import bisect_left, bisect_right
from decimal import Decimal

from ghg_ledger.operators import sketches
from ghg_ledger.queries import activity
from tests.support import (
    connect_duckdb,
    collect_rows,
    get_sample_extract_path,
    create_table_df,
)

LARGE_SCALE = "sf0.1"


def assert_quantiles(row, sorted_values):
    count, min_value, max_value, *estimates = row
    assert (count, min_value, max_value) == (
        len(sorted_values),
        sorted_values[0],
        sorted_values[-1],
    )
    assert estimates == sorted(estimates)
    for quantile, estimate in zip((0.05, 0.5, 0.95), estimates, strict=True):
        lower_rank = bisect_left(sorted_values, estimate)
        upper_rank = bisect_right(sorted_values, estimate)
        assert lower_rank < upper_rank
        assert lower_rank <= math.ceil((quantile + 0.01) * count)
        assert upper_rank >= math.floor((quantile - 0.01) * count)


def test_distinct_counts(spark):
    exact_counts = connect_duckdb(get_sample_extract_path(LARGE_SCALE)).sql(
        """SELECT coalesce(CAST(anho AS VARCHAR), 'total') AS periodo, count(*),
                  count(DISTINCT departamento || chr(0) || municipio), count(DISTINCT codigo_ipcc)
           FROM raw_afolu_datos WHERE anho BETWEEN 1990 AND 2024 GROUP BY ROLLUP (anho) ORDER BY periodo"""
    )
    actual = collect_rows(
        activity.approx_distinct_coverage(spark, get_sample_extract_path(LARGE_SCALE))
    )
    for approx_row, exact_row in zip(actual, exact_counts.fetchall(), strict=True):
        assert approx_row[:2] == exact_row[:2]
        assert all(
            abs(approx_row[n] - exact_row[n]) <= max(0.05 * exact_row[n], 2)
            for n in (2, 3)
        )


def test_quantiles(spark):
    groups = connect_duckdb(get_sample_extract_path(LARGE_SCALE)).sql(
        """SELECT codigo_ipcc, tipo_dato_actividad, unidad_actividad, list(dato_actividad ORDER BY dato_actividad)
           FROM raw_afolu_datos
           WHERE codigo_ipcc || tipo_dato_actividad || unidad_actividad || dato_actividad IS NOT NULL GROUP BY ALL"""
    )
    values_by_key = {row[:3]: row[3] for row in groups.fetchall()}
    actual = collect_rows(
        activity.approx_activity_quantiles(spark, get_sample_extract_path(LARGE_SCALE))
    )
    assert [row[:3] for row in actual] == sorted(values_by_key)
    for row in actual:
        assert_quantiles(row[3:], values_by_key[row[:3]])


def test_quantiles_preserve_decimal_precision(spark):
    groups = {
        "apart": [Decimal(f"{n}.123456789012345678") for n in range(300)],
        "close": [Decimal(f"1000000.{n:018d}") for n in range(300)],
        "huge": [Decimal("99999999999999999999.999999999999999999")],
    }
    rows = [
        {"codigo_ipcc": code, "dato_actividad": value}
        for code, values in groups.items()
        for value in values
    ]
    staged_df = create_table_df(
        spark, "raw_afolu_datos", rows, tipo_dato_actividad="", unidad_actividad=""
    )
    actual = collect_rows(sketches.estimate_value_quantiles(staged_df))
    assert [row[0] for row in actual] == list(groups)
    for row in actual:
        assert_quantiles(row[3:], groups[row[0]])


def test_frequent_values(spark):
    duckdb_conn = connect_duckdb(get_sample_extract_path(LARGE_SCALE))
    actual = collect_rows(
        activity.approx_frequent_values(spark, get_sample_extract_path(LARGE_SCALE))
    )
    for column in sketches.PROFILED_COLUMNS:
        exact_counts = dict(
            duckdb_conn.sql(
                f"SELECT {column}, count({column}) FROM raw_afolu_datos GROUP BY ALL"
            ).fetchall()
        )
        total = sum(exact_counts.values())
        frequent_values = {
            value: (count, reported_total)
            for name, value, count, reported_total in actual
            if name == column
        }
        assert {
            value for value, count in exact_counts.items() if count >= 0.01 * total
        } <= frequent_values.keys()
        for value, (count, reported_total) in frequent_values.items():
            assert reported_total == total
            assert exact_counts[value] >= 0.005 * total
            assert abs(count - exact_counts[value]) <= max(0.005 * total, 1)


def test_counts_empty_strings_and_ignores_nulls(spark):
    rows = [{"departamento": "", "municipio": "", "codigo_ipcc": ""}] * 2 + [
        {"departamento": ""}
    ]
    staged_df = create_table_df(spark, "raw_afolu_datos", rows, anho=2000)
    assert collect_rows(sketches.estimate_distinct_coverage(staged_df)) == [
        ("2000", 3, 1, 1),
        ("total", 3, 1, 1),
    ]
    assert collect_rows(
        sketches.estimate_distinct_coverage(staged_df.filter("anho = 0"))
    ) == [("total", 0, 0, 0)]
    assert collect_rows(
        sketches.estimate_frequent_values(staged_df, ["municipio", "unidad_actividad"])
    ) == [("municipio", "", 2, 2)]
