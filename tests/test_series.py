"""Tests for outlier detection, splicing and regression."""

from decimal import Decimal
from fractions import Fraction
from random import Random
from statistics import mean, median

import pytest

from ghg_ledger.operators import series
from ghg_ledger.operators.climate import fit_rainfall_regression
from ghg_ledger.operators.outliers import find_outliers
from ghg_ledger.operators.splicing import (
    SERIES_KEY,
    interpolate,
    known_points,
    splice_by_variance,
)
from ghg_ledger.queries.activity import department_series_splice
from ghg_ledger.sources.tables import create_literal_df, read_table, read_tables
from tests.support import collect_rows, get_sample_extract_path, create_table_df


@pytest.mark.parametrize("max_series_per_task", [1000, 6])
def test_outliers_match_exact_reference_for_window_and_sort_strategies(
    spark, max_series_per_task
):
    rng = Random(3)
    value_pool = ["0", "1", "1", "2", "3", "-1", "1e-18", "3e-18", "40", "1e17"]
    groups = {
        key: [rng.choice(value_pool) for _ in range(rng.randrange(1, 12))]
        for key in range(40)
    }
    groups[None] = ["-1", "0", "0", "1", "10"]
    groups[40] = ["-1", "0", "0", "1", "10.000000000000000001"]
    groups[41] = ["0", "0", "1e-18", "2e-18", "2e-18", "12e-18"]
    groups[42] = ["9e19", "9.1e19", "9.2e19", "9.3e19", "-9e19"]
    groups[43] = ["-1e14", "0", "0", "1e14", "1000000000000000.01"]
    groups[44] = [
        "-9.9e19",
        "-8.9e19",
        "-8.9e19",
        "-7.9e19",
        "11000000000000000000.000000000000000001",
    ]
    groups[45] = ["-9.9e19", "-8e19", "-8e19", "-6.1e19", "9.9e19"]
    groups[46] = ["-1.75", "-0.75", "-0.5", "0.75", "1.5", "19"]
    rows = list(
        enumerate(
            (key, Decimal(text)) for key, texts in groups.items() for text in texts
        )
    )

    expected = []
    for row_id, (key, value) in rows:
        values = [Fraction(text) for text in groups[key]]
        median_abs_deviation = median(abs(x - median(values)) for x in values)
        if (
            len(values) >= 5
            and median_abs_deviation
            and abs(Fraction(value) - median(values)) > 10 * median_abs_deviation
        ):
            expected.append(
                (
                    row_id,
                    pytest.approx(float(median(values)), abs=0),
                    pytest.approx(float(median_abs_deviation), abs=0),
                )
            )

    df = create_literal_df(
        spark,
        [(row_id, *row) for row_id, row in rows],
        "id int, k int, v decimal(38,18)",
    )
    outliers_df = find_outliers(
        df, ["k"], "v", "id", max_series_per_task=max_series_per_task
    )
    assert collect_rows(outliers_df, "id", "mediana", "desviacion") == expected


def create_activity_df(spark, values_by_department):
    rows = [
        {"departamento_id": department, "anho": year, "valor": Decimal(value)}
        for department, values in values_by_department.items()
        for year, value in enumerate(values, 2000)
        if value is not None
    ]
    defaults = {
        "version_id": 1,
        "categoria_id": 1,
        "tipo_dato": "dato_actividad",
        "unidad": "ha",
    }
    return create_table_df(spark, "fact_datos_actividad", rows, **defaults)


def test_variance_splice_recovers_spike_missed_by_linear_interpolation(spark):
    peer_series = [10, 12, 11, 30, 14, 13, 18, 20]
    target_series = [
        None if year in (3, 7) else 5 + 2 * value
        for year, value in enumerate(peer_series)
    ]
    spliced_df = splice_by_variance(
        known_points(create_activity_df(spark, {1: peer_series, 2: target_series}))
    )
    assert collect_rows(
        spliced_df.filter("rellenado"),
        "departamento_id",
        "anho",
        "metodo_empalme",
        "valor",
    ) == [
        (2, 2003, "varianza", pytest.approx(65)),
        (2, 2007, "varianza", pytest.approx(45)),
    ]


def test_variance_splice_falls_back_to_interpolation_without_positively_correlated_peers(
    spark,
):
    points_df = known_points(
        create_activity_df(
            spark, {1: [9, 8, 7, 6, 5, 4, 3, 2], 2: [1, 2, 3, None, 5, 6, 7, None]}
        )
    )
    assert collect_rows(
        splice_by_variance(points_df).drop("correlacion")
    ) == collect_rows(interpolate(points_df))


def test_variance_splice_preserves_known_values_with_holdout_error_comparable_to_interpolation(
    spark,
):
    points_df = known_points(
        read_table(spark, get_sample_extract_path("sf0.1"), "fact_datos_actividad")
    )
    holdout_filter = "pmod(xxhash64(departamento_id, categoria_id, anho), 10) = 0"
    train_df = points_df.filter(f"NOT {holdout_filter}")

    def collect_values_by_key(df):
        return {
            row[:-1]: row[-1] for row in collect_rows(df, *SERIES_KEY, "anho", "valor")
        }

    spliced_df = splice_by_variance(train_df)
    assert (
        spliced_df.filter("NOT rellenado")
        .select(train_df.columns)
        .exceptAll(train_df)
        .isEmpty()
    )
    ground_truth = collect_values_by_key(points_df.filter(holdout_filter))
    linear_estimates = collect_values_by_key(interpolate(train_df).filter("rellenado"))
    variance_estimates = collect_values_by_key(
        spliced_df.filter("rellenado AND metodo_empalme = 'varianza'")
    )
    common_keys = [
        key
        for key in ground_truth.keys()
        & variance_estimates.keys()
        & linear_estimates.keys()
        if ground_truth[key]
    ]
    variance_error, linear_error = (
        mean(abs(estimates[key] / ground_truth[key] - 1) for key in common_keys)
        for estimates in (variance_estimates, linear_estimates)
    )
    assert len(common_keys) > 1000
    assert variance_error < 0.08
    assert variance_error < 1.1 * linear_error


def test_variance_splice_has_lower_holdout_error_than_interpolation_for_correlated_departments(
    spark, tmp_path
):
    raw_df = read_table(
        spark, get_sample_extract_path("sf0.01"), "raw_series_actividad"
    )
    holdout_filter = "pmod(xxhash64(departamento_id, categoria_id, anho), 10) = 0"
    raw_df.filter(f"NOT {holdout_filter}").write.parquet(
        str(tmp_path / "raw_series_actividad.parquet")
    )
    points_df = known_points(raw_df.withColumnRenamed("id", "dato_actividad_id"))
    spliced_df = department_series_splice(spark, str(tmp_path)).filter(
        "rellenado AND metodo_empalme = 'varianza'"
    )
    ground_truth, linear_estimates, variance_estimates = (
        {row[:-1]: row[-1] for row in collect_rows(df, *SERIES_KEY, "anho", "valor")}
        for df in (
            points_df.filter(holdout_filter),
            interpolate(points_df.filter(f"NOT {holdout_filter}")),
            spliced_df,
        )
    )
    common_keys = [
        key
        for key in ground_truth.keys()
        & variance_estimates.keys()
        & linear_estimates.keys()
        if ground_truth[key]
    ]
    variance_error, linear_error = (
        median(abs(estimates[key] / ground_truth[key] - 1) for key in common_keys)
        for estimates in (variance_estimates, linear_estimates)
    )
    assert len(common_keys) > 100
    assert variance_error < 0.8 * linear_error


def test_regression_recovers_coefficients_and_skips_degenerate_series(spark):
    rainfall_mm = [900.5, 1200.0, 800.25, 1500.0, 1000.0, 1300.0, 700.0, 1100.0]
    rainfall_by_department = {
        1: rainfall_mm,
        2: rainfall_mm,
        3: [0.3, 0.1 + 0.2] * 4,
        4: [1000 + 0.1 * n for n in range(8)],
        5: [*rainfall_mm[:7], None],
    }
    linear_values = [3 * n + Decimal(mm) / 4 for n, mm in enumerate(rainfall_mm)]
    facts_df = create_activity_df(
        spark,
        {
            1: linear_values,
            2: [7] * 8,
            3: linear_values,
            4: linear_values,
            5: linear_values,
        },
    )
    rows = [
        (department, year, mm)
        for department, values in rainfall_by_department.items()
        for year, mm in enumerate(values, 2000)
    ]
    climate_df = create_literal_df(
        spark, rows, "departamento_id bigint, anho int, precipitacion double"
    )
    fits = collect_rows(
        fit_rainfall_regression(facts_df, climate_df),
        "departamento_id",
        "coef_anho",
        "coef_lluvia",
        "r2",
    )
    assert fits == [pytest.approx((1, 3, 0.25, 1))]


def test_reports_are_empty_when_version_is_none(spark, data_dir):
    values_df, variables_df, versions_df = read_tables(
        spark, data_dir, "fact_valores_etf", "dim_variables_etf", "dim_versiones"
    )
    reports = [
        series.reporting_gaps(values_df, None),
        series.extrapolate(values_df, None),
        series.rank_key_categories(values_df, variables_df, None),
        series.unreported_variables(values_df, variables_df, None),
        series.diff_version_values(values_df, None, versions_df.first()),
        series.compare_version_totals(
            values_df, variables_df, None, versions_df.first()
        ),
    ]
    assert [report.count() for report in reports] == [0] * len(reports)
