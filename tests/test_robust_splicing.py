"""Tests for low-rank splicing on synthetic series with known gaps and on held-out years of the sample data."""

import numpy as np
import pytest

from ghg_ledger.operators.robust_splicing import splice_by_low_rank
from ghg_ledger.operators.splicing import SERIES_KEY, known_points
from ghg_ledger.queries.activity import department_series_splice, robust_series_splice
from ghg_ledger.sources.tables import create_literal_df, read_table
from tests.support import collect_rows, get_sample_extract_path


def splice(spark, series, departments):
    rows = [
        (key, year, value)
        for key, values in series.items()
        for year, value in enumerate(values, 1990)
    ]
    points_df = create_literal_df(
        spark, rows, "departamento_id long, anho int, valor double"
    ).dropna(subset="valor")
    constant_exprs = (
        "1L version_id",
        "1L categoria_id",
        "'emision' tipo_dato",
        "'kt' unidad",
        "'census' metodo_empalme",
    )
    spliced_df = splice_by_low_rank(
        points_df.selectExpr("*", *constant_exprs),
        spark.range(departments).toDF("departamento_id"),
    )
    return {(row.departamento_id, row.anho - 1990): row for row in spliced_df.collect()}


def test_imputes_gaps_from_positively_or_negatively_correlated_series_despite_outliers(
    spark,
):
    shared_signal = np.random.default_rng(0).normal(0, 0.2, 30)
    loadings = {None: 1, 1: 1.2, 2: 0.6, 3: -1, 4: 0.8}
    ground_truth = {
        key: 100 * np.exp(loading * shared_signal + np.arange(30) / 100)
        for key, loading in loadings.items()
    }
    ground_truth[4] = -ground_truth[4]
    observed = {key: values.copy() for key, values in ground_truth.items()}
    gaps = [(1, 10), (3, 10), (3, 29), (4, 0), (4, 15)]
    outlier_factors = {(2, 10): 1000, (1, 11): 0.001, (None, 15): 0}
    for (key, year), factor in (dict.fromkeys(gaps, np.nan) | outlier_factors).items():
        observed[key][year] *= factor

    spliced = splice(spark, observed, departments=5)
    assert {
        cell for cell, row in spliced.items() if row.atipico
    } == outlier_factors.keys()
    imputed = {
        cell: row.metodo_empalme for cell, row in spliced.items() if row.rellenado
    }
    assert imputed == dict.fromkeys(gaps, "rango_bajo")
    for (key, year), row in spliced.items():
        assert row.valor_ajustado == pytest.approx(ground_truth[key][year], rel=0.02)
        assert row.valor == (
            row.valor_ajustado if row.rellenado else observed[key][year]
        )


def test_series_without_peers_or_valid_log_transform_are_not_extrapolated(spark):
    nan = np.nan
    spliced = splice(
        spark,
        {
            1: [-2.0, nan, 4.0, nan],
            2: [0.0, nan, 0.0],
            3: [nan, 5.0],
            99: [8.0, nan, 8.0],
        },
        5,
    )
    imputed = {
        cell: (row.valor, row.metodo_empalme)
        for cell, row in spliced.items()
        if row.rellenado
    }
    assert imputed.pop((99, 1)) == (pytest.approx(8), "tendencia")
    assert imputed == {(1, 1): (1, "interpolacion"), (2, 1): (0, "interpolacion")}
    assert len(spliced) == 10 and not any(row.atipico for row in spliced.values())


def test_low_rank_splice_has_lower_holdout_error_than_variance_splice_with_outliers(
    spark, tmp_path
):
    data_dir = get_sample_extract_path("sf0.1")
    holdout_filter = "pmod(xxhash64(departamento_id, categoria_id, anho), 10) = 0"
    raw_df = read_table(spark, data_dir, "raw_series_actividad")
    raw_df.filter(f"NOT {holdout_filter}").write.parquet(
        str(tmp_path / "raw_series_actividad.parquet")
    )
    read_table(spark, data_dir, "dim_departamentos").write.parquet(
        str(tmp_path / "dim_departamentos.parquet")
    )
    holdout_df = known_points(
        raw_df.withColumnRenamed("id", "dato_actividad_id")
    ).filter(f"{holdout_filter} AND valor != 0")
    spliced_dfs = (
        query(spark, str(tmp_path))
        for query in (robust_series_splice, department_series_splice)
    )
    ground_truth, low_rank_estimates, variance_estimates = (
        {row[:-1]: row[-1] for row in collect_rows(df, *SERIES_KEY, "anho", "valor")}
        for df in (holdout_df, *spliced_dfs)
    )
    common_keys = (
        ground_truth.keys() & low_rank_estimates.keys() & variance_estimates.keys()
    )
    errors = np.array(
        [
            [abs(estimates[key] / ground_truth[key] - 1) for key in common_keys]
            for estimates in (low_rank_estimates, variance_estimates)
        ]
    )
    assert (
        len(ground_truth.keys() & low_rank_estimates.keys())
        >= len(ground_truth.keys() & variance_estimates.keys())
        > 4000
    )
    for low_rank_error, variance_error in [
        errors.mean(axis=1),
        *np.quantile(errors, [0.5, 0.9, 0.99], axis=1),
    ]:
        assert low_rank_error < 0.8 * variance_error
