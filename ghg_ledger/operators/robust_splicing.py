"""Imputation of departmental series from their shared low-rank factors, robust to outliers in the observed values."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ghg_ledger.operators.low_rank import fit_low_rank
from ghg_ledger.operators.splicing import PEER_KEY, SERIES_KEY
from ghg_ledger.vocabulary import FIRST_YEAR, INVENTORY_YEARS

_GROUPS_PER_FIT = 128
_METHODS = ("rango_bajo", "tendencia", "interpolacion")
_SPLICED_DDL = """version_id bigint, categoria_id bigint, tipo_dato string, unidad string, departamento_id bigint, anho int,
    valor double, metodo_empalme string, rellenado boolean, atipico boolean, valor_ajustado double"""


def _nearest_marked_years(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the previous and next year indices (inclusive) where ``mask`` is true, or -inf/inf if there is none."""
    years = np.arange(mask.shape[1])
    next_year = np.minimum.accumulate(np.where(mask, years, np.inf)[:, ::-1], axis=1)[
        :, ::-1
    ]
    return np.maximum.accumulate(np.where(mask, years, -np.inf), axis=1), next_year


def _values_at_years(values: np.ndarray, years: np.ndarray) -> np.ndarray:
    return np.take_along_axis(
        values, years.clip(0, values.shape[1] - 1).astype(int), axis=1
    )


def _propagate_residuals(residuals: np.ndarray, is_inlier: np.ndarray) -> np.ndarray:
    """Propagate adjacent residuals into each gap, decaying by the series' lag-1 residual autocorrelation."""
    residuals = np.where(is_inlier, residuals, 0)
    years = np.arange(is_inlier.shape[1])
    lag_products = (residuals[:, 1:] * residuals[:, :-1]).sum(axis=1, keepdims=True)
    autocorrelation = (
        lag_products / (residuals**2).sum(axis=1, keepdims=True).clip(min=1e-12)
    ).clip(0, 0.99)
    prev_year, next_year = _nearest_marked_years(is_inlier)
    prev_decay = autocorrelation ** (years - prev_year)
    next_decay = autocorrelation ** (next_year - years)
    weighted_residuals = prev_decay * (1 - next_decay**2) * _values_at_years(
        residuals, prev_year
    ) + next_decay * (1 - prev_decay**2) * _values_at_years(residuals, next_year)
    return weighted_residuals / (1 - (prev_decay * next_decay) ** 2).clip(min=1e-12)


def _impute_series(
    values: np.ndarray, group_ids: np.ndarray, rank: int, min_points: int
) -> tuple[np.ndarray, ...]:
    """Return each year's estimate (NaN if unavailable), index into ``_METHODS`` and outlier flag."""
    is_observed = ~np.isnan(values)
    years = np.arange(values.shape[1])
    signs = np.sign(np.nanmedian(values, axis=1, keepdims=True))
    log_values = np.log(np.where(values * signs > 0, np.abs(values), np.nan))
    fit = fit_low_rank(log_values, group_ids, rank)
    is_inlier = fit.weight > 0
    inlier_counts = is_inlier.sum(axis=1, keepdims=True)

    use_factors = (fit.swing_variance > fit.noise_variance) & (
        2 * fit.doubt < fit.swing_variance
    )
    fitted = fit.trend + use_factors * fit.swing
    estimates = signs * np.exp(
        fitted + _propagate_residuals(log_values - fitted, is_inlier)
    )
    prev_year, next_year = _nearest_marked_years(is_observed)
    is_interior = np.isfinite(next_year - prev_year)
    use_model = 4 * inlier_counts >= 3 * is_observed.sum(axis=1, keepdims=True)
    interp_weight = np.where(is_interior, years - prev_year, 0) / np.where(
        is_interior, next_year - prev_year, 1
    ).clip(min=1)
    estimates = np.where(
        use_model,
        estimates,
        (1 - interp_weight) * _values_at_years(values, prev_year)
        + interp_weight * _values_at_years(values, next_year),
    )
    has_estimate = is_interior | (
        use_model & use_factors & (inlier_counts >= min_points)
    )
    return (
        np.where(has_estimate, estimates, np.nan),
        np.where(use_model, ~use_factors, 2),
        use_model & is_observed & ~is_inlier,
    )


def _splice_batches(
    rank: int, min_points: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[offset : offset + _GROUPS_PER_FIT]
        for batch in batches
        for offset in range(0, len(batch), _GROUPS_PER_FIT)
    )
    for peer_groups in chunks:
        points = pa.RecordBatch.from_struct_array(peer_groups["points"].flatten())
        is_first = points["is_first"].to_numpy(zero_copy_only=False)
        year_offsets = points["anho"].to_numpy() - FIRST_YEAR
        group_ids = np.repeat(
            np.arange(len(peer_groups)),
            peer_groups["points"].value_lengths().to_numpy(),
        )[is_first]
        point_idx = np.full((len(group_ids), len(INVENTORY_YEARS)), -1)
        point_idx[np.cumsum(is_first) - 1, year_offsets] = np.arange(len(points))
        values = np.where(point_idx < 0, np.nan, points["valor"].to_numpy()[point_idx])
        estimates, method_idx, is_outlier = _impute_series(
            values, group_ids, rank, min_points
        )

        series_idx, year_idx = cells = np.nonzero(~np.isnan(estimates))
        is_imputed = point_idx[cells] < 0
        labels = pa.concat_arrays(
            [
                pa.array(_METHODS, points["metodo_empalme"].type),
                points["metodo_empalme"],
            ]
        )
        yield pa.record_batch(
            {
                **{
                    name: peer_groups[name].take(group_ids[series_idx])
                    for name in PEER_KEY
                },
                "departamento_id": points["departamento_id"]
                .filter(is_first)
                .take(series_idx),
                "anho": (FIRST_YEAR + year_idx).astype(np.int32),
                "valor": np.where(is_imputed, estimates[cells], values[cells]),
                "metodo_empalme": labels.take(
                    np.where(
                        is_imputed, method_idx[cells], len(_METHODS) + point_idx[cells]
                    )
                ),
                "rellenado": is_imputed,
                "atipico": is_outlier[cells],
                "valor_ajustado": estimates[cells],
            }
        )


def splice_by_low_rank(
    points: DataFrame, departments: DataFrame, rank: int = 1, min_points: int = 5
) -> DataFrame:
    """Impute each series using a robust low-rank fit, in log space, of the same measure across departments.

    Loadings on the shared factors may have any magnitude or sign. If a series tracks the factors and peers report the
    year, it is imputed as ``rango_bajo``; with at least ``min_points`` inliers, this also applies before its first
    year and after its last. Other gaps use the series' own trend (``tendencia``). Observed values are preserved: those
    with zero weight in the fit, such as a spurious zero or a 1000x error, are flagged ``atipico``, with the fitted value
    in ``valor_ajustado``. If over 25% would be flagged, e.g. as the series crosses zero, it falls back to ``interpolacion``.

    Only the national series and known ``departments`` are peers, which bounds group size; others are fitted individually.
    """
    known_departments = (
        departments.select("departamento_id")
        .distinct()
        .withColumn("is_known", F.lit(True))
    )
    unmatched_id = F.expr("if(is_known, NULL, departamento_id)")
    partitioned = (
        points.join(known_departments, "departamento_id", "left")
        .withColumn("alone", unmatched_id)
        .repartition(*PEER_KEY, "alone")
    )
    is_first = (
        F.row_number().over(Window.partitionBy(*SERIES_KEY, "alone").orderBy("anho"))
        == 1
    )
    point = F.struct("departamento_id", "anho", "is_first", "valor", "metodo_empalme")
    grouped = partitioned.withColumn("is_first", is_first).groupBy(*PEER_KEY, "alone")
    peer_groups = grouped.agg(F.sort_array(F.collect_list(point)).alias("points"))
    spliced = peer_groups.mapInArrow(
        partial(_splice_batches, rank, min_points), _SPLICED_DDL
    )
    return spliced.select(*SERIES_KEY, *spliced.columns[len(SERIES_KEY) :])
