"""Batched robust low-rank fitting of small groups of time series by reweighted alternating least squares.

Each series is modelled as an intercept and linear trend, plus its loadings times its group's yearly latent factors,
plus noise with a per-series variance. Loadings and factors are updated alternately. Observations are downweighted by
their residual from the previous fit, reaching zero weight beyond a multiple of the noise standard deviation, so an
outlier biases neither its own series nor the others.
"""

from dataclasses import dataclass

import numpy as np

_NUM_ITERATIONS = 30
# Prior standard deviations on the log scale: a series' noise, its trend per decade, and its loadings around the
# group mean.
_NOISE, _TREND, _LOADING = 0.03, 0.15, 0.1
# Outlier cutoff in noise standard deviations, subject to an absolute floor that decays with each iteration.
_CUTOFF, _FIRST_FLOOR, _LAST_FLOOR = 6.0, 3.0, 0.7


@dataclass(frozen=True)
class LowRankFit:
    """Fitted components for each series and year.

    ``trend`` is the intercept and linear trend, ``swing`` the latent factor component, ``doubt`` the posterior
    variance of that component, and ``weight`` the observation's robustness weight.
    """

    trend: np.ndarray
    swing: np.ndarray
    doubt: np.ndarray
    weight: np.ndarray
    swing_variance: np.ndarray
    noise_variance: np.ndarray


def _biweight(residuals: np.ndarray, cutoff: np.ndarray | float) -> np.ndarray:
    return np.clip(1 - (residuals / cutoff) ** 2, 0, None) ** 2


def _initialize_factors(
    deviations: np.ndarray, group_starts: np.ndarray, rank: int
) -> np.ndarray:
    """Initialize factors from each group's leading eigenvectors, with series normalized and missing values as zero."""
    scaled = deviations / np.linalg.norm(deviations, axis=1, keepdims=True).clip(
        min=_NOISE
    )
    _, eigenvectors = np.linalg.eigh(
        np.add.reduceat(scaled[:, :, None] * scaled[:, None, :], group_starts)
    )
    return eigenvectors[:, :, -rank:] * np.sqrt(deviations.shape[1])


def fit_low_rank(series: np.ndarray, groups: np.ndarray, rank: int = 1) -> LowRankFit:
    """Fit the model to ``series``, an array with one row per series, one column per year and NaN for missing values.

    Rows must be sorted by ``groups``, their zero-based group indices. Each group is fitted independently.
    """
    observed = ~np.isnan(series)
    num_years = series.shape[1]
    group_starts = np.flatnonzero(np.diff(groups, prepend=-1))
    # The lower median is an observed value, so even a series of two distant points keeps one as an inlier.
    median = np.take_along_axis(
        np.sort(series), (observed.sum(axis=1, keepdims=True) - 1) // 2, axis=1
    )
    centered = np.nan_to_num(series - median)
    weight = observed * _biweight(centered, _FIRST_FLOOR)
    trend_basis = np.column_stack(
        [np.ones(num_years), (np.arange(num_years) - num_years / 2) / 10]
    )
    prior_precision = np.array([1e-9, _TREND**-2, *[_LOADING**-2] * rank])
    factors = _initialize_factors(centered * weight, group_starts, rank)
    factor_cov = np.zeros((len(group_starts), num_years, rank, rank))
    noise_var = np.full((len(series), 1), _LOADING**2)
    prior_mean = np.zeros((len(series), len(prior_precision)))

    for floor in np.geomspace(_FIRST_FLOOR, _LAST_FLOOR, _NUM_ITERATIONS):
        precision = weight / noise_var
        design = np.concatenate(
            [
                np.broadcast_to(trend_basis, (len(series), num_years, 2)),
                factors[groups],
            ],
            axis=2,
        )
        weighted_design = (design * precision[:, :, None]).mT
        normal_matrix = weighted_design @ design + np.diag(prior_precision)
        normal_matrix[:, 2:, 2:] += np.einsum(
            "st,stij->sij", precision, factor_cov[groups]
        )
        coefs = np.linalg.solve(
            normal_matrix,
            weighted_design @ centered[:, :, None]
            + (prior_precision * prior_mean)[:, :, None],
        )[:, :, 0]
        trend = coefs[:, :1] + coefs[:, 1:2] * trend_basis[:, 1]
        loadings = coefs[:, 2:]

        precision_terms = np.einsum("st,si,sj->stij", precision, loadings, loadings)
        factor_cov = np.linalg.inv(
            np.add.reduceat(precision_terms, group_starts) + np.eye(rank)
        )
        factor_rhs = np.add.reduceat(
            (precision * (centered - trend))[:, :, None] * loadings[:, None, :],
            group_starts,
        )
        factors = np.einsum("gtij,gtj->gti", factor_cov, factor_rhs)

        factor_component = np.einsum("sti,si->st", factors[groups], loadings)
        component_var = np.einsum(
            "si,stij,sj->st", loadings, factor_cov[groups], loadings
        )
        residuals = centered - trend - factor_component
        weight_sum = weight.sum(axis=1, keepdims=True)
        noise_var = (
            (weight * (residuals**2 + component_var)).sum(axis=1, keepdims=True)
            + _NOISE**2
        ) / (weight_sum + 1)
        weight = observed * _biweight(
            residuals, np.maximum(_CUTOFF * np.sqrt(noise_var), floor)
        )
        prior_mean[:, 2:] = (
            np.add.reduceat(loadings * weight_sum, group_starts)
            / (np.add.reduceat(weight_sum, group_starts) + 1)
        )[groups]
    return LowRankFit(
        trend + median,
        factor_component,
        component_var,
        weight,
        (loadings**2).sum(axis=1, keepdims=True),
        noise_var,
    )
