"""Piecewise linear trend with Fourier seasonality for monthly series, based on Taylor and Letham (2018).

Candidates are ``basic`` or ``<changepoint scale>_<season scale>_<add|mul>``; the latter add quarterly seasonality. The
fit is the MAP estimate under a Laplace prior on slope changes and a normal prior on the seasonal coefficients.
"""

from collections.abc import Sequence
from itertools import product

import numpy as np

from martwright.operators.forecasting.fitting import (
    MAX_STEPS,
    FitResult,
    get_scale_factors,
)

CANDIDATES = (
    "basic",
    *map(
        "_".join, product(("0.01", "0.05", "0.2", "0.5"), ("1", "10"), ("add", "mul"))
    ),
)

# Convergence threshold on the per-iteration change in any fitted or forecast value, relative to the largest observation.
TOLERANCE = 1e-7

_DEFAULT_CANDIDATE = "0.05_10_add"
_NUM_CHANGEPOINTS = 25
_CHANGEPOINT_RANGE = 0.8
_TREND_PRIOR_SCALE = 5.0

# Number of series updated per iteration, small enough to keep their matrices in the CPU cache.
_SERIES_AT_ONCE = 48

# Fourier frequencies in cycles per year. Monthly data resolves at most six; quarterly seasonality is the fourth.
_YEARLY_CYCLES = (1, 2, 3, 4, 5, 6)
_QUARTERLY_CYCLES = (4,)


def forecast(
    history: np.ndarray, candidates: Sequence[str], period: int, horizon: int
) -> list[FitResult | None]:
    """Fit each candidate, returning ``None`` for any that does not converge. Seasonality is fixed, so ``period`` is ignored."""
    return forecast_many(history[None], candidates, period, horizon)[0]


def forecast_many(
    histories: np.ndarray, candidates: Sequence[str], period: int, horizon: int
) -> list[list[FitResult | None]]:
    """Vectorised ``forecast`` over the rows of ``histories``."""
    scales = get_scale_factors(np.abs(histories).max(axis=1))
    paths = np.stack(
        [
            scales * _fit_and_forecast(histories / scales, name, horizon)
            for name in candidates
        ],
        axis=1,
    )
    return [
        [None if np.isnan(path).any() else FitResult(path) for path in series_paths]
        for series_paths in paths
    ]


def _fit_and_forecast(series: np.ndarray, name: str, horizon: int) -> np.ndarray:
    """Return the forecast for each row of ``series``, or NaN where the fit does not converge."""
    changepoint_scale, season_scale, mode = (
        _DEFAULT_CANDIDATE if name == "basic" else name
    ).split("_")
    num_series, n = series.shape
    months = np.arange(n + horizon)
    time = months[:, None] / (n - 1)
    knots = np.linspace(0, _CHANGEPOINT_RANGE, _NUM_CHANGEPOINTS + 1)
    trend_basis = np.column_stack([np.ones(len(months)), (time - knots).clip(0)])
    angles = (
        np.outer(months, _YEARLY_CYCLES + _QUARTERLY_CYCLES * (name != "basic"))
        * np.pi
        / 6
    )
    fourier_basis = np.column_stack([np.sin(angles), np.cos(angles)])

    # Each iteration solves a ridge regression, linearising the multiplicative model and reweighting the Laplace prior.
    prior_scales = [_TREND_PRIOR_SCALE, float(changepoint_scale), float(season_scale)]
    prior_variances = np.tile(
        np.repeat(prior_scales, [2, _NUM_CHANGEPOINTS, len(fourier_basis.T)]) ** 2,
        (num_series, 1),
    )
    changepoints = slice(2, 2 + _NUM_CHANGEPOINTS)
    diagonal = np.arange(prior_variances.shape[1])
    trends = series.mean(axis=1, keepdims=True).repeat(n, axis=1)
    seasons = np.zeros((num_series, n))
    noise_variance = np.full((num_series, 1), 1e-3)
    paths = np.full((num_series, len(months)), np.inf)
    steps = np.zeros(num_series, int)
    features = np.hstack([trend_basis, fourier_basis])[:n].T.copy()
    converged = np.zeros(num_series, bool)
    additive_gram = features @ features.T
    while len(
        rows := np.flatnonzero(~converged & (steps < MAX_STEPS))[:_SERIES_AT_ONCE]
    ):
        y = series[rows]
        if mode == "mul":
            design = np.empty((len(rows), *features.shape))
            np.multiply(
                features[: changepoints.stop],
                1 + seasons[rows, None],
                out=design[:, : changepoints.stop],
            )
            np.multiply(
                features[changepoints.stop :],
                trends[rows, None],
                out=design[:, changepoints.stop :],
            )
            gram = design @ design.swapaxes(1, 2)
            target = y + trends[rows] * seasons[rows]
        else:
            design = features
            gram = additive_gram[None].repeat(len(rows), axis=0)
            target = y
        gram[:, diagonal, diagonal] += noise_variance[rows] / prior_variances[rows]
        coefficients = np.linalg.solve(gram.swapaxes(1, 2), design @ target[:, :, None])
        trend = (trend_basis @ coefficients[:, : changepoints.stop])[:, :, 0]
        season = (fourier_basis @ coefficients[:, changepoints.stop :])[:, :, 0]
        path = trend * (1 + season) if mode == "mul" else trend + season
        converged[rows] = np.abs(path - paths[rows]).max(axis=1) <= TOLERANCE
        trends[rows], seasons[rows], paths[rows] = trend[:, :n], season[:, :n], path
        noise_variance[rows, 0] = np.maximum(
            np.mean((path[:, :n] - y) ** 2, axis=1), 1e-8
        )
        prior_variances[rows, changepoints] = float(changepoint_scale) * (
            np.abs(coefficients[:, changepoints, 0]) + 1e-9
        )
        steps[rows] += 1
    return np.where(converged[:, None], paths[:, n:], np.nan)
