"""Exponential smoothing, fitted by minimising the squared one-step-ahead error (Hyndman et al., 2008).

Candidates are ``ses``, ``holt``, ``holt_damped`` and Holt-Winters models named ``hw_<period>_<add|mul>[_damped]``.
"""

from collections.abc import Iterator, Sequence
from itertools import chain, product
from typing import NamedTuple

import numpy as np

from martwright.operators.forecasting.fitting import (
    FitResult,
    solve_least_squares,
    get_scale_factors,
)

SEASON_VARIANTS = ("add", "add_damped", "mul", "mul_damped")
HOLT_WINTERS_CANDIDATES = tuple(
    f"hw_{period}_{variant}" for period in (3, 6, 12) for variant in SEASON_VARIANTS
)
CANDIDATES = ("ses", "holt", "holt_damped", *HOLT_WINTERS_CANDIDATES)

# The loss often has one local minimum where a component adapts slowly and another where it adapts quickly, so each
# candidate is optimised from every combination of these initial gains (smoothing parameters) for its components.
_LEVEL_GAINS = (0.05, 0.6, 0.95)
_OTHER_GAINS = (0.05, 0.6)


class _SeasonalForm(NamedTuple):
    """Seasonal period and mode (additive or multiplicative). Candidates with the same form share a recursion."""

    period: int
    multiplies: bool


def forecast(
    history: np.ndarray, candidates: Sequence[str], period: int, horizon: int
) -> list[FitResult | None]:
    """Fit each candidate using the period in its name. A fit fails if it does not converge; multiplicative ones need y > 0."""
    return forecast_many(history[None], candidates, period, horizon)[0]


def forecast_many(
    histories: np.ndarray, candidates: Sequence[str], period: int, horizon: int
) -> list[list[FitResult | None]]:
    """Vectorised ``forecast`` over the rows of ``histories``."""
    fits = [{} for _ in histories]
    for form in dict.fromkeys(map(_parse_seasonal_form, candidates)):
        runs = [
            (name, gains)
            for name in candidates
            if _parse_seasonal_form(name) == form
            for gains in _get_initial_gains(name)
        ]
        feasible_rows = np.flatnonzero(
            (histories.min(axis=1) > 0) | (not form.multiplies)
        )
        if len(feasible_rows):
            for row, series_fits in zip(
                feasible_rows,
                _fit_candidates(histories[feasible_rows], runs, form, horizon),
                strict=True,
            ):
                fits[row] |= series_fits
    return [[series_fits.get(name) for name in candidates] for series_fits in fits]


def _parse_seasonal_form(name: str) -> _SeasonalForm:
    return _SeasonalForm(
        int(name.split("_")[1]) if name.startswith("hw_") else 1, "_mul" in name
    )


def _fit_candidates(
    histories: np.ndarray, runs: Sequence[tuple], form: _SeasonalForm, horizon: int
) -> Iterator[dict[str, FitResult]]:
    """For each series, yield the best converged run of each candidate with the given seasonal form."""
    scales = get_scale_factors(np.abs(histories).mean(axis=1))
    n = histories.shape[1]
    scaled = histories / scales
    params_and_bounds = np.concatenate(
        np.stack(
            [_init_params_and_bounds(scaled, *run, form.period) for run in runs], axis=1
        )
    )

    def compute_errors(
        rows: np.ndarray, trial_params: np.ndarray, horizon: int = 0
    ) -> np.ndarray:
        return _run_smoothing_filter(
            scaled[rows // len(runs)], trial_params, form, horizon
        )

    best_params, converged = solve_least_squares(
        compute_errors, *params_and_bounds.transpose(2, 0, 1)
    )
    paths = compute_errors(
        np.arange(len(best_params)), best_params[:, None], horizon
    ).reshape(len(scaled), len(runs), -1)
    for scale, run_paths, run_converged in zip(
        scales, paths, converged.reshape(len(scaled), -1), strict=True
    ):
        run_paths = scale * np.ascontiguousarray(run_paths)
        runs_by_sse_desc = np.argsort(
            -(run_paths[:, :n] ** 2).sum(axis=1), kind="stable"
        )
        best_paths = {
            runs[run][0]: run_paths[run]
            for run in runs_by_sse_desc
            if run_converged[run]
        }
        yield {
            name: FitResult(path[n:].copy(), residuals=-path[:n])
            for name, path in best_paths.items()
        }


def _get_initial_gains(name: str) -> list[tuple[float, ...]]:
    """Return a candidate's initial combinations of level, trend and seasonal gains."""
    trend_gains, season_gains = (
        _OTHER_GAINS if enabled else [0.0]
        for enabled in (name != "ses", name.startswith("hw_"))
    )
    return list(product(_LEVEL_GAINS, trend_gains, season_gains))


def _init_params_and_bounds(
    series: np.ndarray, name: str, gains: Sequence[float], period: int
) -> np.ndarray:
    """Return (start, lower, upper) per series for the three gains, damping, and the initial level, trend and season."""
    init_window = series[:, : period * max(2, 24 // period)]
    cycles = init_window[:, : init_window.shape[1] // period * period].reshape(
        len(series), -1, period
    )
    level = init_window.mean(axis=1)
    seasonal_means = cycles.mean(axis=1).T
    fixed_at_zero = (0.0, 0.0, 0.0)
    has_trend = name != "ses"
    seasonal_params = [
        (x / level, 1e-3, np.inf) if "_mul" in name else (x - level, -np.inf, np.inf)
        for x in seasonal_means
    ]
    params = [
        *(
            (gain, 0.0, 1.0) if enabled else fixed_at_zero
            for gain, enabled in zip(gains, (True, has_trend, period > 1), strict=True)
        ),
        (0.95, 0.8, 0.995) if name.endswith("_damped") else (1.0, 1.0, 1.0),
        (level, -np.inf, np.inf),
        (0.0, -np.inf, np.inf) if has_trend else fixed_at_zero,
        *(seasonal_params if period > 1 else [fixed_at_zero]),
    ]
    return np.column_stack(np.broadcast_arrays(*chain(*params))).reshape(
        len(series), -1, 3
    )


def _run_smoothing_filter(
    series: np.ndarray, trial_params: np.ndarray, form: _SeasonalForm, horizon: int
) -> np.ndarray:
    """Return the one-step errors (predicted minus actual) for each row of ``series``, followed by ``horizon`` forecasts."""
    num_series, num_trials, num_params = trial_params.shape
    alpha, beta, gamma, damping, level, trend, *seasons = trial_params.reshape(
        -1, num_params
    ).T.copy()
    trend_gain = alpha * beta
    season_gain = (1 - alpha) * gamma
    n = series.shape[1]
    path = np.vstack([series.T, np.zeros((horizon, num_series))]).repeat(
        num_trials, axis=1
    )
    for t, error in enumerate(path):
        season = seasons[t % form.period]
        trend *= damping
        level += trend
        np.subtract(
            level * season if form.multiplies else level + season, error, out=error
        )
        if t < n:
            adjusted_error = error / season if form.multiplies else error
            season -= (
                season_gain * error / level if form.multiplies else season_gain * error
            )
            level -= alpha * adjusted_error
            trend -= trend_gain * adjusted_error
    return path.T.reshape(num_series, num_trials, -1)
