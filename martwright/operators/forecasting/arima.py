"""ARIMA fitted by conditional least squares (Box and Jenkins, 1970).

Candidates are named ``p,d,q`` (with a constant only when d is 0) or ``p,d,qxP,D,Q`` (no constant). Coefficients are
parameterized by their partial autocorrelations (Monahan, 1984), which keeps every fit stationary and invertible.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import product

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from martwright.operators.forecasting.fitting import (
    FitResult,
    solve_least_squares,
    get_scale_factors,
)

NON_SEASONAL_CANDIDATES = tuple(
    f"{p},{d},{q}" for p, d, q in product(range(4), range(3), range(4))
)
SEASONAL_CANDIDATES = tuple(
    "{},{},{}x{},{},{}".format(*order)
    for order in product(range(3), range(2), range(3), *[range(2)] * 3)
    if any(order)
)

# Parameters are laid out as three AR, three MA, one seasonal AR and one seasonal MA.
_MAX_ORDER = 3
_MAX_ABS_PACF = 0.999


def forecast(
    history: np.ndarray, candidates: Sequence[str], period: int, horizon: int
) -> list[FitResult | None]:
    """Fit all candidates in one batch, returning None for any that does not converge or has too few observations."""
    return forecast_many(history[None], candidates, period, horizon)[0]


def forecast_many(
    histories: np.ndarray, candidates: Sequence[str], period: int, horizon: int
) -> list[list[FitResult | None]]:
    """Return the ``forecast`` results for each row of ``histories``, fitted in one batch."""
    orders = np.array(
        [
            [*map(int, name.replace("x", ",").split(",")), 0, 0, 0][:6]
            for name in candidates
        ]
    )
    p, d, q, seasonal_p, seasonal_d, seasonal_q = orders.T
    has_mean = (d == 0) & np.array(["x" not in name for name in candidates])
    (num_series, n), scales = histories.shape, get_scale_factors(
        np.abs(histories).mean(axis=1)
    )
    means = np.outer(has_mean, histories.mean(axis=1))[:, :, None]
    ones = np.ones(num_series)
    diff_polynomials = [
        [_build_lag_polynomials(1, ones)] * a
        + [_build_lag_polynomials(period, ones)] * b
        for a, b in zip(d, seasonal_d, strict=True)
    ]
    differenced = np.concatenate(
        [
            _multiply_polynomials([(histories - mean) / scales, *factors])[:, :n]
            for mean, factors in zip(means, diff_polynomials, strict=True)
        ]
    )
    first = d + p + period * (seasonal_d + seasonal_p)

    def compute_residuals(rows: np.ndarray, params: np.ndarray) -> np.ndarray:
        return _compute_innovations(
            differenced[rows], params, first[rows // num_series], period
        )

    lag_indices = np.arange(_MAX_ORDER)
    param_mask = np.column_stack(
        [lag_indices < p[:, None], lag_indices < q[:, None], seasonal_p, seasonal_q]
    ).astype(float)
    bounds = _MAX_ABS_PACF * param_mask.repeat(num_series, axis=0)
    best_params, converged = solve_least_squares(
        compute_residuals, 0 * bounds, -bounds, bounds
    )

    def build_fit_results(c: int) -> list[FitResult | None]:
        if n - first[c] <= param_mask[c].sum():
            return [None] * num_series
        rows = c * num_series + np.arange(num_series)
        innovations = scales * compute_residuals(rows, best_params[rows, None])[:, 0]
        ar = _pacf_to_coefficients(best_params[rows, :3].T).T
        ma = _pacf_to_coefficients(best_params[rows, 3:6].T).T
        ar_polynomials = _multiply_polynomials(
            [
                np.column_stack([ones, -ar]),
                _build_lag_polynomials(period, best_params[rows, 6]),
                *diff_polynomials[c],
            ]
        )
        ma_polynomials = _multiply_polynomials(
            [
                np.column_stack([ones, -ma]),
                _build_lag_polynomials(period, best_params[rows, 7]),
            ]
        )
        variances = np.maximum(
            np.vecdot(innovations, innovations) / (n - first[c]), 1e-24
        )
        deviances = (n - d[c] - period * seasonal_d[c]) * (
            np.log(2 * np.pi * variances) + 1
        )
        forecasts = (
            _extend_series(
                histories - means[c],
                _multiply_polynomials([innovations, ma_polynomials])[:, n:],
                ar_polynomials,
                horizon,
            )
            + means[c]
        )
        impulse_responses = _extend_series(
            np.zeros((num_series, 0)), ma_polynomials, ar_polynomials, horizon
        )
        aics = deviances + 2 * (param_mask[c].sum() + has_mean[c] + 1)
        standard_errors = np.sqrt(
            variances[:, None] * np.cumsum(impulse_responses**2, axis=1)
        )
        results = map(
            FitResult,
            forecasts,
            aics,
            standard_errors,
            ar[:, : p[c]],
            -ma[:, : q[c]],
            means[c, :, 0],
            innovations[:, first[c] :],
        )
        return [
            fit if has_converged else None
            for fit, has_converged in zip(results, converged[rows], strict=True)
        ]

    return list(
        map(list, zip(*map(build_fit_results, range(len(candidates))), strict=True))
    )


def _compute_innovations(
    differenced: np.ndarray, params: np.ndarray, first: np.ndarray, period: int
) -> np.ndarray:
    """Compute the innovations of the differenced series, set to 0 before each candidate's ``first`` usable index."""
    num_fits, num_variants, num_params = params.shape
    params = params.reshape(-1, num_params).T.copy()
    w = differenced.T.repeat(num_variants, axis=1)
    padded = np.vstack([np.zeros((_MAX_ORDER, num_fits * num_variants)), w])
    innovations = padded[_MAX_ORDER:]
    for lag, coefficient in enumerate(_pacf_to_coefficients(params[:3]), 1):
        innovations[lag:] -= coefficient * w[:-lag]
    innovations[period:] -= params[6] * innovations[:-period]
    innovations *= np.arange(len(w))[:, None] >= first.repeat(num_variants)
    ma = _pacf_to_coefficients(params[3:6])[::-1].T
    start = first.min()
    for innovation, lagged in zip(
        innovations[start:], sliding_window_view(padded, _MAX_ORDER, axis=0)[start:]
    ):
        innovation += np.einsum("ck,ck->c", ma, lagged)
    for t in range(period, len(w), period):
        season = innovations[t : t + period]
        season += params[7] * innovations[t - period :][: len(season)]
    return innovations.T.copy().reshape(num_fits, num_variants, len(w))


def _pacf_to_coefficients(pacf: np.ndarray) -> np.ndarray:
    """Convert partial autocorrelations along the first axis to lag coefficients (Durbin-Levinson recursion)."""
    coefficients = pacf.copy()
    for order in range(1, len(pacf)):
        coefficients[:order] -= pacf[order] * coefficients[:order][::-1]
    return coefficients


def _build_lag_polynomials(lag: int, coefficients: np.ndarray) -> np.ndarray:
    """Build the lag polynomial 1 - coefficient * B^lag for each coefficient, one per row."""
    return np.column_stack(
        [
            np.ones(len(coefficients)),
            np.zeros((len(coefficients), lag - 1)),
            -coefficients,
        ]
    )


def _multiply_polynomials(polynomials: Sequence[np.ndarray]) -> np.ndarray:
    """Multiply matrices of polynomials row by row."""

    def convolve_rows(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        result = np.zeros((len(a), a.shape[1] + b.shape[1] - 1))
        for lag in np.flatnonzero(b.any(axis=0)):
            result[:, lag : lag + a.shape[1]] += b[:, lag, None] * a
        return result

    return reduce(convolve_rows, polynomials)


def _extend_series(
    history: np.ndarray, inputs: np.ndarray, polynomials: np.ndarray, horizon: int
) -> np.ndarray:
    """Extend each row of ``history`` so that applying its lag polynomial yields its zero-padded ``inputs``."""
    weights = polynomials[:, :0:-1].copy()
    max_lag = polynomials.shape[1] - 1
    extended = np.hstack(
        [
            np.zeros((len(history), max_lag)),
            history,
            inputs,
            np.zeros((len(history), horizon)),
        ]
    )[:, history.shape[1] :]
    for t in range(horizon):
        extended[:, max_lag + t] -= np.vecdot(weights, extended[:, t : max_lag + t])
    return extended[:, max_lag : max_lag + horizon]
