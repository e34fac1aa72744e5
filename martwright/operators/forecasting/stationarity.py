"""Augmented Dickey-Fuller (ADF) and KPSS tests for whether a series needs differencing. Their null hypotheses are opposite."""

from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pandas_udf

from martwright.operators.reshape import melt
from martwright.operators.significance import ALPHA

# MacKinnon (1994), single series with a constant: coefficients (lowest power first) of the polynomials that map the
# statistic to a z-score below and above the cutoff, and the range in which they are valid.
_ADF_SMALL_P_COEFFICIENTS = (2.1659, 1.4412, 0.038269)
_ADF_LARGE_P_COEFFICIENTS = (1.7339, 0.93202, -0.12745, -0.010368)
_ADF_TAU_CUTOFF = -1.61
_ADF_TAU_RANGE = (-18.83, 2.74)

# Kwiatkowski et al. (1992), table 1: critical values for level and trend stationarity.
_KPSS_P_VALUES = (0.10, 0.05, 0.025, 0.01)
_KPSS_LEVEL_CRITICAL_VALUES = (0.347, 0.463, 0.574, 0.739)
_KPSS_TREND_CRITICAL_VALUES = (0.119, 0.146, 0.176, 0.216)

_RESULT_SCHEMA = "adf_statistic double, adf_lags int, adf_p double, kpss_statistic double, kpss_lags int, kpss_p double"


def run_stationarity_tests(series: DataFrame, key: Sequence[str]) -> DataFrame:
    """Run ADF and KPSS on each series' levels and first differences. ``is_stationary`` requires both to indicate it.

    KPSS allows a linear trend in the levels. Its p-value is only tabulated from 0.01 to 0.10 and is clipped to that
    range. A series with no residual variance, such as a constant, gets nulls.
    """

    @pandas_udf(_RESULT_SCHEMA)
    def run_adf_and_kpss(values: pd.Series, detrend: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [(*adf(y), *kpss(y, trend)) for y, trend in zip(values, detrend)],
            dtype=object,
        )

    diffs = expr("transform(slice(values, 2, size(values)), (y, t) -> y - values[t])")
    return (
        melt(
            series,
            key,
            {"level": "values", "first_difference": diffs},
            "transform",
            "values",
        )
        .withColumn("tests", run_adf_and_kpss("values", expr("transform = 'level'")))
        .selectExpr(*key, "transform", "size(values) AS value_count", "tests.*")
        .withColumn("is_stationary", expr(f"adf_p < {ALPHA} AND kpss_p >= {ALPHA}"))
    )


def adf(y: np.ndarray) -> tuple:
    """Return the ADF statistic, the lag order selected by AIC, and the p-value under the unit root null."""
    diffs = np.diff(y)

    def fit_ols(lags: int, start: int) -> tuple[np.ndarray, float, float]:
        lagged_diffs = (diffs[start - lag : -lag] for lag in range(1, lags + 1))
        design = np.column_stack(
            [
                y[start:-1] - y.mean(),
                np.full(len(diffs) - start, y.std()),
                *lagged_diffs,
            ]
        )
        design_pinv = np.linalg.pinv(design)
        coefficients = design_pinv @ diffs[start:]
        return (
            design_pinv,
            coefficients[0],
            np.sum((diffs[start:] - design @ coefficients) ** 2),
        )

    max_lags = min(int(np.ceil(12 * (len(y) / 100) ** 0.25)), len(y) // 2 - 2)
    num_obs = len(diffs) - max_lags
    lags = min(
        range(max_lags + 1),
        key=lambda num_lags: num_obs * np.log(fit_ols(num_lags, max_lags)[2] + 1e-300)
        + 2 * num_lags,
    )
    design_pinv, level_coefficient, sse = fit_ols(lags, lags)
    if sse <= 1e-20 * (y @ y):
        return None, None, None
    statistic = level_coefficient / np.sqrt(
        sse / (len(diffs) - 2 * lags - 2) * (design_pinv[0] @ design_pinv[0])
    )
    polynomial = (
        _ADF_SMALL_P_COEFFICIENTS
        if statistic <= _ADF_TAU_CUTOFF
        else _ADF_LARGE_P_COEFFICIENTS
    )
    return (
        statistic,
        lags,
        NormalDist().cdf(
            np.polyval(polynomial[::-1], np.clip(statistic, *_ADF_TAU_RANGE))
        ),
    )


def kpss(y: np.ndarray, detrend: bool) -> tuple:
    """Return the KPSS statistic, the bandwidth (Hobijn et al., 1998), and the p-value under the stationarity null."""
    n, time = len(y), np.arange(len(y))
    residuals = y - np.polyval(np.polyfit(time, y, int(detrend)), time)
    if residuals @ residuals <= 1e-20 * (y @ y):
        return None, None, None
    autocovariances = (
        np.correlate(residuals, residuals, "full")[n - 1 :]
        * np.where(time > 0, 2, 1)
        / n
    )
    pilot_lags = slice(int(n ** (2 / 9)) + 1)
    squared_moment_ratio = (time[pilot_lags] @ autocovariances[pilot_lags]) ** 2 / max(
        autocovariances[pilot_lags].sum() ** 2, 1e-24 * autocovariances[0] ** 2
    )
    lags = int(min(n - 1, 1.1447 * (squared_moment_ratio * n) ** (1 / 3)))
    long_run_variance = autocovariances @ (1 - time / (lags + 1)).clip(0)
    statistic = np.sum(np.cumsum(residuals) ** 2) / (n**2 * long_run_variance)
    return (
        statistic,
        lags,
        np.interp(
            statistic,
            _KPSS_TREND_CRITICAL_VALUES if detrend else _KPSS_LEVEL_CRITICAL_VALUES,
            _KPSS_P_VALUES,
        ),
    )
