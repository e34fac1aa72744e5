"""Robust seasonal-trend decomposition using loess (STL; Cleveland et al., 1990) with residual outlier detection."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, median

SEASONAL_WINDOW = 7
INNER_ITERATIONS = 2
ROBUST_ITERATIONS = 15

# Scale constant and conventional outlier threshold for the modified z-score (Iglewicz and Hoaglin, 1993).
NORMAL_MAD = 0.6745
OUTLIER_Z_THRESHOLD = 3.5


def decompose(series: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``value``, ``trend``, ``seasonal``, ``residual`` and an outlier score and flag per series and ``step``."""

    @arrow_udf("array<array<double>>")
    def stl_udf(values: pa.Array, periods: pa.Array) -> pa.Array:
        components = [
            list(stl(np.array(y), period))
            for y, period in zip(values.to_pylist(), periods.to_pylist())
        ]
        return pa.array(components, pa.list_(pa.list_(pa.float64())))

    series_window = Window.partitionBy(*key)
    return (
        series.withColumn("parts", stl_udf("values", "period"))
        .selectExpr("*", "posexplode_outer(values) AS (step, value)")
        .selectExpr(
            "* EXCEPT (values, parts)",
            "parts[0][step] AS trend",
            "parts[1][step] AS seasonal",
        )
        .withColumn("residual", expr("value - trend - seasonal"))
        .withColumn(
            "deviation", col("residual") - median("residual").over(series_window)
        )
        .withColumn("typical", median(F.abs("deviation")).over(series_window))
        .withColumn(
            "robust_z", expr(f"{NORMAL_MAD} * deviation / greatest(typical, 1e-9)")
        )
        .withColumn("review_flag", F.abs("robust_z") > OUTLIER_Z_THRESHOLD)
        .drop("deviation", "typical")
    )


def stl(y: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the trend and seasonal components of a series spanning at least two periods."""
    n = len(y)
    trend_smoother = _Loess(
        n, _next_odd_integer(1.5 * period / (1 - 1.5 / SEASONAL_WINDOW))
    )
    low_pass_smoother = _Loess(n, _next_odd_integer(period))
    subseries_smoothers = [
        _Loess(len(y[phase::period]), SEASONAL_WINDOW, margin=1)
        for phase in range(period)
    ]
    moving_average_kernel = np.convolve(
        np.convolve(np.ones(period), np.ones(period)), np.ones(3)
    ) / (3 * period**2)
    low_pass_matrix = low_pass_smoother.matrix(np.ones(n))
    trend, robustness_weights, cycle = np.zeros(n), np.ones(n), np.empty(n + 2 * period)
    for _ in range(ROBUST_ITERATIONS + 1):
        trend_matrix = trend_smoother.matrix(robustness_weights)
        subseries_matrices = [
            smoother.matrix(robustness_weights[phase::period])
            for phase, smoother in enumerate(subseries_smoothers)
        ]
        for _ in range(INNER_ITERATIONS):
            for phase, matrix in enumerate(subseries_matrices):
                cycle[phase::period] = matrix @ (y - trend)[phase::period]
            seasonal = cycle[period:-period] - low_pass_matrix @ np.convolve(
                cycle, moving_average_kernel, "valid"
            )
            trend = trend_matrix @ (y - seasonal)
        abs_residuals = np.abs(y - trend - seasonal)
        abs_residuals /= max(
            6 * np.median(abs_residuals), 1e-12 * np.abs(y).max(), 1e-300
        )
        # The second term only matters when every value in a window is an outlier: the least extreme then dominate.
        robustness_weights = (1 - abs_residuals.clip(max=1) ** 2) ** 2 + 1e-12 / (
            1 + abs_residuals
        ) ** 4
    return trend, seasonal


def _next_odd_integer(value: float) -> int:
    return 2 * int((value + 1) // 2) + 1


class _Loess:
    """Local linear smoother for ``n`` equally spaced values that extrapolates ``margin`` positions beyond each end."""

    def __init__(self, n: int, window: int, margin: int = 0):
        self.offsets = np.arange(n) - np.arange(-margin, n + margin)[:, None]
        distances = np.abs(self.offsets)
        bandwidth = (
            np.sort(distances)[:, [min(window, n) - 1]] + max(window - n, 0) // 2
        )
        self.closeness = (1 - (distances / bandwidth).clip(max=1) ** 3) ** 3

    def matrix(self, robustness_weights: np.ndarray) -> np.ndarray:
        """Return the smoother matrix that maps values to smoothed values under the given robustness weights."""
        weights = self.closeness * robustness_weights
        weights /= weights.sum(axis=1, keepdims=True)
        mean_offset = (weights * self.offsets).sum(axis=1, keepdims=True)
        variance = (weights * (self.offsets - mean_offset) ** 2).sum(
            axis=1, keepdims=True
        )
        has_slope = np.sqrt(variance) > 1e-3 * (len(robustness_weights) - 1)
        return weights * (
            1
            - mean_offset
            * (self.offsets - mean_offset)
            / np.where(has_slope, variance, np.inf)
        )
