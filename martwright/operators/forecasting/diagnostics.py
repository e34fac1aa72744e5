"""Seasonality and residual diagnostics, computed with array expressions to avoid shuffles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, rank, row_number, try_divide

from martwright.functions.pvalues import chi_square_p_value
from martwright.operators.reshape import cross_join_values

SEASONAL_PERIODS = (3, 6, 12)


def _array_sum_sql(array: str) -> str:
    return f"aggregate({array}, 0D, (total, term) -> total + term)"


def _acf_sql(lag: str) -> str:
    """Return SQL for the autocorrelation of the centred array ``r``, normalized by its total sum of ``squares``."""
    return f"try_divide({_array_sum_sql(f'transform(r, (x, t) -> x * coalesce(get(r, t - {lag}), 0))')}, squares)"


def _spectral_power_sql(cycles: str) -> str:
    """Return SQL for the spectral power of ``r`` at an integer number of cycles."""
    angle = f"2 * pi() * {cycles} * t / size(r)"
    real, imaginary = (
        _array_sum_sql(f"transform(r, (x, t) -> x * {trig_func}({angle}))")
        for trig_func in ("cos", "sin")
    )
    return f"if(squares > 0, 2 / size(r) * (pow({real}, 2) + pow({imaginary}, 2)), 0)"


def _detrend(series: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the residuals ``r`` of a least-squares line and their sum of ``squares`` (exactly 0 for linear data)."""
    offset = "(t - (size(values) - 1) / 2)"
    n = "double(size(values))"
    return (
        series.selectExpr(
            *key,
            "values",
            f"{_array_sum_sql('values')} / {n} AS mean",
            f"{_array_sum_sql(f'transform(values, (y, t) -> y * {offset})')} * 12 / ({n} * ({n} * {n} - 1)) AS slope",
        )
        .selectExpr(
            *key,
            "mean",
            f"transform(values, (y, t) -> y - mean - slope * {offset}) AS r",
            "slope",
        )
        .withColumn("squares", expr(_array_sum_sql("transform(r, x -> x * x)")))
        .selectExpr(
            *key,
            "r",
            "if(squares > 1e-24 * (mean * mean + slope * slope), squares, 0) AS squares",
        )
    )


def compute_autocorrelations(
    series: DataFrame, key: Sequence[str], lags: int = 36
) -> DataFrame:
    """Compute the autocorrelation of each detrended series at lags 1 to ``lags``, limited by the series length."""
    lagged_df = cross_join_values(
        _detrend(series, key), "lag", range(1, lags + 1)
    ).where("lag < size(r)")
    return lagged_df.selectExpr(*key, "lag", f"coalesce({_acf_sql('lag')}, 0) AS acf")


def compute_periodogram(series: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compute the spectral power of each detrended series at every Fourier frequency."""
    return (
        _detrend(series, key)
        .selectExpr("*", "explode(sequence(1, int(size(r) / 2))) AS cycles")
        .selectExpr(
            *key,
            "cycles",
            "size(r) / cycles AS period",
            f"{_spectral_power_sql('cycles')} AS spectral_power",
        )
    )


def select_seasonal_period(
    series: DataFrame,
    key: Sequence[str],
    periods: Sequence[int] = SEASONAL_PERIODS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Rank the candidate periods by autocorrelation and by spectral power, and flag the lowest rank sum."""
    series_window = Window.partitionBy(*key)
    # Rank on rounded, scale-free values so that floating-point noise cannot break a tie.
    rank_metrics = ("acf", try_divide("spectral_power", "squares"))
    return (
        cross_join_values(_detrend(series, [*key, *keep]), "period", periods)
        .selectExpr(
            *key,
            *keep,
            "period",
            "squares",
            f"coalesce({_acf_sql('period')}, 0) AS acf",
            f"{_spectral_power_sql('ceil(size(r) / period - 0.5)')} AS spectral_power",
        )
        .withColumn(
            "rank_sum",
            sum(
                rank().over(series_window.orderBy(F.round(metric, 12).desc()))
                for metric in rank_metrics
            ),
        )
        .withColumn(
            "is_selected",
            row_number().over(series_window.orderBy("rank_sum", "period")) == 1,
        )
        .drop("squares")
    )


def ljung_box(residuals: DataFrame, key: Sequence[str], lags: int = 12) -> DataFrame:
    """Compute summary statistics and the Ljung-Box autocorrelation test for each series longer than ``lags``."""
    terms = f"transform(sequence(1, {lags}), lag -> pow({_acf_sql('lag')}, 2) / (size(r) - lag))"
    return (
        residuals.where(f"size(values) > {lags}")
        .selectExpr(
            *key, "values", f"{_array_sum_sql('values')} / size(values) AS mean"
        )
        .withColumn("r", expr("transform(values, y -> y - mean)"))
        .withColumn("squares", expr(_array_sum_sql("transform(r, x -> x * x)")))
        .selectExpr(
            *key,
            "size(r) AS residual_count",
            "mean AS residual_mean",
            "sqrt(squares / (size(r) - 1)) AS residual_std",
            f"size(r) * (size(r) + 2D) * {_array_sum_sql(terms)} AS q_statistic",
        )
        .withColumn("p_value", chi_square_p_value("q_statistic", lags))
    )


def build_error_metrics(
    forecast: str = "forecast", actual: str = "actual"
) -> dict[str, Column]:
    """Build MAE, RMSE, bias (forecast minus actual), sMAPE and WAPE expressions over two arrays; null if no forecast."""

    def mean_sql(term: str) -> str:
        return f"{_array_sum_sql(f'zip_with({forecast}, {actual}, (f, y) -> {term})')} / size({actual})"

    formulas = {
        "mae": mean_sql("abs(f - y)"),
        "rmse": f"sqrt({mean_sql('pow(f - y, 2)')})",
        "bias": mean_sql("f - y"),
        "smape": mean_sql("200 * abs(f - y) / greatest(abs(f) + abs(y), 1e-9)"),
        "wape": f"100 * {mean_sql('abs(f - y)')} / greatest({mean_sql('abs(y)')}, 1e-9 / size({actual}))",
    }
    return {name: expr(formula) for name, formula in formulas.items()}
