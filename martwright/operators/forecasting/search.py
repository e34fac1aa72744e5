"""Candidate searches and backtests over every series.

The last ``horizon`` values of a series are its test period and those before them its validation period. Candidates
are chosen on validation only; the test period is used once, to score the choice.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    row_number,
    split,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from martwright.functions.rules import recode
from martwright.operators.forecasting import (
    arima,
    partition_series,
    smoothing,
    trend_fourier,
)
from martwright.operators.forecasting.diagnostics import (
    SEASONAL_PERIODS,
    build_error_metrics,
)
from martwright.operators.joins import join_nullsafe
from martwright.operators.ordered import first_per_key
from martwright.operators.reshape import cross_join_values
from martwright.runtime import checkpoint

HORIZON = 12

CANDIDATES = {
    "baseline": ("naive", *(f"seasonal_{period}" for period in SEASONAL_PERIODS)),
    "smoothing": smoothing.CANDIDATES,
    "arima": arima.NON_SEASONAL_CANDIDATES,
    "sarima": arima.SEASONAL_CANDIDATES,
    "trend_fourier": trend_fourier.CANDIDATES,
}
_FORECASTERS_BY_FAMILY = {
    "smoothing": smoothing.forecast_many,
    "arima": arima.forecast_many,
    "sarima": arima.forecast_many,
    "trend_fourier": trend_fourier.forecast_many,
}
_FIT_FIELDS = "forecast: array<double>, aic: double, standard_errors: array<double>"
_DETAILED_FIT_FIELDS = f"{_FIT_FIELDS}, ar: array<double>, ma: array<double>, fitted_mean: double, residuals: array<double>"

# A task fits up to so many series of the same length together, which bounds its memory.
_SERIES_PER_CALL = 512


def with_candidates(series: DataFrame, *families: str) -> DataFrame:
    """One row per series and ``family`` that lists all of the family's ``candidates``."""
    grids = {
        family: split(lit(" ".join(CANDIDATES[family])), " ") for family in families
    }
    return cross_join_values(series, "family", families).withColumn(
        "candidates", recode("family", grids)
    )


def forecast_candidates(
    tasks: DataFrame, held_back: int, horizon: int = HORIZON, fields: str = _FIT_FIELDS
) -> DataFrame:
    """One row per listed ``candidate``, fitted to all but the last ``held_back`` values of its series.

    ``tasks`` have ``values``, ``period``, ``family`` and ``candidates``. The result adds ``forecast`` (null if the fit
    failed), ``aic``, ``standard_errors`` and the ``actual`` values that followed.
    """
    history = expr(f"slice(values, 1, size(values) - {held_back})")
    fitted = tasks.withColumn(
        "fits",
        _fit_family(struct("family", "candidates", "period", history), horizon, fields),
    )
    naive = when(col("family") == "baseline", _naive_forecast(held_back, horizon))
    return (
        fitted.selectExpr("*", "posexplode_outer(candidates) AS (at, candidate)")
        .selectExpr("* EXCEPT (at, candidates, fits)", "inline(array(fits[at]))")
        .withColumns(
            {
                "forecast": coalesce(naive, "forecast"),
                "actual": _holdout_actuals(held_back, horizon),
            }
        )
    )


def compute_baseline_errors(
    series: DataFrame, held_back: int | str, horizon: int = HORIZON
) -> DataFrame:
    """The errors of each naive ``candidate``, without any Python; ``held_back`` may name a column."""
    return (
        cross_join_values(series, "candidate", CANDIDATES["baseline"])
        .withColumns(
            {
                "forecast": _naive_forecast(held_back, horizon),
                "actual": _holdout_actuals(held_back, horizon),
            }
        )
        .withColumns(build_error_metrics())
    )


def validate_candidates(
    tasks: DataFrame, key: Sequence[str], horizon: int = HORIZON
) -> DataFrame:
    """Every candidate's ``status`` and ``validation_mae``, and its ``candidate_rank`` within its series and family."""
    merit = Window.partitionBy(*key, "family").orderBy(
        asc_nulls_last("validation_mae"), "aic", "candidate"
    )
    return (
        forecast_candidates(tasks, 2 * horizon, horizon)
        .withColumns(
            {"status": _fit_status(), "validation_mae": build_error_metrics()["mae"]}
        )
        .withColumn(
            "candidate_rank", when(isnotnull("forecast"), row_number().over(merit))
        )
    )


def refit(
    chosen: DataFrame, key: Sequence[str], held_back: int, horizon: int = HORIZON
) -> DataFrame:
    """Fit each validated row's one candidate again, to a longer history, with any terms and residuals it has."""
    tasks = chosen.selectExpr(
        *key,
        "values",
        "period",
        "family",
        "validation_mae",
        "array(candidate) AS candidates",
    )
    fitted = forecast_candidates(
        partition_series(tasks, key), held_back, horizon, _DETAILED_FIT_FIELDS
    )
    return fitted.withColumn("status", _fit_status())


def backtest_families(
    series: DataFrame, key: Sequence[str], horizon: int = HORIZON
) -> DataFrame:
    """Each family's best candidate, refitted and scored on the test period; ``is_champion`` won on validation."""
    ranked = validate_candidates(with_candidates(series, *CANDIDATES), key, horizon)
    # Only the winners get their values back, so the ranking does not sort a copy of the series for every candidate.
    best = checkpoint(
        ranked.where("candidate_rank = 1").select(
            *key, "family", "candidate", "validation_mae"
        )
    )
    winners = join_nullsafe(best, series, key, "inner")
    standing = Window.partitionBy(*key).orderBy("validation_mae", "family")
    tested = refit(winners, key, horizon, horizon).withColumns(build_error_metrics())
    return tested.withColumn("is_champion", row_number().over(standing) == 1)


def choose_seasonal_method(
    series: DataFrame, key: Sequence[str], horizon: int = HORIZON
) -> DataFrame:
    """Per series, the best on validation of seasonal naive, which wins ties, and Holt-Winters at its ``period``."""
    variants = ", ".join(
        f"concat('hw_', period, '_{variant}')" for variant in smoothing.SEASON_VARIANTS
    )
    tasks = cross_join_values(series, "family", ["baseline", "smoothing"]).withColumn(
        "candidates",
        expr(
            f"if(family = 'baseline', array(concat('seasonal_', period)), array({variants}))"
        ),
    )
    return first_per_key(
        validate_candidates(tasks, key, horizon).where("candidate_rank = 1"),
        key,
        ["validation_mae", "family"],
    )


def refit_with_naive_fallback(
    chosen: DataFrame, key: Sequence[str], held_back: int, horizon: int = HORIZON
) -> DataFrame:
    """``refit``, falling back to repeating the last season where the fit fails."""
    fallback = _naive_forecast(held_back, horizon, "period")
    return refit(chosen, key, held_back, horizon).withColumn(
        "forecast", coalesce("forecast", fallback)
    )


def _naive_forecast(
    held_back: int | str, horizon: int, period: str | None = None
) -> Column:
    """The naive forecast that repeats the last ``period`` values; by default the candidate's name gives the period."""
    period = (
        period or "coalesce(try_cast(substring_index(candidate, '_', -1) AS INT), 1)"
    )
    first = f"size(values) - {held_back} - {period}"
    return expr(
        f"transform(sequence(0, {horizon - 1}), step -> values[{first} + step % {period}])"
    )


def _holdout_actuals(held_back: int | str, horizon: int) -> Column:
    return expr(f"slice(values, size(values) - {held_back} + 1, {horizon})")


def _fit_status() -> Column:
    return expr("nvl2(forecast, 'ok', 'failed')")


def _fit_family(task: Column, horizon: int, fields: str) -> Column:
    fits_type = DataType.fromDDL(f"array<struct<{fields}>>")
    result_type = to_arrow_type(fits_type)

    def fit(
        family: str, candidates: Sequence[str], period: int, histories: np.ndarray
    ) -> pa.Array:
        fits = [[None] * len(candidates)] * len(histories)
        if family in _FORECASTERS_BY_FAMILY:
            # Trial parameters may overflow; such steps are rejected, and a forecast that is not finite has failed.
            with np.errstate(all="ignore"):
                fits = _FORECASTERS_BY_FAMILY[family](
                    histories, candidates, period, horizon
                )
        kept = [
            [
                each._asdict() if each and np.isfinite(each.forecast).all() else None
                for each in own
            ]
            for own in fits
        ]
        return pa.array(kept, result_type)

    @arrow_udf(fits_type)
    def fit_batch(tasks: pa.Array) -> pa.Array:
        families, candidates, periods, histories = (
            column.to_pylist() for column in tasks.flatten()
        )
        alike, order, results = defaultdict(list), [], []
        for row, kind in enumerate(
            zip(
                families,
                map(tuple, candidates),
                periods,
                map(len, histories),
                strict=True,
            )
        ):
            alike[kind].append(row)
        for (*settings, _), rows in alike.items():
            order += rows
            for some in np.array_split(rows, math.ceil(len(rows) / _SERIES_PER_CALL)):
                results.append(
                    fit(*settings, np.array([histories[row] for row in some]))
                )
        return pa.concat_arrays(results).take(np.argsort(order))

    return fit_batch(task)
