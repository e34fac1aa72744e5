"""Residual diagnostics and forecast drift monitoring for the selected models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when, zip_with

from martwright.functions.arrays import sample_std
from martwright.functions.rules import holds
from martwright.operators.forecasting import search
from martwright.operators.forecasting.diagnostics import build_error_metrics, ljung_box
from martwright.operators.forecasting.search import HORIZON
from martwright.operators.reshape import union_all
from martwright.plans.vehicles.hierarchy import Z_95, select_period_and_methods
from martwright.plans.vehicles.series import SERIES_KEY
from martwright.runtime import checkpoint

MAX_RECENT_WAPE = 8.0


def compute_arima_residuals(series: DataFrame) -> DataFrame:
    """Refit each series' best non-seasonal ARIMA without the test year, and return its residuals and Ljung-Box test."""
    # Non-seasonal orders ignore the period, so any value works.
    candidates = search.with_candidates(
        series.withColumn("period", lit(HORIZON)), "arima"
    )
    best_candidates = search.validate_candidates(candidates, SERIES_KEY).where(
        "candidate_rank = 1"
    )
    model_columns = [
        *SERIES_KEY,
        "candidate",
        "status",
        "ar",
        "ma",
        "fitted_mean",
        "residuals",
    ]
    fitted = checkpoint(
        search.refit(best_candidates, SERIES_KEY, HORIZON).select(*model_columns)
    )
    ljung_box_results = ljung_box(
        fitted.withColumn("values", col("residuals")), model_columns
    )
    return union_all([ljung_box_results, fitted.where("status = 'failed'")])


def compute_retraining_flags(
    series: DataFrame, max_wape: float = MAX_RECENT_WAPE
) -> DataFrame:
    """Return each component's monthly forecast over the test year, flagging the months that require retraining.

    A month is flagged if actual sales fall outside the 95% prediction interval estimated from the validation errors,
    or if the trailing three-month WAPE exceeds ``max_wape`` percent.
    """
    _, methods = select_period_and_methods(series)
    methods_with_sigma = methods.withColumn(
        "sigma",
        sample_std(
            zip_with("forecast", "actual", lambda forecast, actual: forecast - actual)
        ),
    )
    monthly_forecasts = search.refit_with_naive_fallback(
        methods_with_sigma, [*SERIES_KEY, "first_month", "sigma"], HORIZON
    ).selectExpr("*", "posexplode_outer(actual) AS (step, units)")
    trailing_wape = build_error_metrics(
        *(f"slice({name}, step - 1, 3)" for name in ("forecast", "actual"))
    )["wape"]
    return (
        monthly_forecasts.withColumn("wape_3", when(col("step") >= 2, trailing_wape))
        .selectExpr(
            *SERIES_KEY,
            f"add_months(first_month, size(values) - {HORIZON} + step) AS month_start",
            "bigint(units) AS actual",
            "if(family = 'baseline', 'seasonal_naive', candidate) AS method",
            "forecast[step] AS forecast",
            "sigma",
            f"greatest(forecast[step] - {Z_95} * sigma, 0) AS lower_95",
            f"forecast[step] + {Z_95} * sigma AS upper_95",
            "units < lower_95 OR units > upper_95 AS out_of_range",
            "wape_3",
        )
        .withColumn("needs_retraining", holds(f"out_of_range OR wape_3 > {max_wape}"))
    )
