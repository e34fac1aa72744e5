"""Hierarchical (bottom-up) forecasting of total sales, and next year's outlook."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from martwright.functions.numbers import percent_change
from martwright.operators.forecasting import partition_series, search
from martwright.operators.forecasting.diagnostics import build_error_metrics
from martwright.operators.forecasting.search import HORIZON
from martwright.operators.joins import attach_scalars
from martwright.plans.vehicles.series import IS_TOTAL, SERIES_KEY, add_seasonal_period
from martwright.runtime import checkpoint, run_in_parallel

Z_95 = 1.96


def select_period_and_methods(series: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the total with its seasonal ``period``, and each component's best method on validation at that period."""
    series = partition_series(series, SERIES_KEY)
    # The total is a single row. Repartition it so that its stages do not launch a task per component partition.
    total = checkpoint(add_seasonal_period(series.where(IS_TOTAL).repartition(1)))
    components = attach_scalars(series.where(f"NOT {IS_TOTAL}"), total.select("period"))
    return total, search.choose_seasonal_method(components, SERIES_KEY)


class HierarchicalBacktest:
    """Backtests the total's model families and each component's seasonal method, all at the total's period."""

    def __init__(self, series: DataFrame):
        self.total, methods = select_period_and_methods(series)
        self.families, self.components = run_in_parallel(
            series.sparkSession,
            [
                lambda: checkpoint(search.backtest_families(self.total, SERIES_KEY)),
                lambda: checkpoint(
                    search.refit_with_naive_fallback(
                        methods, SERIES_KEY, HORIZON
                    ).withColumns(build_error_metrics())
                ),
            ],
        )

    def component_report(self) -> DataFrame:
        """Return each component's selected method and test error metrics."""
        return self.components.select(
            *SERIES_KEY, "candidate", "validation_mae", "status", *build_error_metrics()
        )

    def family_report(self) -> DataFrame:
        """Return each model family's best candidate for the total, with its test error metrics."""
        return self.families.select(
            "family",
            "candidate",
            "validation_mae",
            "status",
            *build_error_metrics(),
            "is_champion",
        )

    def approaches(self) -> DataFrame:
        """Return the total's test forecast and errors per approach: direct, bottom-up by region, bottom-up by model."""
        direct = self.families.where("is_champion").selectExpr(
            "'direct' AS approach", "forecast"
        )
        component_forecasts = self.components.selectExpr(
            "series_level AS approach", "forecast"
        )
        actuals = self.total.selectExpr(
            f"slice(values, -{HORIZON}, {HORIZON}) AS actual",
            f"add_months(first_month, size(values) - {HORIZON}) AS first_test_month",
        )
        return attach_scalars(
            _sum_forecasts(direct.union(component_forecasts), ["approach"]), actuals
        ).withColumns(build_error_metrics())

    def test_months(self) -> DataFrame:
        """Explode ``approaches`` into one row per approach and test month."""
        return (
            self.approaches()
            .selectExpr("*", "posexplode(actual) AS (step, units)")
            .selectExpr(
                "approach",
                "add_months(first_test_month, step) AS month_start",
                "bigint(units) AS actual",
                "component_count",
                "forecast[step] AS forecast",
                "mae",
                "wape",
            )
        )

    def outlook(self, level: str = "model") -> DataFrame:
        """Forecast next year by month, bottom-up from ``level`` and directly with the total's best non-seasonal ARIMA.

        Both are refitted on the full history. The bottom-up prediction interval uses the standard deviation of its test
        errors; the ARIMA interval uses the model's standard errors.
        """
        level_components = self.components.where(col("series_level") == level)
        bottom_up = _sum_forecasts(
            search.refit_with_naive_fallback(level_components, SERIES_KEY, held_back=0),
            [],
        ).selectExpr("forecast AS summed")
        error_stddev = (
            self.test_months()
            .where(col("approach") == level)
            .selectExpr("stddev(forecast - actual) AS sigma")
        )
        direct = search.refit(
            self.families.where("family = 'arima'"), SERIES_KEY, held_back=0
        )
        arrays_to_sum = {
            "last_year_total": f"slice(values, -{HORIZON}, {HORIZON})",
            "forecast_total": "summed",
        }
        return (
            attach_scalars(
                attach_scalars(
                    direct.join(
                        self.total.select(*SERIES_KEY, "first_month"), SERIES_KEY
                    ),
                    bottom_up,
                ),
                error_stddev,
            )
            .withColumns(
                {
                    name: expr(f"aggregate({array}, 0D, (a, b) -> a + b)")
                    for name, array in arrays_to_sum.items()
                }
            )
            .selectExpr("*", "posexplode_outer(summed) AS (step, expected)")
            .selectExpr(
                "add_months(first_month, size(values) + step) AS month_start",
                "expected AS forecast",
                "sigma",
                f"greatest(expected - {Z_95} * sigma, 0) AS lower_95",
                f"expected + {Z_95} * sigma AS upper_95",
                "forecast[step] AS direct_forecast",
                f"forecast[step] - {Z_95} * standard_errors[step] AS direct_lower_95",
                f"forecast[step] + {Z_95} * standard_errors[step] AS direct_upper_95",
                "bigint(last_year_total) AS last_year_total",
                "forecast_total",
            )
            .withColumn(
                "growth_pct", percent_change("last_year_total", "forecast_total")
            )
        )


def _sum_forecasts(forecasts: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    step_sums = ", ".join(f"sum(forecast[{step}])" for step in range(HORIZON))
    return forecasts.groupBy(*group_keys).agg(
        count("*").alias("component_count"), expr(f"array({step_sums}) AS forecast")
    )
