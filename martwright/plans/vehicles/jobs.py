"""Jobs that run diagnostics and forecasts on vehicle sales from Parquet or CSV input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from martwright.operators.forecasting import diagnostics, partition_series, search
from martwright.operators.forecasting.decomposition import decompose
from martwright.operators.forecasting.search import HORIZON
from martwright.operators.forecasting.stationarity import run_stationarity_tests
from martwright.operators.joins import attach_scalars
from martwright.operators.reshape import melt
from martwright.plans.vehicles import monitoring, series
from martwright.plans.vehicles.hierarchy import HierarchicalBacktest
from martwright.plans.vehicles.series import (
    IS_TOTAL,
    SERIES_KEY,
    exclude_test_year,
    add_seasonal_period,
)
from martwright.runtime import checkpoint, run_in_parallel
from martwright.sources.tables import read_table
from martwright.sources.warehouse import Warehouse

# Two years for training, one for validation and one for testing.
MIN_FORECAST_MONTHS = 4 * HORIZON

_SEARCH_RESULT_COLUMNS = [
    "candidate",
    "status",
    "forecast",
    "validation_mae",
    "candidate_rank",
]


def vehicle_forecast_run(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run data quality checks, model selection and backtests, then forecast next year with prediction intervals."""
    sales = read_table(spark, source_dir, "vehicle_months")
    monthly = checkpoint(series.monthly_series(sales))
    unit_arrays = checkpoint(series.build_unit_arrays(monthly))

    def export_diagnostics(release: Warehouse) -> None:
        release.export_csv(
            source_issues=series.source_issues(sales, monthly),
            monthly_series=series.add_change_metrics(monthly),
            seasonality_evidence=diagnostics.select_seasonal_period(
                exclude_test_year(unit_arrays), SERIES_KEY
            ),
            yearly_growth=series.yearly_growth(monthly),
            factor_correlations=series.factor_correlations(monthly.where(IS_TOTAL)),
        )

    def export_forecast(release: Warehouse) -> DataFrame:
        backtest = HierarchicalBacktest(_filter_forecastable(unit_arrays))
        outlook = checkpoint(backtest.outlook())
        approaches = backtest.approaches().select(
            "approach", "component_count", *diagnostics.build_error_metrics()
        )
        release.export_csv(
            model_comparison=backtest.family_report(),
            hierarchy_comparison=approaches,
            forecast=outlook,
        )
        champion = backtest.families.where("is_champion")
        summary = champion.selectExpr(
            "period", "family AS best_family", "candidate AS best_model"
        )
        best_approach = approaches.selectExpr(
            "min_by(approach, mae) AS best_approach", "min(mae) AS best_approach_mae"
        )
        forecast_totals = outlook.selectExpr(
            "max(forecast_total) AS forecast_total", "max(growth_pct) AS growth_pct"
        )
        release.export_json(
            "summary",
            attach_scalars(attach_scalars(summary, best_approach), forecast_totals),
        )
        return outlook

    with Warehouse(spark, output_dir).release() as release:
        return run_in_parallel(
            spark,
            [lambda: export_forecast(release), lambda: export_diagnostics(release)],
        )[0]


def vehicle_monthly_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build complete monthly series for the total, each region and each model, with change metrics and a time split."""
    return series.add_change_metrics(_load_monthly_series(spark, source_dir))


def vehicle_yearly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each series' yearly units and revenue, their growth, and each region's and model's share."""
    return series.yearly_growth(_load_monthly_series(spark, source_dir))


def vehicle_factor_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlate market factors with each series' sales, and identify correlations due only to a shared trend."""
    return series.factor_correlations(
        checkpoint(_load_monthly_series(spark, source_dir))
    )


def season_selection(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select each series' seasonal period, and write the supporting autocorrelations and periodogram."""
    history = exclude_test_year(_load_partitioned_series(spark, source_dir))
    Warehouse(spark, output_dir).write_all(
        autocorrelations=diagnostics.compute_autocorrelations(history, SERIES_KEY),
        periodogram=diagnostics.compute_periodogram(history, SERIES_KEY),
    )
    return diagnostics.select_seasonal_period(history, SERIES_KEY)


def series_autocorrelations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each detrended series' autocorrelations at lags of up to three years."""
    return diagnostics.compute_autocorrelations(
        exclude_test_year(_load_unit_arrays(spark, source_dir)), SERIES_KEY
    )


def series_periodogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each detrended series' periodogram (spectral power per period)."""
    return diagnostics.compute_periodogram(
        exclude_test_year(_load_unit_arrays(spark, source_dir)), SERIES_KEY
    )


def series_decomposition_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decompose each series into trend, seasonality and residual, and flag anomalous months without removing them."""
    return decompose(
        add_seasonal_period(_load_partitioned_series(spark, source_dir)), SERIES_KEY
    ).selectExpr(
        *SERIES_KEY,
        "add_months(first_month, step) AS month_start",
        "period",
        "bigint(value) AS units",
        "trend",
        "seasonal",
        "residual",
        "robust_z",
        "review_flag",
    )


def series_stationarity_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the ADF and KPSS tests on each series' levels and first differences, excluding the test year."""
    return run_stationarity_tests(
        exclude_test_year(_load_partitioned_series(spark, source_dir)), SERIES_KEY
    )


def residual_diagnostics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the Ljung-Box test on the residuals of each series' 12-month seasonal-naive forecast."""
    residuals = expr(
        "transform(slice(values, 13, size(values)), (units, month) -> units - values[month])"
    )
    return diagnostics.ljung_box(
        exclude_test_year(_load_unit_arrays(spark, source_dir)).withColumn(
            "values", residuals
        ),
        SERIES_KEY,
    )


def forecast_baselines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backtest the naive and seasonal-naive forecasts of every series on its validation and test years."""
    unit_arrays = _load_unit_arrays(spark, source_dir).where(
        f"size(values) >= {3 * HORIZON}"
    )
    holdout_months = {"validation": lit(2 * HORIZON), "test": lit(HORIZON)}
    errors = search.compute_baseline_errors(
        melt(
            unit_arrays,
            [*SERIES_KEY, "values"],
            holdout_months,
            "split_name",
            "held_back",
        ),
        "held_back",
    )
    return errors.selectExpr(
        *SERIES_KEY,
        "split_name",
        "candidate AS model_name",
        *diagnostics.build_error_metrics(),
    )


def forecast_smoothing_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit 15 exponential-smoothing candidates to every series and rank them on the validation year."""
    return _search_with_series_periods(spark, source_dir, "smoothing")


def forecast_trend_fourier_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit 17 changepoint-trend models with Fourier seasonality to every series and rank them on the validation year."""
    return _search_with_series_periods(spark, source_dir, "trend_fourier")


def forecast_arima_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Search 48 non-seasonal and 143 seasonal ARIMA orders for every series and rank them on the validation year."""
    series_with_period = add_seasonal_period(
        _filter_forecastable(_load_partitioned_series(spark, source_dir))
    )
    return search.validate_candidates(
        search.with_candidates(series_with_period, "arima", "sarima"), SERIES_KEY
    ).select(
        *SERIES_KEY,
        "candidate",
        "family",
        "status",
        "forecast",
        "validation_mae",
        "aic",
        "candidate_rank",
    )


def forecast_family_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Select each model family's best candidate on validation, refit it, and evaluate it once on the test year."""
    series_with_period = add_seasonal_period(
        _filter_forecastable(_load_partitioned_series(spark, source_dir))
    )
    return search.backtest_families(series_with_period, SERIES_KEY).select(
        *SERIES_KEY,
        "family",
        "actual",
        "candidate",
        "validation_mae",
        "status",
        "forecast",
        *diagnostics.build_error_metrics(),
        "is_champion",
    )


def forecast_bottom_up(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the direct forecast of the total with bottom-up forecasts by region and by model."""
    backtest = HierarchicalBacktest(
        _filter_forecastable(_load_unit_arrays(spark, source_dir))
    )
    Warehouse(spark, output_dir).write("component_methods", backtest.component_report())
    return backtest.test_months()


def arima_residual_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test the residuals of each series' selected ARIMA model for autocorrelation."""
    return monitoring.compute_arima_residuals(
        _filter_forecastable(_load_partitioned_series(spark, source_dir))
    )


def forecast_retrain_monitor(
    spark: SparkSession, source_dir: str, max_wape: float = monitoring.MAX_RECENT_WAPE
) -> DataFrame:
    """Monitor each region's and model's forecast over the test year and flag the months that require retraining."""
    return monitoring.compute_retraining_flags(
        _filter_forecastable(_load_unit_arrays(spark, source_dir)), max_wape
    )


def _load_monthly_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return series.monthly_series(read_table(spark, source_dir, "vehicle_months"))


def _load_unit_arrays(spark: SparkSession, source_dir: str) -> DataFrame:
    return series.build_unit_arrays(
        series.monthly_series(
            read_table(spark, source_dir, "vehicle_months"), ["units"]
        )
    )


def _load_partitioned_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return partition_series(_load_unit_arrays(spark, source_dir), SERIES_KEY)


def _filter_forecastable(unit_arrays: DataFrame) -> DataFrame:
    return unit_arrays.where(f"size(values) >= {MIN_FORECAST_MONTHS}")


def _search_with_series_periods(
    spark: SparkSession, source_dir: str, family: str
) -> DataFrame:
    unit_arrays = _filter_forecastable(
        _load_partitioned_series(spark, source_dir)
    ).withColumn("period", lit(None).cast("int"))
    return search.validate_candidates(
        search.with_candidates(unit_arrays, family), SERIES_KEY
    ).select(*SERIES_KEY, *_SEARCH_RESULT_COLUMNS)
