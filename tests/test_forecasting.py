"""Forecasting tests: per-series fits on synthetic signals, and model selection and backtesting invariants for jobs."""

import json

import numpy as np
import pandas as pd
import pytest

from martwright.functions.pvalues import chi_square_tail
from martwright.operators.forecasting import arima, fitting, smoothing, trend_fourier
from martwright.operators.forecasting.decomposition import stl
from martwright.operators.forecasting.stationarity import adf, kpss
from martwright.plans.vehicles import jobs
from tests.support import (
    list_export_files,
    keyed,
    read_published_table,
    read_export,
    read_source,
    rows,
    run_spec_sql,
    write_source,
)

SERIES_KEY = ["series_level", "series_name"]
TIME_INDEX = np.arange(96)
SEASONAL_COMPONENT = np.tile([-20, -15, 10, -5, 0, 20, -10, -25, 15, 0, 5, 25], 8)


def write_sales(directory, **units_by_region) -> str:
    records = [
        {
            "region_name": region,
            "model_name": "m",
            "sale_year": 2018 + t // 12,
            "sale_month": t % 12 + 1,
            "units_sold": n,
        }
        for region, units in units_by_region.items()
        for t, n in enumerate(map(int, units))
    ]
    return write_source(directory, "vehicle_months", records)


@pytest.fixture(scope="module")
def history(tables) -> pd.Series:
    return (
        run_spec_sql(tables, "unit_history")
        .sort_values("t")
        .groupby(SERIES_KEY)
        .y.apply(np.array)
    )


def test_smoothing_recovers_trend_and_seasonality():
    additive = 300 + 2.0 * TIME_INDEX + SEASONAL_COMPONENT
    multiplicative = (300 + 2.0 * TIME_INDEX) * (1 + SEASONAL_COMPONENT / 100)
    for candidate, signal in (
        ("hw_12_add", additive),
        ("hw_12_mul", multiplicative),
        ("holt", 5 + 3.0 * TIME_INDEX),
    ):
        (fit,) = smoothing.forecast(signal[:84], [candidate], 12, 12)
        assert fit.forecast == pytest.approx(signal[84:], rel=1e-3)
    assert smoothing.forecast(np.append(additive, 0), ["hw_3_mul"], 3, 12) == [None]


def test_simple_smoothing_minimizes_squared_error():
    rng = np.random.default_rng(0)
    y = 100 + rng.normal(size=80).cumsum() + rng.normal(0, 2, 80)

    def compute_sse_and_forecast(alpha: float) -> tuple[float, float]:
        levels = [0.0]
        for value in y:
            levels.append(levels[-1] + alpha * (value - levels[-1]))
        decay = (1 - alpha) ** np.arange(80)
        errors = y - levels[:-1]
        initial_level = decay @ errors / (decay @ decay)
        return (
            np.sum((errors - initial_level * decay) ** 2),
            levels[-1] + initial_level * (1 - alpha) ** 80,
        )

    (fit,) = smoothing.forecast(y, ["ses"], 12, 3)
    assert fit.forecast == pytest.approx(
        [min(map(compute_sse_and_forecast, np.linspace(0, 1, 1001)))[1]] * 3, abs=0.01
    )


def test_alternative_initial_gains_do_not_improve_smoothing_fit(history, monkeypatch):
    def compute_sse() -> np.ndarray:
        with np.errstate(all="ignore"):
            fits = [
                smoothing.forecast(y[:-24].astype(float), smoothing.CANDIDATES, 12, 12)
                for y in history
            ]
        return np.array(
            [
                fit.residuals @ fit.residuals
                for series_fits in fits
                for fit in series_fits
                if fit
            ]
        )

    baseline_sse = compute_sse()
    monkeypatch.setattr(smoothing, "_LEVEL_GAINS", (0.25, 0.8))
    monkeypatch.setattr(smoothing, "_OTHER_GAINS", (0.2, 0.8))
    assert (baseline_sse / compute_sse()).max() < 1.01


def test_arima_recovers_known_coefficients():
    shocks = np.random.default_rng(1).normal(size=3000)
    y = np.zeros(3000)
    for t in range(1, 3000):
        y[t] = 0.7 * y[t - 1] + shocks[t] + 0.4 * shocks[t - 1]
    true_order_fit, misspecified_fit = arima.forecast(y + 50, ["1,0,1", "0,0,1"], 12, 3)
    assert true_order_fit.forecast - 50 == pytest.approx(
        (0.7 * y[-1] + 0.4 * shocks[-1]) * 0.7 ** np.arange(3), abs=0.1
    )
    assert true_order_fit.standard_errors == pytest.approx(
        np.sqrt(np.cumsum([1, 1.1**2, 0.77**2])), rel=0.04
    )
    assert true_order_fit.aic < misspecified_fit.aic


def test_seasonal_arima_recovers_known_seasonal_ma_term():
    shocks = np.random.default_rng(2).normal(size=2400)
    y = (
        (shocks - 0.6 * np.append(np.zeros(6), shocks[:-6]))
        .reshape(-1, 6)
        .cumsum(axis=0)
        .ravel()
    )
    (fit,) = arima.forecast(y, ["0,0,0x0,1,1"], 6, 12)
    assert fit.forecast == pytest.approx(
        np.tile(y[-6:] - 0.6 * shocks[-6:], 2), abs=0.1
    )


def test_trend_model_adapts_to_changepoint():
    trend = 300 + TIME_INDEX + 3.0 * (TIME_INDEX - 40).clip(0)
    noise = np.random.default_rng(3).normal(size=96)
    for candidate, signal in (
        ("basic", trend + SEASONAL_COMPONENT),
        ("0.2_10_mul", trend * (1 + SEASONAL_COMPONENT / 100)),
    ):
        (fit,) = trend_fourier.forecast((signal + noise)[:84], [candidate], 12, 12)
        assert fit.forecast == pytest.approx(signal[84:], rel=0.01)


MODEL_FAMILIES = [
    (arima.forecast, arima.NON_SEASONAL_CANDIDATES),
    (arima.forecast, arima.SEASONAL_CANDIDATES),
    (smoothing.forecast, smoothing.CANDIDATES),
    (trend_fourier.forecast, trend_fourier.CANDIDATES),
]


@pytest.mark.parametrize(("forecast", "candidates"), MODEL_FAMILIES)
def test_best_candidate_is_stable_with_tighter_tolerance_and_more_iterations(
    history, monkeypatch, forecast, candidates
):
    def select_best_candidate(y: np.ndarray) -> int:
        fits = forecast(y[:-24].astype(float), candidates, 12, 12)
        return np.argmin(
            [
                np.abs(fit.forecast - y[-24:-12]).mean() if fit else np.inf
                for fit in fits
            ]
        )

    with np.errstate(all="ignore"):
        baseline = list(map(select_best_candidate, history))
        for module in (fitting, trend_fourier):
            monkeypatch.setattr(module, "TOLERANCE", module.TOLERANCE / 100)
            monkeypatch.setattr(module, "MAX_STEPS", module.MAX_STEPS * 10)
        assert list(map(select_best_candidate, history)) == baseline


@pytest.mark.parametrize(("forecast", "candidates"), MODEL_FAMILIES)
def test_unconverged_fit_returns_none(history, monkeypatch, forecast, candidates):
    for module in (fitting, trend_fourier):
        monkeypatch.setattr(module, "MAX_STEPS", 2)
    assert forecast(history["total", "all"].astype(float), candidates[-1:], 12, 12) == [
        None
    ]


@pytest.mark.parametrize("noise", [0, 1])
@pytest.mark.parametrize("period", [3, 6, 12])
@pytest.mark.parametrize("at", [17, 50, 77])
def test_stl_assigns_single_outlier_to_residual(period, noise, at):
    true_seasonal = np.resize(
        SEASONAL_COMPONENT[:period] - SEASONAL_COMPONENT[:period].mean(), 96
    )
    y = (
        500
        + 2.0 * TIME_INDEX
        + true_seasonal
        + noise * np.random.default_rng(4).normal(size=96)
        + 900 * (TIME_INDEX == at)
    )
    trend, seasonal = stl(y, period)
    assert (y - trend - seasonal)[at] > 850
    assert (
        np.median(np.abs(trend - 500 - 2 * TIME_INDEX)) < 1
        and np.median(np.abs(seasonal - true_seasonal)) < 1
    )


def test_stationarity_tests_have_nominal_size_and_adequate_power():
    white_noise = np.random.default_rng(5).normal(size=(300, 120))
    random_walks = white_noise.cumsum(axis=1)
    assert 0.02 <= np.mean([adf(y)[2] < 0.05 for y in random_walks]) <= 0.11
    assert np.mean([adf(y)[2] < 0.05 for y in white_noise]) > 0.9
    for include_trend in (False, True):
        assert (
            0.01
            <= np.mean([kpss(y, include_trend)[2] < 0.05 for y in white_noise])
            <= 0.11
        )
        assert np.mean([kpss(y, include_trend)[2] < 0.05 for y in random_walks]) > 0.65


def test_linear_and_zero_series_have_no_seasonality_and_null_diagnostics(
    spark, tmp_path
):
    source = write_sales(
        tmp_path, line=7 + 3 * TIME_INDEX[:50], nothing=0 * TIME_INDEX[:50]
    )
    period_scores = rows(
        jobs.season_selection(spark, source),
        "period",
        "acf",
        "spectral_power",
        "rank_sum",
        "is_selected",
    )
    assert set(period_scores) == {
        (3, 0.0, 0.0, 2, True),
        (6, 0.0, 0.0, 2, False),
        (12, 0.0, 0.0, 2, False),
    }
    assert set(
        rows(jobs.residual_diagnostics(spark, source), "q_statistic", "p_value")
    ) == {(None, None)}
    assert set(
        rows(
            jobs.series_stationarity_tests(spark, source),
            "adf_p",
            "kpss_p",
            "is_stationary",
        )
    ) == {(None,) * 3}
    champions_df = jobs.forecast_family_backtest(spark, source).where("is_champion")
    assert [mae for (mae,) in rows(champions_df, "mae")] == pytest.approx(
        [0] * 4, abs=1e-6
    )


def test_insufficient_history_produces_no_forecasts(spark, tmp_path):
    source = write_sales(tmp_path, r=100 + SEASONAL_COMPONENT[:20])
    diagnostic_jobs = jobs.arima_residual_checks, jobs.forecast_retrain_monitor
    for job in (
        jobs.forecast_baselines,
        jobs.forecast_arima_search,
        jobs.vehicle_forecast_run,
        *diagnostic_jobs,
    ):
        assert job(spark, source).collect() == []


def test_decomposition_is_additive_and_flags_anomalies_by_robust_z_score(
    spark, tables, history
):
    result = (
        jobs.series_decomposition_anomalies(spark, tables)
        .toPandas()
        .sort_values("month_start")
    )
    periods = (
        run_spec_sql(tables, "season_selection")
        .query("is_selected")
        .set_index(SERIES_KEY)
        .period
    )
    assert np.allclose(result.trend + result.seasonal + result.residual, result.units)
    for key, series in result.groupby(SERIES_KEY):
        deviation = series.residual - series.residual.median()
        assert set(series.period) == {periods[key]} and list(series.units) == list(
            history[key]
        )
        assert np.allclose(
            series.robust_z, 0.6745 * deviation / deviation.abs().median()
        )
        assert (series.review_flag == (series.robust_z.abs() > 3.5)).all()


def test_diagnostics_exclude_test_year(spark, tables, history):
    result = keyed(
        jobs.series_stationarity_tests(spark, tables), *SERIES_KEY, "transform"
    )
    for key, y in history.items():
        assert result[*key, "level"][4:10] == pytest.approx(
            (*adf(y[:-12]), *kpss(y[:-12], True))
        )
        assert result[*key, "first_difference"][7:10] == pytest.approx(
            kpss(np.diff(y[:-12]), False)
        )
    for row in jobs.residual_diagnostics(spark, tables).collect():
        assert row.p_value == pytest.approx(
            chi_square_tail(row.q_statistic, 12), abs=1e-12
        )


def test_factor_correlations(spark, tables):
    result = keyed(
        jobs.vehicle_factor_correlations(spark, tables), *SERIES_KEY, "basis", "factor"
    )
    for key, series in (
        run_spec_sql(tables, "vehicle_monthly_series")
        .sort_values("month_start")
        .groupby(SERIES_KEY)
    ):
        levels = series[["units", "avg_price"]].astype(float)
        for basis, values in {
            "level": levels,
            "yoy_change": 100 * (levels / levels.shift(12) - 1),
        }.items():
            assert result[*key, basis, "avg_price"].rho == pytest.approx(
                values.round(9).corr("spearman").iloc[0, 1]
            )


@pytest.mark.parametrize(
    ("job", "candidates"),
    [(jobs.forecast_smoothing_search, 15), (jobs.forecast_trend_fourier_search, 17)],
)
def test_searches_rank_by_validation_mae_and_beat_naive_forecast(
    spark, tables, history, job, candidates
):
    result = job(spark, tables).toPandas()
    win_count = 0
    assert len(result) == candidates * len(history)
    assert (
        result.query("status == 'failed'")[
            ["forecast", "validation_mae", "candidate_rank"]
        ]
        .isna()
        .all(axis=None)
    )
    for key, series in (
        result.query("status == 'ok'")
        .sort_values(["validation_mae", "candidate"])
        .groupby(SERIES_KEY)
    ):
        actual = history[key][-24:-12]
        assert np.allclose(
            series.validation_mae,
            np.abs(np.stack(series.forecast) - actual).mean(axis=1),
        )
        assert list(series.candidate_rank) == list(range(1, len(series) + 1))
        win_count += (
            series.validation_mae.min() < np.abs(history[key][-25] - actual).mean()
        )
    assert win_count >= len(history) / 2


def test_trivial_arima_orders_match_baseline_forecasts(spark, tables, history):
    result = keyed(jobs.forecast_arima_search(spark, tables), *SERIES_KEY, "candidate")
    periods = (
        run_spec_sql(tables, "season_selection")
        .query("is_selected")
        .set_index(SERIES_KEY)
        .period
    )
    assert len(result) == (48 + 143) * len(history)
    for key, y in history.items():
        train = y[:-24]
        assert result[*key, "0,0,0"].forecast == pytest.approx([train.mean()] * 12)
        assert result[*key, "0,1,0"].forecast == pytest.approx([train[-1]] * 12)
        assert result[*key, "0,0,0x0,1,0"].forecast == pytest.approx(
            np.resize(train[-periods[key] :], 12)
        )


def test_holdout_year_does_not_leak_into_model_selection_or_forecasts(
    spark, tiny_tables, tmp_path
):
    modified_sales = read_source(tiny_tables, "vehicle_months").astype(
        {"units_sold": "Int64"}
    )
    modified_sales.loc[
        modified_sales.sale_year == modified_sales.sale_year.max(), "units_sold"
    ] *= 3
    modified_sales.to_parquet(tmp_path / "vehicle_months.parquet")
    before, after = (
        keyed(jobs.forecast_family_backtest(spark, path), *SERIES_KEY, "family")
        for path in (tiny_tables, str(tmp_path))
    )
    assert sum(row.is_champion for row in before.values()) * 5 == len(before)
    for key, row in before.items():
        assert all(
            row[column] == after[key][column]
            for column in ("candidate", "forecast", "is_champion")
        )
        assert (
            row.mae
            == pytest.approx(np.abs(np.subtract(row.forecast, row.actual)).mean())
            != after[key].mae
        )


def test_bottom_up_forecast_sums_components(spark, tables, history, tmp_path):
    result = (
        jobs.forecast_bottom_up(spark, tables, str(tmp_path))
        .toPandas()
        .sort_values("month_start")
    )
    methods = read_published_table(spark, tmp_path, "component_methods").toPandas()
    assert len(result) == 36
    for level, components in methods.groupby("series_level"):
        aggregated = result[result.approach == level]
        assert list(aggregated.actual) == list(history["total", "all"][-12:])
        assert set(aggregated.component_count) == {len(components)}
        assert (aggregated.forecast - aggregated.actual).mean() == pytest.approx(
            components.bias.sum()
        )
        assert aggregated.wape.iloc[0] < 25


def test_failed_refit_falls_back_to_seasonal_naive(spark, tmp_path):
    units = ((300 + 20 * TIME_INDEX) * (1 + np.resize([-0.5, 0, 0.5], 96))).astype(int)
    units[72] = 0
    result_df = jobs.forecast_bottom_up(
        spark, write_sales(tmp_path, r=units), str(tmp_path / "out")
    ).where("approach = 'region'")
    assert set(
        rows(
            read_published_table(spark, tmp_path / "out", "component_methods"), "status"
        )
    ) == {("failed",)}
    assert [row.forecast for row in result_df.orderBy("month_start").collect()] == list(
        np.resize(units[81:84], 12)
    )


def test_arima_residuals_are_reproducible_from_published_coefficients(
    spark, tables, history
):
    result = keyed(jobs.arima_residual_checks(spark, tables), *SERIES_KEY)
    assert set(result) == set(history.index)
    for key, row in result.items():
        p, d, q = map(int, row.candidate.split(","))
        w, residuals = np.diff(history[key][:-12], d) - row.fitted_mean, []
        for t in range(p, len(w)):
            ma_term = sum(
                theta * lagged_residual
                for theta, lagged_residual in zip(row.ma, residuals[::-1])
            )
            residuals.append(w[t] - np.dot(row.ar, w[t - p : t][::-1]) - ma_term)
        centred, n = residuals - np.mean(residuals), len(residuals)
        ljung_box_terms = (
            (centred[lag:] @ centred[:-lag] / (centred @ centred)) ** 2 / (n - lag)
            for lag in range(1, 13)
        )
        assert (row.status, len(row.ar), len(row.ma), row.fitted_mean != 0) == (
            "ok",
            p,
            q,
            d == 0,
        )
        assert row.residuals == pytest.approx(residuals, abs=1e-4)
        assert (row.residual_count, row.q_statistic) == pytest.approx(
            (n, n * (n + 2) * sum(ljung_box_terms))
        )


def test_level_shift_triggers_retraining_from_its_first_month(spark, tmp_path):
    steady_units = 1000 + 100 * np.abs(TIME_INDEX % 12 - 6)
    source = write_sales(
        tmp_path,
        steady=steady_units,
        slump=np.where(TIME_INDEX >= 90, steady_units / 2, steady_units),
        noisy=1000 + TIME_INDEX**2 % 37,
    )
    result = (
        jobs.forecast_retrain_monitor(spark, source)
        .toPandas()
        .sort_values("month_start")
    )
    steady, slump, noisy = (
        result[result.series_name == name] for name in ("steady", "slump", "noisy")
    )
    assert (
        len(result) == 4 * 12
        and set(steady.method) == {"seasonal_naive"}
        and not steady.needs_retraining.any()
    )
    assert list(slump.needs_retraining) == [False] * 6 + [True] * 6 and list(
        slump.forecast
    ) == list(steady_units[84:])
    rolling_wape = (
        100
        * (noisy.forecast - noisy.actual).abs().rolling(3).sum()
        / noisy.actual.rolling(3).sum()
    )
    assert np.allclose(noisy.wape_3, rolling_wape, equal_nan=True)
    (fit,) = smoothing.forecast(
        1000.0 + TIME_INDEX[:72] ** 2 % 37, [noisy.method.iloc[0]], 12, 12
    )
    assert np.allclose(
        noisy.sigma,
        np.std(fit.forecast - TIME_INDEX[72:84] ** 2 % 37, ddof=1),
        rtol=1e-4,
    )
    assert np.allclose(noisy.upper_95, noisy.forecast + 1.96 * noisy.sigma)


def test_forecast_run(spark, tables, history, tmp_path):
    result = (
        jobs.vehicle_forecast_run(spark, tables, str(tmp_path))
        .toPandas()
        .sort_values("month_start")
    )
    first_row = result.iloc[0]
    assert list(result.month_start) == list(
        pd.date_range("2026-01-01", periods=12, freq="MS").date
    )
    assert (
        np.allclose(result.upper_95, result.forecast + 1.96 * result.sigma)
        and first_row.sigma > 0
    )
    assert (
        (result.direct_lower_95 < result.direct_forecast)
        & (result.direct_forecast < result.direct_upper_95)
    ).all()
    assert first_row.last_year_total == history["total", "all"][-12:].sum()
    assert first_row.forecast_total == pytest.approx(result.forecast.sum())
    assert -25 < first_row.growth_pct < 25
    expected_row_counts = {
        "forecast": 12,
        "model_comparison": 5,
        "hierarchy_comparison": 3,
        "source_issues": 3,
        "factor_correlations": 12,
        "monthly_series": 96 * len(history),
        "seasonality_evidence": 3 * len(history),
        "yearly_growth": 8 * len(history),
    }
    assert {
        name: len(read_export(tmp_path, name)) for name in expected_row_counts
    } == expected_row_counts
    summary = json.loads(
        "".join(
            part_file.read_text()
            for part_file in list_export_files(tmp_path, "summary.json")
        )
    )
    assert summary["forecast_total"] == pytest.approx(
        first_row.forecast_total
    ) and summary["period"] in (3, 6, 12)
