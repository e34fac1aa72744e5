"""Test that fitting series in a batch gives the same forecasts as fitting them individually."""

import numpy as np
import pytest

from martwright.operators.forecasting import arima, fitting, smoothing, trend_fourier


@pytest.mark.parametrize(
    ("family", "candidates"),
    [
        (arima, ["0,0,0", "2,1,1", "1,0,1x1,1,0"]),
        (smoothing, ["ses", "holt_damped", "hw_6_add", "hw_6_mul"]),
        (trend_fourier, ["basic", "0.05_10_mul"]),
    ],
)
def test_batched_fits_match_individual_fits(monkeypatch, family, candidates):
    monkeypatch.setattr(fitting, "_TRIALS_AT_ONCE", 64)
    monkeypatch.setattr(trend_fourier, "_SERIES_AT_ONCE", 3)
    histories = (
        100
        + 10 * np.sin(np.arange(48) * np.pi / 3)
        + np.random.default_rng(6).normal(0, 3, (4, 48))
    )
    histories[1, :9], histories[2] = 0, 0
    with np.errstate(all="ignore"):
        batched_fits = family.forecast_many(histories, candidates, 6, 12)
        individual_fits = [
            family.forecast(history, candidates, 6, 12) for history in histories
        ]
    for actual, expected in zip(
        sum(batched_fits, []), sum(individual_fits, []), strict=True
    ):
        assert (actual is None and expected is None) or np.allclose(
            actual.forecast, expected.forecast, rtol=1e-9
        )
