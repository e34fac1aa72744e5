"""Test that a task fits its series in batches and maps each forecast back to its input row."""

import numpy as np
import pytest

from martwright.operators.forecasting import search
from martwright.operators.forecasting.fitting import FitResult
from martwright.operators.reshape import create_small_dataframe
from tests.support import rows


def test_equal_length_series_are_batched_and_mapped_back_to_rows(spark, monkeypatch):
    def forecast_last_value(histories, candidates, period, horizon):
        return [
            [FitResult(np.full(horizon, history[-1]), aic=float(len(histories)))]
            for history in histories
        ]

    monkeypatch.setitem(search._FORECASTERS_BY_FAMILY, "smoothing", forecast_last_value)
    records = [
        (series_id, [float(series_id)] * (30 + series_id % 2), 12, "smoothing", ["ses"])
        for series_id in range(5)
    ]
    schema = "id int, values array<double>, period int, family string, candidates array<string>"
    result = search.forecast_candidates(
        create_small_dataframe(spark, records, schema).repartition(1), 2, 2
    )
    assert rows(result, "id", "aic", "forecast") == [
        (n, 3 - n % 2, pytest.approx([n, n])) for n in range(5)
    ]
