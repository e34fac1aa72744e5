"""Test that the partition count scales with the series count and that solver iterations do not copy residuals."""

import tracemalloc

import numpy as np
import pytest

from martwright.operators.forecasting import fitting, partition_series
from martwright.plans.vehicles.hierarchy import select_period_and_methods
from tests.support import override_spark_conf, rows


@pytest.mark.parametrize("count", [0, 1, 2])
def test_small_input_is_not_over_partitioned(spark, count):
    result = partition_series(spark.range(count), ["id"])
    assert result.rdd.getNumPartitions() <= max(count, 1)
    assert rows(result) == [(series_id,) for series_id in range(count)]


def test_partition_count_scales_with_series_count_and_keeps_batches_large(spark):
    cores = spark.sparkContext.defaultParallelism
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": str(10 * cores)}):
        for partitions_per_core in (1, 2):
            ids = spark.range(400 * partitions_per_core * cores)
            result = partition_series(ids.join(ids, "id"), ["id"])
            assert (result.rdd.getNumPartitions(), result.count()) == (
                partitions_per_core * cores,
                ids.count(),
            )


def test_total_series_does_not_inherit_component_partition_count(spark):
    series = spark.range(20).selectExpr(
        "if(id = 0, 'total', 'region') AS series_level",
        "string(id) AS series_name",
        "DATE '2020-01-01' AS first_month",
        "transform(sequence(0, 47), month -> 100D + month % 3) AS values",
    )
    total, _ = select_period_and_methods(series)
    assert total.rdd.getNumPartitions() == 1
    assert rows(total, "series_name", "period") == [("0", 3)]


def test_time_major_residuals_are_not_copied():
    levels, num_timesteps = np.arange(10.0), 20_000

    def compute_residuals(
        fit_indices: np.ndarray, trial_params: np.ndarray
    ) -> np.ndarray:
        return np.tile(
            trial_params[:, :, 0] - levels[fit_indices, None], (num_timesteps, 1, 1)
        ).transpose(1, 2, 0)

    initial_params = np.ones((len(levels), 1))
    tracemalloc.start()
    try:
        best_params, converged = fitting.solve_least_squares(
            compute_residuals,
            initial_params,
            initial_params - 100,
            initial_params + 100,
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    residual_and_jacobian_bytes = 2 * num_timesteps * levels.nbytes
    assert converged.all() and best_params[:, 0] == pytest.approx(levels, abs=1e-6)
    assert peak_bytes < 1.75 * residual_and_jacobian_bytes
