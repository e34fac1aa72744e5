"""Distributed diagnostics and forecasting for many regularly spaced time series.

Each series is one row with its key columns and ``values``, a time-ordered array whose length is bounded by the
calendar. Spark builds the series, distributes them across executors, and handles all scoring and model selection.
Only model fitting runs in NumPy, vectorized across the series in each task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from martwright.runtime import checkpoint

# A batch runs as many iterations as its slowest fit, so each task needs hundreds of series to amortize that cost.
_SERIES_PER_TASK = 480


def partition_series(series: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition small but compute-heavy rows across all cores in large batches, with no more partitions than rows.

    Uses the actual row count because Spark greatly overestimates the size after a join. Without the checkpoint, Spark
    would merge this shuffle with the previous one and then coalesce its partitions.
    """
    series = checkpoint(series)
    row_count = max(series.count(), 1)
    num_cores = series.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(row_count / (num_cores * _SERIES_PER_TASK))
    return series.repartition(min(tasks_per_core * num_cores, row_count), *key)
