"""Test that large vectors are summed on the executors and collected to the driver only once."""

import numpy as np
import pytest

from martwright.operators import passes
from martwright.operators.passes import BatchAggregator
from martwright.operators.reduction import ENTRIES_PER_RANGE, assemble

VECTOR_SIZE = 3 * ENTRIES_PER_RANGE + 17


@pytest.mark.parametrize("tasks", [1, 3, 11])
def test_driver_collects_each_nonzero_entry_once_regardless_of_task_count(
    spark, monkeypatch, tasks
):
    collected, size = [], VECTOR_SIZE
    monkeypatch.setattr(
        passes,
        "assemble",
        lambda chunks, sizes: assemble(collected.append(chunks) or chunks, sizes),
    )
    indices = np.array(
        [0, 5, ENTRIES_PER_RANGE - 1, 2 * ENTRIES_PER_RANGE, VECTOR_SIZE - 1]
    )
    statistics = [
        lambda batch: np.bincount(indices[batch["id"] % 5], batch["id"], size),
        lambda batch: np.zeros(4),
        lambda batch: np.full((2, 2), len(batch["id"])),
    ]
    aggregator = BatchAggregator(
        spark.range(1000, numPartitions=tasks).where("id >= 200"), fan_in=3
    )
    id_sums, zeros, counts = aggregator.sparse_sums(statistics, [VECTOR_SIZE, 4, 4])

    assert np.flatnonzero(id_sums).tolist() == indices.tolist()
    assert id_sums[indices].tolist() == [
        sum(range(200 + offset, 1000, 5)) for offset in range(5)
    ]
    assert zeros.tolist() == [0] * 4 and counts.tolist() == [800] * 4
    (chunks,) = collected
    assert len(chunks) == 4 and sum(map(len, chunks["values"].to_pylist())) == 8 * (
        5 + 4
    )
