"""A cached table of vectors for fitting multiple clustering models."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame

from martwright.operators.passes import Batch, BatchAggregator
from martwright.operators.sampling import SEED, uniform
from martwright.runtime import cached, repartition_for_compute


class ClusterAssigner(Protocol):
    """A model that assigns each vector in the column ``space`` to one of ``k`` clusters, numbered from 0."""

    space: str
    k: int

    def labels(self, batch: Batch) -> np.ndarray:
        """Return each row's cluster label."""


class PointTable(BatchAggregator):
    """Aggregates over the vector and boolean columns of ``keyed``, plus each row's deterministic uniform ``draw``."""

    def __init__(self, keyed: DataFrame):
        columns = (
            name
            for name, dtype in keyed.dtypes
            if dtype.startswith(("array", "boolean"))
        )
        super().__init__(keyed.select("draw", *columns))
        self.keyed = keyed


@contextmanager
def cache_points(df: DataFrame, key: str, seed: int = SEED) -> Iterator[PointTable]:
    """Repartition ``df`` across all cores and cache it for the duration of a ``with`` block. ``key`` must be unique."""
    with cached(
        repartition_for_compute(df, key)
        .sortWithinPartitions(key)
        .withColumn("draw", uniform(key, seed))
    ) as keyed:
        yield PointTable(keyed)


def build_distance_factors(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Augment both matrices so that the dot product of a point and a centre is their squared distance."""
    return (
        np.column_stack(
            [points, np.einsum("ij,ij->i", points, points), np.ones(len(points))]
        ),
        np.column_stack(
            [
                -2 * centres,
                np.ones(len(centres)),
                np.einsum("ij,ij->i", centres, centres),
            ]
        ),
    )


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance from each point (rows) to each centre (columns)."""
    return np.inner(*build_distance_factors(points, centres)).clip(0)


def iter_chunk_slices(num_rows: int, width: int) -> Iterator[slice]:
    """Split ``num_rows`` rows into slices small enough to fit in the CPU cache at ``width`` values per row."""
    chunk_size = max((1 << 17) // max(width, 1), 1)
    return (
        slice(start, start + chunk_size)
        for start in range(0, max(num_rows, 1), chunk_size)
    )


def nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centre, breaking ties by the lowest index."""
    coefficients = -2 * centres.T
    squared_norms = np.einsum("ij,ij->i", centres, centres)
    chunks = iter_chunk_slices(len(vectors), len(centres))
    return np.concatenate(
        [
            (vectors[chunk] @ coefficients + squared_norms).argmin(axis=1)
            for chunk in chunks
        ]
    )


def sum_by_label(values: np.ndarray, labels: np.ndarray, k: int) -> np.ndarray:
    """Return the row count for each label, followed by the sum of each column of ``values``."""
    return np.column_stack(
        [np.bincount(labels, column, k) for column in (None, *values.T)]
    ).astype(float)
