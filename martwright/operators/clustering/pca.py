"""Mean-centred principal component analysis (PCA), with components selected by explained variance ratio."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import transform, zip_with

from martwright.functions.arrays import constant_array, dot
from martwright.operators.passes import Batch, BatchAggregator


@dataclass(frozen=True)
class Components:
    """Principal components as unit vectors, one per row of ``loadings``, sorted by descending sample variance."""

    mean: np.ndarray
    loadings: np.ndarray
    variances: np.ndarray
    total_variance: float

    def leading(self, variance_ratio: float) -> "Components":
        """Return the fewest components that explain more than ``variance_ratio`` of the variance, or none if it is 0."""
        below_target = np.cumsum(self.variances) <= variance_ratio * self.total_variance
        count = int(below_target.sum()) + 1 if self.total_variance > 0 else 0
        return Components(
            self.mean,
            self.loadings[:count],
            self.variances[:count],
            self.total_variance,
        )

    def project(self, vector_column: str) -> Column:
        """Project a vector column onto the components."""
        centred = zip_with(
            vector_column, constant_array(self.mean), lambda value, mean: value - mean
        )
        return transform(
            constant_array(self.loadings), lambda component: dot(centred, component)
        )


def fit_pca(df: DataFrame, vector_columns: Sequence[str]) -> list[Components]:
    """Fit a full PCA to each vector column in one pass. ``df`` must be non-empty and the vectors roughly centred."""
    return [
        _components_from_moments(moments)
        for moments in BatchAggregator(df).sums(
            [partial(_compute_moments, column) for column in vector_columns]
        )
    ]


def _compute_moments(vector_column: str, batch: Batch) -> np.ndarray:
    """Compute the count, sums and cross products as one matrix, using vectors augmented with a leading 1."""
    augmented = np.column_stack(
        [np.ones(len(batch[vector_column])), batch[vector_column]]
    )
    return augmented.T @ augmented


def _components_from_moments(flat_moments: np.ndarray) -> Components:
    moments = flat_moments.reshape(round(len(flat_moments) ** 0.5), -1)
    count = moments[0, 0]
    mean = moments[0, 1:] / moments[0, 0]
    covariance = (moments[1:, 1:] - count * np.outer(mean, mean)) / max(count - 1, 1)
    variances, eigenvectors = np.linalg.eigh(covariance)
    loadings = eigenvectors.T[::-1]
    # An eigenvector's sign is arbitrary, so make its largest-magnitude entry positive for deterministic results.
    largest = np.take_along_axis(
        loadings, np.abs(loadings).argmax(axis=1)[:, None], axis=1
    )
    return Components(
        mean,
        loadings * np.sign(largest),
        variances[::-1].clip(0),
        float(np.trace(covariance)),
    )
