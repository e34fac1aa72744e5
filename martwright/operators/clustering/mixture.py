"""Gaussian mixture fitting for multiple models in shared passes over the data."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched
from math import isqrt
from operator import attrgetter
from typing import NamedTuple

import numpy as np

from martwright.operators.clustering.kmeans import (
    KMeansSolution,
    KMeansSpec,
    fit_kmeans,
)
from martwright.operators.clustering.points import PointTable, iter_chunk_slices
from martwright.operators.passes import Batch, warn_if_unconverged
from martwright.operators.sampling import SEED

MAX_ITERATIONS = 400

# A run has converged once an iteration improves the log likelihood per row by less than this.
TOLERANCE = 1e-4

# Added to every variance so that a component fitted to identical rows still has a finite density.
VARIANCE_FLOOR = 1e-5


class MixtureSpec(NamedTuple):
    """``k`` Gaussians for the vector column ``space``, with covariance type ``form``: 'diag', 'tied' (shared) or 'full'."""

    space: str
    k: int
    form: str


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture and the log likelihood of its ``row_count`` rows. Components are sorted by descending weight."""

    space: str
    k: int
    form: str
    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray
    row_count: int
    log_likelihood: float = -np.inf

    @property
    def bic(self) -> float:
        """The Bayesian information criterion; lower is better."""
        k, d = self.means.shape
        num_cov_params = {
            "diag": k * d,
            "tied": d * (d + 1) / 2,
            "full": k * d * (d + 1) / 2,
        }[self.form]
        return float(
            (num_cov_params + k * d + k - 1) * np.log(self.row_count)
            - 2 * self.log_likelihood
        )

    def explain(self, batch: Batch) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's component membership probabilities and its log likelihood."""
        vectors, log_probs = batch[self.space], []
        for weight, mean, cholesky in zip(
            self.weights, self.means, np.linalg.cholesky(self.covariances), strict=True
        ):
            whitened = (vectors - mean) @ np.linalg.inv(cholesky).T
            log_normaliser = np.log(np.diag(cholesky) * np.sqrt(2 * np.pi)).sum()
            log_probs.append(
                np.log(weight)
                - log_normaliser
                - np.einsum("ij,ij->i", whitened, whitened) / 2
            )
        max_log_prob = np.max(log_probs, axis=0)
        densities = np.exp(log_probs - max_log_prob)
        return (densities / densities.sum(axis=0)).T, max_log_prob + np.log(
            densities.sum(axis=0)
        )

    def memberships(self, batch: Batch) -> np.ndarray:
        """Return each row's component membership probabilities."""
        return self.explain(batch)[0]

    def labels(self, batch: Batch) -> np.ndarray:
        """Return each row's most probable component."""
        return self.memberships(batch).argmax(axis=1)


def fit_mixtures(
    points: PointTable,
    problems: Sequence[MixtureSpec],
    starts: int = 3,
    seed: int = SEED,
) -> list[Mixture]:
    """Fit each problem with EM from ``starts`` k-means initialisations and keep the run with the highest likelihood."""
    runs = [problem for problem in problems for _ in range(starts)]
    kmeans_fits = fit_kmeans(
        points, [KMeansSpec(run.space, run.k) for run in runs], starts=1, seed=seed
    )
    models = list(
        map(
            _maximisation_step,
            runs,
            points.sums(
                [partial(_compute_initial_statistics, fit) for fit in kmeans_fits]
            ),
        )
    )
    # A model's likelihood is only known after its E-step, which also yields the statistics for the next model.
    active = dict(enumerate(models))
    for _ in range(MAX_ITERATIONS):
        (flat_statistics,) = points.sums(
            [partial(_expectation_step, list(active.values()))]
        )
        lengths = [
            model.k * (1 + model.means.shape[1]) ** 2 + 1 for model in active.values()
        ]
        run_statistics = np.split(flat_statistics, np.cumsum(lengths)[:-1])
        for index, statistics in zip(list(active), run_statistics, strict=True):
            next_model = _maximisation_step(runs[index], statistics)
            log_likelihood = float(statistics[-1])
            gain = (
                log_likelihood - models[index].log_likelihood
            ) / next_model.row_count
            models[index] = replace(
                active.pop(index),
                row_count=next_model.row_count,
                log_likelihood=log_likelihood,
            )
            if gain >= TOLERANCE:
                active[index] = next_model
        if not active:
            break
    warn_if_unconverged([runs[index] for index in active], MAX_ITERATIONS)
    return [
        max(candidates, key=attrgetter("log_likelihood"))
        for candidates in batched(models, starts)
    ]


def _compute_initial_statistics(split: KMeansSolution, batch: Batch) -> np.ndarray:
    """Compute the initial sufficient statistics from hard k-means cluster assignments."""
    return np.append(
        _compute_weighted_moments(
            batch[split.space], np.eye(split.k)[split.labels(batch)]
        ),
        0,
    )


def _expectation_step(models: Sequence[Mixture], batch: Batch) -> np.ndarray:
    """Return the concatenated statistics of all models: each one's flattened moments, followed by its log likelihood.

    Log densities and moments are both linear in the pairwise products of a row's coordinates, so the products are
    computed once for all models and each model needs only two matrix multiplications.
    """
    statistics = {}
    for space in {model.space for model in models}:
        augmented = np.vstack([np.ones(len(batch[space])), batch[space].T])
        row_idx, col_idx = np.triu_indices(len(augmented))
        forms = {
            index: _build_log_density_forms(model)[:, row_idx, col_idx]
            * np.where(row_idx == col_idx, 1, 2)
            for index, model in enumerate(models)
            if model.space == space
        }
        sums = dict.fromkeys(forms, 0.0)
        log_likelihoods = dict.fromkeys(forms, 0.0)
        for chunk in iter_chunk_slices(augmented.shape[1], len(row_idx)):
            coordinates = np.ascontiguousarray(augmented[:, chunk])
            products = coordinates[row_idx] * coordinates[col_idx]
            for index, form in forms.items():
                log_probs = form @ products
                max_log_prob = log_probs.max(axis=0)
                densities = np.exp(log_probs - max_log_prob, out=log_probs)
                total = densities.sum(axis=0)
                sums[index] += (densities * (1 / total)) @ products.T
                log_likelihoods[index] += (max_log_prob + np.log(total)).sum()
        for index, upper_triangle in sums.items():
            moments = np.empty((len(upper_triangle), len(augmented), len(augmented)))
            moments[:, row_idx, col_idx] = moments[:, col_idx, row_idx] = upper_triangle
            statistics[index] = np.append(moments, log_likelihoods[index])
    return np.concatenate([statistics[index] for index in range(len(models))])


def _build_log_density_forms(model: Mixture) -> np.ndarray:
    """Build the quadratic form of each component's weighted log density, for vectors augmented with a leading 1."""
    cholesky = np.linalg.cholesky(model.covariances)
    whitening = np.linalg.inv(cholesky)
    affine = np.concatenate([-whitening @ model.means[:, :, None], whitening], axis=2)
    forms = affine.swapaxes(1, 2) @ affine / -2
    forms[:, 0, 0] += np.log(model.weights) - np.log(
        cholesky.diagonal(0, 1, 2) * np.sqrt(2 * np.pi)
    ).sum(axis=1)
    return forms


def _compute_weighted_moments(
    vectors: np.ndarray, memberships: np.ndarray
) -> np.ndarray:
    """Compute each component's weight, sums and cross products, using vectors augmented with a leading 1."""
    augmented = np.column_stack([np.ones(len(vectors)), vectors])
    return np.ravel([(augmented.T * weights) @ augmented for weights in memberships.T])


def _maximisation_step(problem: MixtureSpec, statistics: np.ndarray) -> Mixture:
    augmented_dim = isqrt((len(statistics) - 1) // problem.k)
    moments = statistics[:-1].reshape(problem.k, augmented_dim, augmented_dim)
    moments = moments[np.argsort(-moments[:, 0, 0], kind="stable")]
    sizes = moments[:, 0, 0] + 1e-12
    means = moments[:, 0, 1:] / sizes[:, None]
    covariances = (
        moments[:, 1:, 1:] / sizes[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    identity = np.eye(augmented_dim - 1)
    if problem.form == "diag":
        covariances *= identity
    elif problem.form == "tied":
        covariances[:] = np.tensordot(sizes / sizes.sum(), covariances, 1)
    return Mixture(
        *problem,
        sizes / sizes.sum(),
        means,
        covariances + VARIANCE_FLOOR * identity,
        round(sizes.sum())
    )
