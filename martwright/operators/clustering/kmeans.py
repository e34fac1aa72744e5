"""K-means for multiple models and restarts in shared passes over the data. Every restart uses all rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np

from martwright.operators.clustering.points import (
    PointTable,
    build_distance_factors,
    iter_chunk_slices,
    nearest,
)
from martwright.operators.passes import Batch, warn_if_unconverged
from martwright.operators.sampling import SEED

# A run has converged once an iteration reduces its inertia by less than this fraction.
TOLERANCE = 1e-4
MAX_ITERATIONS = 500

# Initialisation samples one round uniformly and two by squared distance, each with about this many rows per cluster.
_INIT_ROUNDS = 3
_SAMPLES_PER_CLUSTER = 16


class KMeansSpec(NamedTuple):
    """A k-means problem: ``k`` centres for the vector column ``space``, optionally filtered by the flag ``subset``."""

    space: str
    k: int
    subset: str | None = None

    def rows(self, batch: Batch, column: str | None = None) -> np.ndarray:
        """Return the vectors, or ``column`` if given, for the rows in the subset."""
        return batch[column or self.space][
            batch[self.subset] if self.subset else slice(None)
        ]


@dataclass(frozen=True)
class KMeansSolution:
    """A fitted k-means model, with the cluster ``sizes`` and ``inertia`` (sum of squared distances) from training."""

    space: str
    centres: np.ndarray
    sizes: np.ndarray | None = None
    inertia: float = np.inf

    @property
    def k(self) -> int:
        """The number of clusters."""
        return len(self.centres)

    def labels(self, batch: Batch) -> np.ndarray:
        """Return the index of each row's nearest centre, breaking ties by the lowest index."""
        return nearest(batch[self.space], self.centres)


def fit_kmeans(
    points: PointTable,
    problems: Sequence[KMeansSpec],
    starts: int = 10,
    tolerance: float = TOLERANCE,
    seed: int = SEED,
    max_passes: int = MAX_ITERATIONS,
) -> list[KMeansSolution]:
    """Fit each problem with Lloyd's algorithm from ``starts`` initialisations and keep the run with the lowest inertia.

    All runs iterate until convergence. A ``tolerance`` below the default applies only to the current best run.
    """
    rng = np.random.default_rng(seed)
    fits = [
        _KMeansRuns(
            problem,
            np.array(
                [_init_kmeans_plus_plus(*pool, problem.k, rng) for _ in range(starts)]
            ),
        )
        for problem, pool in zip(
            problems, _sample_candidate_centres(points, problems, rng), strict=True
        )
    ]
    active = fits
    for _ in range(max_passes):
        totals = points.sums(
            [
                partial(_compute_cluster_sums, fit.problem, fit.centres[fit.moving])
                for fit in active
            ]
        )
        for fit, cluster_sums in zip(active, totals, strict=True):
            fit.recentre(cluster_sums, tolerance)
        if not (active := [fit for fit in active if len(fit.moving)]):
            break
    warn_if_unconverged([fit.problem for fit in active], max_passes)
    return [fit.best() for fit in fits]


class _KMeansRuns:
    """The state of all runs for one problem. ``centres`` has shape (runs, k, dimensions)."""

    def __init__(self, problem: KMeansSpec, centres: np.ndarray):
        self.problem = problem
        self.centres = centres
        self.moving = np.arange(len(centres))
        self.sizes, (self.inertia, self.saved) = np.zeros(centres.shape[:2]), np.zeros(
            (2, len(centres))
        )

    def recentre(self, cluster_sums: np.ndarray, tolerance: float) -> None:
        """Update each centre to the mean of its cluster and deactivate the runs that have converged."""
        totals = cluster_sums[:-1].reshape(len(self.moving), self.problem.k, -1)
        previous = self.centres[self.moving]
        sizes = totals[:, :, :1]
        updated = np.where(sizes > 0, totals[:, :, 1:] / sizes.clip(1), previous)
        inertia = (cluster_sums[-1] - (sizes * updated**2).sum(axis=(1, 2))).clip(0)
        (
            self.centres[self.moving],
            self.sizes[self.moving],
            self.inertia[self.moving],
        ) = (updated, sizes[:, :, 0], inertia)
        self.saved[self.moving] = (sizes * (updated - previous) ** 2).sum(axis=(1, 2))
        tolerances = np.where(
            np.arange(len(self.centres)) == self.inertia.argmin(),
            tolerance,
            max(tolerance, TOLERANCE),
        )
        self.moving = np.flatnonzero(
            self.saved > tolerances * self.inertia + 1e-20 * cluster_sums[-1]
        )

    def best(self) -> KMeansSolution:
        run = self.inertia.argmin()
        return KMeansSolution(
            self.problem.space,
            self.centres[run],
            self.sizes[run],
            float(self.inertia[run]),
        )


def _compute_cluster_sums(
    problem: KMeansSpec, centres: np.ndarray, batch: Batch
) -> np.ndarray:
    """Return the size and coordinate sums of each cluster in each run, followed by the sum of all squared coordinates."""
    vectors, (num_runs, k, dimensions) = problem.rows(batch), centres.shape
    augmented = np.column_stack([np.ones(len(vectors)), vectors])
    flat_centres = centres.swapaxes(0, 1).reshape(k * num_runs, dimensions)
    coefficients = np.column_stack([(flat_centres**2).sum(axis=1), -2 * flat_centres])
    totals = np.zeros((k, num_runs, dimensions + 1))
    for chunk in iter_chunk_slices(len(vectors), k * num_runs):
        scores = (coefficients @ augmented[chunk].T).reshape(k, num_runs, -1)
        min_scores = scores.min(axis=0)
        is_unassigned = np.ones(min_scores.shape, bool)
        for cluster in range(k):
            is_member = (scores[cluster] == min_scores) & is_unassigned
            totals[cluster] += is_member @ augmented[chunk]
            is_unassigned ^= is_member
    return np.append(totals.swapaxes(0, 1), np.einsum("ij,ij", vectors, vectors))


def _sample_candidate_centres(
    points: PointTable, problems: Sequence[KMeansSpec], rng: np.random.Generator
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each problem's candidate centres and the number of rows nearest to each (k-means||, Bahmani et al., 2012).

    Each round samples rows with probability proportional to their squared distance from the current candidates, so
    small, distant clusters are found regardless of table size. Problems on the same rows share their candidates.
    """
    max_k = max(problem.k for problem in problems)
    pools = dict.fromkeys(problem._replace(k=max_k) for problem in problems)
    for _ in range(_INIT_ROUNDS):
        costs = points.sums(
            [partial(_compute_total_cost, *pool) for pool in pools.items()]
        )
        samples = points.pick(
            [
                partial(
                    _sample_batch_candidates,
                    *pool,
                    _SAMPLES_PER_CLUSTER * max_k / max(cost[0], 1e-300),
                    rng.integers(1 << 62),
                )
                for pool, cost in zip(pools.items(), costs, strict=True)
            ]
        )
        for (problem, candidates), sample, cost in zip(
            pools.items(), samples, costs, strict=True
        ):
            # Include the origin so that the pool is not empty when a problem has no rows.
            previous = (
                np.zeros((1, len(cost) - 1)) if candidates is None else candidates
            )
            pools[problem] = np.vstack([sample.reshape(-1, len(cost))[:, 1:], previous])
    weights = dict(
        zip(
            pools,
            points.sums(
                [partial(_count_nearest_points, *pool) for pool in pools.items()]
            ),
            strict=True,
        )
    )
    return [
        (pools[pool_key], weights[pool_key])
        for pool_key in (problem._replace(k=max_k) for problem in problems)
    ]


def _compute_point_costs(
    problem: KMeansSpec, pool: np.ndarray | None, batch: Batch
) -> np.ndarray:
    """Return each row's squared distance to the nearest candidate (1 if there is no pool yet), followed by its vector."""
    vectors = problem.rows(batch)
    costs = (
        np.ones(len(vectors))
        if pool is None
        else ((vectors - pool[nearest(vectors, pool)]) ** 2).sum(axis=1)
    )
    return np.column_stack([costs, vectors])


def _compute_total_cost(
    problem: KMeansSpec, pool: np.ndarray | None, batch: Batch
) -> np.ndarray:
    return _compute_point_costs(problem, pool, batch).sum(axis=0)


def _sample_batch_candidates(
    problem: KMeansSpec, pool: np.ndarray | None, scale: float, salt: int, batch: Batch
) -> np.ndarray:
    """Sample rows with probability proportional to their cost.

    Multiplying a row's ``draw`` by a random odd number gives a new uniform value that is stable across task retries.
    """
    draws = (
        (problem.rows(batch, "draw") * 2.0**53).astype(np.uint64)
        * np.uint64(2 * salt + 1)
        / 2.0**64
    )
    point_costs = _compute_point_costs(problem, pool, batch)
    return point_costs[draws < scale * point_costs[:, 0]]


def _count_nearest_points(
    problem: KMeansSpec, pool: np.ndarray, batch: Batch
) -> np.ndarray:
    return np.bincount(nearest(problem.rows(batch), pool), minlength=len(pool))


def _init_kmeans_plus_plus(
    vectors: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose initial centres with greedy k-means++ (Arthur and Vassilvitskii, 2007).

    Each step samples a few candidates by weighted squared distance and adds the one that minimises the total cost.
    """

    def sample_indices(sample_weights: np.ndarray, count: int) -> np.ndarray:
        cumulative = np.cumsum(sample_weights.clip(1e-12))
        return np.searchsorted(cumulative, rng.random(count) * cumulative[-1])

    point_factors, centre_factors = build_distance_factors(vectors, vectors)
    centre_indices = [*sample_indices(weights, 1)]
    costs = point_factors @ centre_factors[centre_indices[0]]
    while len(centre_indices) < k:
        candidates = sample_indices(weights * costs, 3)
        candidate_costs = np.minimum(
            costs, centre_factors[candidates] @ point_factors.T
        )
        best = (candidate_costs @ weights).argmin()
        centre_indices.append(candidates[best])
        costs = candidate_costs[best]
    return vectors[centre_indices]
