"""Cluster quality metrics for multiple models, computed in shared passes and without all pairwise distances."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np

from martwright.operators.clustering.points import (
    ClusterAssigner,
    PointTable,
    build_distance_factors,
    sum_by_label,
)
from martwright.operators.passes import Batch

# Landmarks per cluster. The mean silhouette needs fewer than per-row silhouettes do.
MEAN_SILHOUETTE_LANDMARKS = 128
ROW_SILHOUETTE_LANDMARKS = 512

# Each cluster is stratified into concentric shells around its centroid, four per doubling of the radius,
# starting at one eighth of its RMS radius.
NUM_SHELLS = 48
MIN_LANDMARKS_PER_SHELL = 6
_DISTANCES_PER_CHUNK = 100_000


class ClusterMetrics(NamedTuple):
    """Quality metrics for one clustering. Undefined metrics are ``None``, and all except the silhouette are exact."""

    inertia: float
    silhouette: float | None
    calinski_harabasz: float | None
    davies_bouldin: float | None
    min_share: float
    max_share: float


CLUSTER_METRICS_SCHEMA = ", ".join(
    f"{metric} double" for metric in ClusterMetrics._fields
)


@dataclass(frozen=True)
class ClusterSummary:
    """A summary of a model's clusters. Its size does not grow with the number of rows.

    A row's mean distance to a cluster is estimated from the cluster's weighted ``landmarks``. Small clusters use all
    their rows as landmarks. Large clusters use a sample stratified by shell, so distant rows are always represented.
    The sample is then recentred on the exact centroid, which removes most of the sampling error.
    """

    labelling: ClusterAssigner
    sizes: np.ndarray
    centroids: np.ndarray
    typical_radii: np.ndarray
    distance_sums: np.ndarray | None = None
    inertia: float = np.nan
    landmarks: Sequence[tuple[np.ndarray, np.ndarray]] = ()

    def silhouettes(self, batch: Batch) -> np.ndarray:
        """Return each row's Euclidean silhouette relative to the full dataset. Rows in singleton clusters score 0."""
        vectors = batch[self.labelling.space]
        labels = self.labelling.labels(batch)
        distances = np.full((len(vectors), self.labelling.k), np.inf)
        for cluster in np.flatnonzero(self.sizes):
            distances[:, cluster] = _compute_mean_distances(
                vectors - self.centroids[cluster], *self.landmarks[cluster]
            )
        own_cluster_idx = np.arange(len(vectors)), labels
        other_member_counts = self.sizes[labels] - 1
        intra_dist = (
            distances[own_cluster_idx]
            * (other_member_counts + 1)
            / other_member_counts.clip(1)
        )
        distances[own_cluster_idx] = np.inf
        inter_dist = distances.min(axis=1)
        inter_dist = np.where(
            (other_member_counts > 0) & np.isfinite(inter_dist), inter_dist, intra_dist
        )
        return (inter_dist - intra_dist) / np.maximum(inter_dist, intra_dist).clip(
            1e-300
        )

    def locate(self, batch: Batch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each row's cluster label, shell index (unique across clusters) and distance to its centroid."""
        labels = self.labelling.labels(batch)
        radii = np.linalg.norm(
            batch[self.labelling.space] - self.centroids[labels], axis=1
        )
        shells = (4 * np.log2((8 * radii / self.typical_radii[labels]).clip(1))).clip(
            max=NUM_SHELLS - 1
        )
        return labels, labels * NUM_SHELLS + shells.astype(int), radii


def summarize_clusters(
    points: PointTable,
    models: Sequence[ClusterAssigner],
    num_landmarks: int = MEAN_SILHOUETTE_LANDMARKS,
) -> list[ClusterSummary]:
    """Summarise each model on a non-empty table in three passes, sampling about ``num_landmarks`` rows per cluster."""
    moments = points.sums([partial(_compute_moments, model) for model in models])
    summaries = list(map(_summary_from_moments, models, moments))
    shell_totals = [
        flat.reshape(3, -1)
        for flat in points.sums(
            [partial(_compute_shell_totals, summary) for summary in summaries]
        )
    ]
    sample_rates = [
        np.maximum(
            num_landmarks / summary.sizes.clip(1).repeat(NUM_SHELLS),
            MIN_LANDMARKS_PER_SHELL / counts.clip(1),
        )
        for summary, (counts, _, _) in zip(summaries, shell_totals, strict=True)
    ]
    samples = points.pick(
        [
            partial(_sample_landmarks, *pair)
            for pair in zip(summaries, sample_rates, strict=True)
        ]
    )
    return list(map(_finalize_summary, summaries, shell_totals, samples))


def evaluate_clusters(
    points: PointTable, summaries: Sequence[ClusterSummary]
) -> list[ClusterMetrics]:
    """Compute the quality metrics for each summary. Averaging the silhouette over all rows takes one more pass."""
    totals = points.sums([partial(_sum_silhouettes, summary) for summary in summaries])
    return [
        _compute_cluster_metrics(summary, total)
        for summary, (total,) in zip(summaries, totals, strict=True)
    ]


def _compute_mean_distances(
    centred: np.ndarray, landmarks: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute each row's weighted mean distance to the landmarks. Both are centred, so float32 is precise enough."""
    left, right = (
        factor.astype(np.float32)
        for factor in build_distance_factors(centred, landmarks)
    )
    means, weights = [], weights.astype(np.float32)
    for chunk in np.array_split(
        left, len(left) * len(right) // _DISTANCES_PER_CHUNK + 1
    ):
        squared_dists = chunk @ right.T
        means.append(
            np.sqrt(np.abs(squared_dists, out=squared_dists), out=squared_dists)
            @ weights
        )
    return np.concatenate(means)


def _compute_moments(model: ClusterAssigner, batch: Batch) -> np.ndarray:
    vectors = batch[model.space]
    return sum_by_label(
        np.column_stack([(vectors**2).sum(axis=1), vectors]),
        model.labels(batch),
        model.k,
    )


def _summary_from_moments(model: ClusterAssigner, flat: np.ndarray) -> ClusterSummary:
    totals = flat.reshape(model.k, -1)
    means = totals[:, 1:] / totals[:, :1].clip(1)
    variances = means[:, 0] - (means[:, 1:] ** 2).sum(axis=1)
    return ClusterSummary(
        model, totals[:, 0], means[:, 1:], np.sqrt(variances.clip(1e-24))
    )


def _compute_shell_totals(outline: ClusterSummary, batch: Batch) -> np.ndarray:
    _, shells, radii = outline.locate(batch)
    return np.array(
        [
            np.bincount(shells, radii**power, outline.labelling.k * NUM_SHELLS)
            for power in range(3)
        ]
    )


def _sample_landmarks(
    outline: ClusterSummary, sample_rates: np.ndarray, batch: Batch
) -> np.ndarray:
    _, shells, _ = outline.locate(batch)
    return np.column_stack([shells, batch[outline.labelling.space]])[
        batch["draw"] < sample_rates[shells]
    ]


def _finalize_summary(
    outline: ClusterSummary, shell_totals: np.ndarray, flat: np.ndarray
) -> ClusterSummary:
    counts, distance_sums, squared_sums = shell_totals
    samples = flat.reshape(-1, 1 + outline.centroids.shape[1])
    shells = samples[:, 0].astype(int)
    sample_weights = counts[shells] / np.bincount(shells)[shells]
    landmarks = []
    for cluster in range(outline.labelling.k):
        is_member = shells // NUM_SHELLS == cluster
        vectors = samples[is_member, 1:]
        weights = sample_weights[is_member] / max(sample_weights[is_member].sum(), 1)
        landmarks.append((vectors - weights @ vectors, weights))
    cluster_sums = distance_sums.reshape(-1, NUM_SHELLS).sum(axis=1)
    return replace(
        outline,
        distance_sums=cluster_sums,
        inertia=float(squared_sums.sum()),
        landmarks=landmarks,
    )


def _sum_silhouettes(outline: ClusterSummary, batch: Batch) -> np.ndarray:
    return outline.silhouettes(batch).sum()


def _compute_cluster_metrics(
    outline: ClusterSummary, silhouette_total: float
) -> ClusterMetrics:
    non_empty = outline.sizes > 0
    sizes = outline.sizes[non_empty]
    centroids = outline.centroids[non_empty]
    n, k = sizes.sum(), len(sizes)
    between_ss = sizes @ ((centroids - sizes @ centroids / n) ** 2).sum(axis=1)
    scatter = outline.distance_sums[non_empty] / sizes
    distances = np.array(
        [np.linalg.norm(centroids - centroid, axis=1) for centroid in centroids]
    )
    np.fill_diagonal(distances, np.inf)
    return ClusterMetrics(
        inertia=outline.inertia,
        silhouette=float(silhouette_total / n) if k > 1 else None,
        calinski_harabasz=(
            float(between_ss / (k - 1) * (n - k) / outline.inertia)
            if k > 1 and outline.inertia
            else None
        ),
        davies_bouldin=(
            float((np.add.outer(scatter, scatter) / distances).max(1).mean())
            if k > 1 and distances.all()
            else None
        ),
        min_share=float(sizes.min() / n),
        max_share=float(sizes.max() / n),
    )
