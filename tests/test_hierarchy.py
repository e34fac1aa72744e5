"""Tests for distributed Ward hierarchical clustering, with a brute-force agglomerative reference implementation."""

import numpy as np
import pytest
from pyspark.sql.classic.dataframe import DataFrame
from martwright.operators.forest import find_roots
from martwright.operators.pivots import PivotTree
from martwright.operators.reshape import create_small_dataframe
from tests.support import rows


def make_summaries_df(spark, vectors: np.ndarray, sizes: list[float]):
    records = zip(range(len(sizes)), vectors.tolist(), sizes)
    return create_small_dataframe(
        spark, records, "id long, vector array<double>, size double"
    )


def make_points_df(spark, vectors: np.ndarray):
    return create_small_dataframe(
        spark, enumerate(vectors.tolist()), "id long, vector array<double>"
    )


def brute_force_agglomerate(
    vectors: np.ndarray, sizes: np.ndarray
) -> tuple[list[float], dict[int, list[int]]]:
    """Return the Ward cost of each merge and, for each cluster count, the cluster label of every summary."""
    labels = np.arange(len(sizes))
    costs = []
    labels_by_k = {}
    while len(cluster_ids := np.unique(labels)) > 1:
        labels_by_k[len(cluster_ids)] = np.searchsorted(cluster_ids, labels).tolist()
        weights = np.array(
            [sizes[labels == cluster_id].sum() for cluster_id in cluster_ids]
        )
        centroids = (
            np.array(
                [
                    sizes[labels == cluster_id] @ vectors[labels == cluster_id]
                    for cluster_id in cluster_ids
                ]
            )
            / weights[:, None]
        )
        squared_distances = ((centroids[:, None] - centroids) ** 2).sum(axis=2)
        pair_costs = (
            squared_distances
            * np.outer(weights, weights)
            / np.add.outer(weights, weights)
        )
        np.fill_diagonal(pair_costs, np.inf)
        i, j = sorted(np.unravel_index(pair_costs.argmin(), pair_costs.shape))
        labels[labels == cluster_ids[j]] = cluster_ids[i]
        costs.append(pair_costs.min())
    return costs, labels_by_k | {1: [0] * len(sizes)}


def test_pivot_tree_assigns_nearest_centroid_and_single_cell_avoids_shuffle(spark):
    vectors = np.random.default_rng(3).normal(size=(500, 3))
    points_df = make_points_df(spark, vectors)
    centroids_df = make_points_df(spark, vectors[:60])
    nearest = np.linalg.norm(vectors[:, None] - vectors[:60], axis=2).argmin(axis=1)
    multi_cell_df, single_cell_df = (
        PivotTree.of(centroids_df, cell_size).assign(points_df)
        for cell_size in (30, 60)
    )
    assert (
        sorted(rows(multi_cell_df, "id", "neighbor"))
        == sorted(rows(single_cell_df, "id", "neighbor"))
        == list(enumerate(nearest))
    )
    assert (
        "Exchange" not in single_cell_df._jdf.queryExecution().executedPlan().toString()
    )


def test_find_roots_maps_every_node_to_its_root(spark):
    edges = [
        *((node, node - 1) for node in range(1, 12)),
        *((leaf, 50) for leaf in range(51, 55)),
    ]
    roots_df = find_roots(
        create_small_dataframe(spark, edges, "child long, parent long")
    )
    assert dict(roots_df.collect()) == {
        node: 0 if node < 50 else 50 for node, _ in edges
    }
