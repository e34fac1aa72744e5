"""Tests for the sparse matrix products, stratified folds and per-group sampling used by text classifiers."""

import numpy as np
import pandas as pd
import pytest

from martwright.operators import passes
from martwright.operators.passes import SparseRows
from martwright.operators.sampling import sample_per_group, stratified_folds
from tests.support import keyed, rows


@pytest.mark.parametrize("density", [0, 0.05, 0.9])
def test_sparse_products_match_dense_across_block_boundaries(monkeypatch, density):
    monkeypatch.setattr(passes, "_ENTRIES_AT_ONCE", 7)
    rng = np.random.default_rng(3)
    dense = rng.random((40, 20)) * (rng.random((40, 20)) < density)
    sparse = SparseRows(40, *dense.nonzero(), dense[dense > 0])
    weights = rng.random((3, 20))
    row_weights = rng.random((3, 40))
    assert np.allclose(sparse.dot(weights), weights @ dense.T)
    assert np.allclose(sparse.weighted_sums(row_weights, 20), row_weights @ dense)


def test_folds_and_samples_are_independent_of_partitioning(spark, as_if_large):
    posts_df = spark.range(200).selectExpr("id", "int(sqrt(id) / 3) AS label")
    folds_df = stratified_folds(posts_df, "label", "id", 3)
    fold_sizes = folds_df.toPandas().groupby(["label", "fold"]).size().unstack()
    assert (fold_sizes.max(axis=1) - fold_sizes.min(axis=1) <= 1).all()
    assert rows(folds_df) == rows(
        stratified_folds(posts_df.repartition(3), "label", "id", 3)
    )
    assert rows(sample_per_group(posts_df, ["label"], "id", 2)) == rows(
        sample_per_group(posts_df.repartition(3), ["label"], "id", 2)
    )


def test_sample_per_group_is_uniform(spark):
    groups_df = spark.range(20_000).selectExpr("id", "id div 5 AS g", "id % 5 AS seat")
    sample_counts_df = (
        sample_per_group(groups_df, ["g"], "id", 2).groupBy("seat").count()
    )
    assert [count for _, count in rows(sample_counts_df)] == pytest.approx(
        [1600] * 5, rel=0.07
    )
