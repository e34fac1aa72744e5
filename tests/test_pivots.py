"""Test the pivot tree and high-dimensional oversampling against brute-force pairwise distances."""

import numpy as np
import pytest

from martwright.operators import blocks
from martwright.operators import neighbor_graph as graph
from martwright.operators.blocks import BlockedTable
from martwright.operators.neighbors import find_nearest_neighbors
from martwright.operators.pivots import PivotTree
from martwright.operators.reshape import create_small_dataframe
from martwright.plans.embeddings.jobs import embedding_oversample
from tests.support import read_source, rows, write_source


def make_vectors_df(spark, vectors: np.ndarray):
    return create_small_dataframe(
        spark, enumerate(vectors.tolist()), "id long, vector array<double>"
    )


def compute_pairwise_distances(vectors: np.ndarray) -> np.ndarray:
    return np.array([np.linalg.norm(vectors - vector, axis=1) for vector in vectors])


def test_skewed_cell_is_split_across_block_replicas(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(blocks, "ROWS_PER_SHARE", 100)
    df = create_small_dataframe(
        spark, [(0, 1.0), (0, 2.0), (1, 10.0), (2, 99.0)], "cell long, value double"
    )
    queries_df = spark.range(3000).selectExpr("id", "if(id < 10, 1L, 0L) AS cell")

    def sum_block(batch, block):
        count = len(batch["id"])
        return np.arange(count), {"total": np.full(count, block["value"].sum())}

    result = (
        BlockedTable(df)
        .meet(queries_df, sum_block, ["id"], "total double")
        .selectExpr("*", "spark_partition_id() AS task")
    )
    result = result.toPandas().sort_values("id")
    assert (
        result.total.tolist() == [10.0] * 10 + [3.0] * 2990
        and result.task.value_counts().max() < 1000
    )


def test_cell_size_is_bounded_and_range_search_prunes_without_false_negatives(spark):
    rng = np.random.default_rng(3)
    vectors = 1e4 + np.where(
        rng.random((3000, 1)) < 0.1, 0.0, rng.normal(size=(3000, 3))
    )
    tree = PivotTree.of(make_vectors_df(spark, vectors), cell_size=100)
    cells = np.array([cell for _, cell in sorted(rows(tree.members, "id", "cell"))])
    cell_ids, cell_sizes = np.unique(cells, return_counts=True)
    assert len(cells) == 3000 and cell_sizes.max() <= 100 and len(tree.levels) > 1

    queries_df = make_vectors_df(spark, vectors).selectExpr(
        "*", "0.2D AS reach", "0D AS slope"
    )
    lower_bounds = {
        row[:2]: row.gap
        for row in tree.cells_within(queries_df).select("id", "cell", "gap").collect()
    }
    distances = compute_pairwise_distances(vectors)
    assert all(
        lower_bounds[i, cells[j]] <= distances[i, j]
        for i, j in np.argwhere(distances <= 0.2).tolist()
    )
    assert len(lower_bounds) < 0.1 * len(vectors) * len(cell_ids)


def test_high_dimensional_knn_is_exact_with_duplicates_and_outliers(spark, as_if_large):
    rng = np.random.default_rng(6)
    vectors = np.where(rng.random((700, 1)) < 0.35, 1.0, rng.standard_t(3, (700, 64)))
    result = find_nearest_neighbors(
        make_vectors_df(spark, vectors), "id", "vector", 64, k=5, cell_size=400
    ).collect()
    distances = compute_pairwise_distances(vectors)
    assert len(result) == 700
    for row in result:
        assert row.id not in row.neighbors and len(set(row.neighbors)) == 5
        assert np.allclose(
            distances[row.id, row.neighbors], np.sort(distances[row.id])[1:6]
        )


def sample_sphere_points(count: int, seed: int) -> np.ndarray:
    """Sample random unit vectors with 64 independent dimensions, the worst case for any index."""
    vectors = np.random.default_rng(seed).normal(size=(count, 64))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.fixture
def grown(monkeypatch) -> list[int]:
    """Record the IDs of the trees built by forest searches during a test."""
    tree_ids = []
    original_search = graph.leaf_neighbors
    monkeypatch.setattr(
        graph,
        "leaf_neighbors",
        lambda *args: tree_ids.extend(args[2]) or original_search(*args),
    )
    return tree_ids


def test_forest_adds_trees_until_target_recall_is_reached(spark, grown):
    # A third of the rows lie a thousand times closer together than the rest.
    vectors = np.concatenate(
        [sample_sphere_points(2000, 7), 0.1 + sample_sphere_points(1000, 8) / 1000]
    )
    result = find_nearest_neighbors(
        make_vectors_df(spark, vectors),
        "id",
        "vector",
        64,
        k=5,
        recall=0.5,
        cell_size=40,
    ).collect()
    distances = compute_pairwise_distances(vectors)
    assert len(result) == 3000 and all(
        row.id not in row.neighbors and len(set(row.neighbors)) == 5 for row in result
    )
    assert (
        0.48
        <= np.mean(
            [
                distances[row.id, row.neighbors] <= np.sort(distances[row.id])[5]
                for row in result
            ]
        )
        <= 0.6
    )
    assert grown == list(range(len(grown))) and len(grown) > graph.INITIAL_TREES


def test_falls_back_to_exact_search_when_forest_is_more_expensive(spark, grown):
    vectors = sample_sphere_points(600, 9)
    edges = graph.build_knn_graph(
        make_vectors_df(spark, vectors), 4, recall=0.99, cell_size=100
    ).toPandas()
    knn_distances = edges.pivot(index="id", columns="place", values="distance")
    assert (
        np.allclose(knn_distances, np.sort(compute_pairwise_distances(vectors))[:, :4])
        and len(grown) == graph.INITIAL_TREES
    )


def test_oversampled_embeddings_interpolate_between_nearest_neighbors(
    spark, rough_tables
):
    embeddings = read_source(rough_tables, "embeddings").dropna().set_index("vec_id")
    minority = embeddings.embedding[embeddings.label == 1].map(np.float64)
    synthetic = embedding_oversample(spark, rough_tables).toPandas()
    assert sorted(synthetic.sample_no) == list(
        range(1, len(embeddings) - 2 * len(minority) + 1)
    )
    base_counts = synthetic.base_vec_id.value_counts()
    assert (
        set(base_counts.index) == set(minority.index)
        and base_counts.max() - base_counts.min() <= 1
    )

    start, end = (
        np.stack(minority[synthetic[column]])
        for column in ("base_vec_id", "neighbor_vec_id")
    )
    assert np.allclose(
        np.stack(synthetic.features),
        start + synthetic.gap.to_numpy()[:, None] * (end - start),
    )
    assert np.allclose(synthetic.distance, np.linalg.norm(end - start, axis=1))
    assert synthetic.gap.between(0, 1).all() and synthetic.gap.mean() == pytest.approx(
        0.5, abs=0.05
    )
    distances = np.linalg.norm(start[:, None] - np.stack(minority), axis=2)
    ranks = (distances < synthetic.distance.to_numpy()[:, None] - 1e-9).sum(axis=1)
    assert set(ranks) == {1, 2, 3, 4, 5} and np.bincount(ranks)[1:].min() > 0.13 * len(
        synthetic
    )


@pytest.mark.parametrize(("rare_rows", "made"), [(1, 0), (2, 3), (6, 0)])
def test_oversampling_pairs_duplicate_vectors_and_skips_singleton_or_majority_class(
    spark, tmp_path, rare_rows, made
):
    labels = [1] * rare_rows + [0, 2, 2, 3, 4]
    records = [
        {"vec_id": vec_id, "embedding": [0.5] * 64, "label": label}
        for vec_id, label in enumerate(labels)
    ]
    invalid_records = [
        {"vec_id": 90, "embedding": [0.5] * 63, "label": 1},
        {"vec_id": 91, "embedding": [0.5] * 64},
    ]
    result = embedding_oversample(
        spark, write_source(tmp_path, "embeddings", records + invalid_records)
    ).collect()
    assert [
        ({row.base_vec_id, row.neighbor_vec_id}, row.distance) for row in result
    ] == [({0, 1}, 0.0)] * made
