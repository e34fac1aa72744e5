"""Test clustering and its quality metrics against brute-force NumPy implementations."""

import numpy as np
import pandas as pd
import pytest

from martwright.operators.checks import DataError
from martwright.operators.clustering.given_labels import (
    index_centroids,
    assign_candidate_cells,
    evaluate_clustering,
)
from martwright.operators.clustering.kmeans import KMeansSpec, fit_kmeans
from martwright.operators.clustering.points import cache_points
from martwright.operators.passes import ConvergenceWarning, BatchAggregator
from martwright.operators.reshape import create_small_dataframe
from martwright.plans.cards import jobs
from martwright.plans.cards.features import FEATURES, LONG_TAILED_FEATURES
from martwright.plans.cards.segments import SegmentModel
from martwright.plans.embeddings.jobs import cluster_quality
from martwright.sources.tables import read_table
from martwright.sources.warehouse import Warehouse
from tests.support import (
    keyed,
    read_published_table,
    read_export,
    read_source,
    rows,
    run_spec_sql,
    write_source,
)


def compute_pairwise_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T).clip(0))


def centroids(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    _, labels, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    sorted_points = points[np.argsort(labels)]
    intra_dist = np.empty(len(points))
    inter_dist = np.empty(len(points))
    for chunk in np.array_split(np.arange(len(points)), len(points) // 500 + 1):
        sums = np.add.reduceat(
            compute_pairwise_distances(points[chunk], sorted_points),
            np.cumsum(sizes) - sizes,
            axis=1,
        )
        is_own_cluster = labels[chunk, None] == np.arange(len(sizes))
        intra_dist[chunk] = (sums / (sizes - 1).clip(1))[is_own_cluster]
        inter_dist[chunk] = np.where(is_own_cluster, np.inf, sums / sizes).min(1)
    return np.where(
        sizes[labels] > 1,
        (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
        0,
    )


def compute_separation_indices(
    points: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Return the Calinski-Harabasz and Davies-Bouldin indices."""
    labels, means = np.unique(labels, return_inverse=True)[1], centroids(points, labels)
    distances = np.linalg.norm(points - means[labels], axis=1)
    n = len(points)
    k = len(means)
    between_ss = ((points - points.mean(0)) ** 2).sum() - distances @ distances
    scatter = np.bincount(labels, distances) / np.bincount(labels)
    ratios = [
        (
            np.delete(scatter + scatter[i], i)
            / np.delete(np.linalg.norm(means - means[i], axis=1), i)
        ).max()
        for i in range(k)
    ]
    return between_ss / (k - 1) / (distances @ distances / (n - k)), np.mean(ratios)


def compute_best_inertia(points: np.ndarray, k: int, n_init: int) -> float:
    rng = np.random.default_rng(0)
    best_inertia = np.inf
    for _ in range(n_init):
        centres = points[rng.integers(len(points), size=1)]
        labels = None
        while len(centres) < k:
            weights = compute_pairwise_distances(points, centres).min(1) ** 2
            centres = np.vstack(
                [centres, rng.choice(points, p=weights / weights.sum())]
            )
        while not np.array_equal(
            labels, labels := compute_pairwise_distances(points, centres).argmin(1)
        ):
            centres = centroids(points, labels)
        best_inertia = min(
            best_inertia,
            (compute_pairwise_distances(points, centres).min(1) ** 2).sum(),
        )
    return best_inertia


def compute_pca(
    points: np.ndarray, variance_threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the projected points, the principal components and their explained variances."""
    centred = points - points.mean(0)
    _, singular_values, components = np.linalg.svd(centred, full_matrices=False)
    n_components = (
        np.searchsorted(
            np.cumsum(singular_values**2) / (singular_values @ singular_values),
            variance_threshold,
            side="right",
        )
        + 1
    )
    return (
        centred @ components[:n_components].T,
        components[:n_components],
        singular_values[:n_components] ** 2 / (len(points) - 1),
    )


def load_scaled_card_features(source_dir: str) -> dict[str, np.ndarray]:
    scaled = run_spec_sql(source_dir, "card_feature_scaling").sort_values("cust_id")
    return {
        recipe: np.stack(vectors)
        for recipe, vectors in scaled.groupby("recipe").features
    }


def test_tree_aggregation_merges_partial_sums(spark):
    aggregator = BatchAggregator(
        spark.range(1000, numPartitions=9).where("id > 200"), fan_in=2
    )
    total, count = aggregator.sums(
        [
            lambda batch: batch["id"].sum(),
            lambda batch: np.full((2, 2), len(batch["id"])),
        ]
    )
    assert total.tolist() == [sum(range(201, 1000))] and count.tolist() == [799] * 4


def test_kmeans_assigns_outlier_to_singleton_cluster(spark):
    vectors = spark.range(60_000).selectExpr(
        "id", "array(if(id = 123, 1e4, sin(id)), cos(id)) AS v"
    )
    with cache_points(vectors, "id") as points:
        (model,) = fit_kmeans(points, [KMeansSpec("v", 2)])
        with pytest.warns(ConvergenceWarning, match="after 1 passes"):
            fit_kmeans(points, [KMeansSpec("v", 5)], max_passes=1)
    assert sorted(model.sizes) == [1, 59_999]


def test_principal_components(spark, rough_tables):
    _, components, variances = compute_pca(
        load_scaled_card_features(rough_tables)["log_robust"], 0.9
    )
    result = jobs.card_principal_components(spark, rough_tables).toPandas()
    loadings = np.stack(result.loadings)
    assert list(result.explained_variance) == pytest.approx(variances)
    assert np.abs(loadings) == pytest.approx(np.abs(components), abs=1e-9)
    assert (loadings.max(1) == np.abs(loadings).max(1)).all()
    assert result.cumulative_share.iloc[-2] <= 0.9 < result.cumulative_share.iloc[-1]


def test_segmentation(spark, large_tables, tmp_path):
    points = compute_pca(load_scaled_card_features(large_tables)["log_robust"], 0.9)[0]
    result = (
        jobs.card_segmentation(spark, large_tables, str(tmp_path))
        .toPandas()
        .sort_values("cust_id")
    )
    labels = result.segment_no.to_numpy()
    distances = compute_pairwise_distances(points, centroids(points, labels))
    nearest, second_nearest = np.sort(distances)[:, :2].T
    assert (distances.argmin(1) + 1 == labels).all()
    assert (
        result.segment_no.value_counts().index.tolist() == [1, 2, 3, 4, 5]
        and result.segment_name.nunique() == 5
    )
    assert np.allclose(result.distance, nearest) and np.allclose(
        result.confidence_margin, 1 - nearest / second_nearest
    )
    assert nearest @ nearest <= 1.02 * compute_best_inertia(points, 5, 50)
    assert np.abs(result.silhouette - silhouettes(points, labels)).max() < 0.05

    reloaded = SegmentModel.load(Warehouse(spark, str(tmp_path)))
    rescored = reloaded.score(read_table(spark, large_tables, "card_holders"))
    assert rows(rescored, "cust_id", "segment_no") == list(zip(result.cust_id, labels))
    payments = (
        read_source(large_tables, "card_holders")
        .sort_values("cust_id")
        .minimum_payments
    )
    profile = (
        read_export(tmp_path, "segment_profiles")
        .query("feature == 'minimum_payments'")
        .sort_values("segment_no")
    )
    assert np.allclose(profile.median_value, payments.groupby(labels).median())
    assert np.allclose(
        profile.mean_z_score,
        (payments.groupby(labels).mean() - payments.mean()) / payments.std(ddof=0),
    )
    assert (
        len(read_export(tmp_path, "segment_assignments"))
        == profile.customers.sum()
        == len(points)
    )


def test_new_customers_are_scored_without_refitting(spark, rough_tables, tmp_path):
    result = (
        jobs.card_segment_scoring(spark, rough_tables, str(tmp_path))
        .toPandas()
        .set_index("cust_id")
        .sort_index()
    )
    customers = read_source(rough_tables, "card_holders")
    is_new = customers.cust_id.str.endswith(("0", "5"))
    customers[~is_new].to_parquet(tmp_path / "card_holders.parquet", index=False)
    points = np.stack(result.point)
    is_existing = ~result.is_new.to_numpy()
    assert set(result.index[result.is_new]) == set(customers.cust_id[is_new])
    assert np.allclose(
        abs(points[is_existing]),
        abs(
            compute_pca(load_scaled_card_features(str(tmp_path))["log_robust"], 0.9)[0]
        ),
    )
    distances = compute_pairwise_distances(
        points,
        centroids(points[is_existing], result.segment_no.to_numpy()[is_existing]),
    )
    assert (distances.argmin(1) + 1 == result.segment_no).all() and np.allclose(
        distances.min(1), result.distance
    )
    assert len(read_export(tmp_path, "segment_assignments")) == len(customers)

    customers[is_new].to_parquet(tmp_path / "card_holders.parquet")
    new_customer_scores = jobs.card_segment_scoring(
        spark, str(tmp_path), model_dir=str(tmp_path)
    )
    assert rows(new_customer_scores, "cust_id", "distance") == list(
        result.distance[result.is_new].items()
    )
    saved_model = SegmentModel.load(Warehouse(spark, str(tmp_path)))
    with pytest.raises(DataError, match="tenure"):
        saved_model.score(
            read_table(spark, rough_tables, "card_holders").drop("tenure")
        )


def test_drifted_batch_is_flagged_for_retraining_without_refitting(
    spark, tables, tmp_path, monkeypatch
):
    jobs.card_segment_drift(spark, tables, str(tmp_path))
    assert read_published_table(spark, tmp_path, "drift_verdict").first()[:2] == (
        False,
        [],
    )

    customers = read_source(tables, "card_holders")
    model_dir = str(tmp_path)
    customers.assign(credit_limit=customers.credit_limit * 4, tenure=np.nan).to_parquet(
        tmp_path / "card_holders.parquet"
    )
    monkeypatch.setattr(
        SegmentModel, "fit", lambda *_: pytest.fail("monitoring must fit nothing")
    )
    jobs.card_segment_drift(
        spark, tables, str(tmp_path), model_dir, batch_dir=str(tmp_path)
    )
    verdict = read_published_table(spark, tmp_path, "drift_verdict").first()
    shares = read_published_table(spark, tmp_path, "segment_shares")
    assert verdict[:2] == (True, ["credit_limit", "tenure"])
    for group, source in (("baseline", tables), ("new", str(tmp_path))):
        scored = jobs.card_segment_scoring(
            spark, source, model_dir=model_dir
        ).toPandas()
        exact_silhouette = silhouettes(
            np.stack(scored.point), scored.segment_no.to_numpy()
        ).mean()
        assert verdict[f"{group}_silhouette"] == pytest.approx(
            exact_silhouette, abs=0.02
        )
        expected_shares = scored.segment_no.value_counts(True).reindex(
            range(1, 6), fill_value=0
        )
        assert (
            dict(rows(shares, "segment_no", f"{group}_share"))
            == expected_shares.to_dict()
        )


def test_scaling_treats_non_finite_values_as_missing(spark, tmp_path):
    balances = [1.0, 5.0, 30.0, None, float("nan"), float("inf"), -float("inf")]
    records = [
        {"cust_id": str(i), "balance": balance} for i, balance in enumerate(balances)
    ]
    source = write_source(tmp_path, "card_holders", records)
    result = keyed(jobs.card_feature_scaling(spark, source), "cust_id", "recipe")
    for (cust_id, recipe), row in result.items():
        assert np.isfinite(row.features).all()
        assert (row.features == result["1", recipe].features) == (cust_id not in "02")


def test_recovers_small_segment_from_imbalanced_synthetic_data(spark, tmp_path):
    rng = np.random.default_rng(3)
    sizes = [3000, 2000, 1200, 780, 20]
    means = np.vstack(
        [rng.uniform(2, 6, (4, len(FEATURES))), np.full(len(FEATURES), 30)]
    ).repeat(sizes, axis=0)
    customers = pd.DataFrame(means + rng.normal(0, 0.05, means.shape), columns=FEATURES)
    customers[list(LONG_TAILED_FEATURES)] = np.expm1(
        customers[list(LONG_TAILED_FEATURES)]
    )
    customers.assign(cust_id=customers.index.astype(str)).to_parquet(
        tmp_path / "card_holders.parquet"
    )
    search_results = keyed(
        jobs.card_cluster_search(spark, str(tmp_path)), "recipe", "k"
    )
    assert search_results["log_robust", 5][-2:] == pytest.approx(
        (20 / 7000, 3000 / 7000)
    )
    component_counts = (
        jobs.card_mixture_segments(spark, str(tmp_path)).groupBy("component_no").count()
    )
    assert rows(component_counts) == list(enumerate(sizes, 1))
    assert jobs.card_cluster_stability(
        spark, str(tmp_path)
    ).first().min_rand == pytest.approx(1)


def test_identical_customers_share_one_segment(spark, tmp_path):
    source = write_source(
        tmp_path,
        "card_holders",
        [{"cust_id": cust_id, "balance": 5.0} for cust_id in "abc"],
    )
    assert (
        rows(
            jobs.card_segmentation(spark, source),
            "segment_no",
            "distance",
            "silhouette",
        )
        == [(1, 0.0, 0.0)] * 3
    )
    assert jobs.card_principal_components(spark, source).isEmpty()


def test_segment_profiles_cover_every_customer_and_feature(spark, tiny_tables):
    profiles = jobs.card_segment_profiles(spark, tiny_tables).toPandas()
    assert len(profiles) == 5 * 17 and np.allclose(
        profiles.groupby("feature").customer_share.sum(), 1
    )


def test_cluster_search_inertia_is_near_optimal(spark, tables):
    features_by_recipe = load_scaled_card_features(tables)
    for scaling, percent in (
        ("log_standard", 90),
        ("log_robust", 90),
        ("log_robust", 95),
    ):
        features_by_recipe[f"{scaling}_pca{percent}"] = compute_pca(
            features_by_recipe[scaling], percent / 100
        )[0]
    result = keyed(jobs.card_cluster_search(spark, tables), "recipe", "k")
    assert set(result) == {
        (recipe, k) for recipe in features_by_recipe for k in range(2, 11)
    }
    for (recipe, k), row in result.items():
        assert (
            row.dimensions == features_by_recipe[recipe].shape[1]
            and row.min_share <= 1 / k <= row.max_share
        )
        assert row.inertia <= 1.1 * compute_best_inertia(
            features_by_recipe[recipe], k, 30
        )


def test_mixture_memberships(spark, rough_tables):
    points = compute_pca(load_scaled_card_features(rough_tables)["log_robust"], 0.9)[0]
    n, d = points.shape
    result = jobs.card_mixture_segments(spark, rough_tables).toPandas()
    memberships = np.stack(result.memberships)
    log_likelihood = result.log_likelihood[0]
    assert (
        np.allclose(memberships.sum(1), 1)
        and (memberships.argmax(1) + 1 == result.component_no).all()
    )
    assert (np.diff(memberships.mean(0)) <= 1e-3).all()
    assert log_likelihood > -n / 2 * (np.log(2 * np.pi * points.var(0)) + 1).sum()
    assert result.bic[0] == pytest.approx((10 * d + 4) * np.log(n) - 2 * log_likelihood)


def test_algorithms_are_compared_for_every_cluster_count(spark, tables):
    result = keyed(jobs.card_algorithm_comparison(spark, tables), "algorithm", "k")
    assert set(result) == {
        (algorithm, k)
        for algorithm in ("kmeans", "gmm_diag", "gmm_tied", "ward")
        for k in range(3, 9)
    }
    for (algorithm, k), row in result.items():
        assert (row.bic is not None) == algorithm.startswith(
            "gmm"
        ) and -1 <= row.silhouette <= 1
        assert result["kmeans", k].inertia <= 1.01 * row.inertia


def test_segments_are_stable(spark, tables):
    runs = jobs.card_cluster_stability(spark, tables).toPandas()
    assert sorted(runs.run_no) == list(range(1, 21)) and set(runs.customers) == {1200}
    assert runs.sample_size.between(890, 1030).all() and runs.sample_size.nunique() > 5
    assert (
        runs.mean_rand[0] == pytest.approx(runs.adjusted_rand.mean())
        and 0.9 <= runs.mean_rand[0] <= 1
    )


def test_cluster_quality_with_precomputed_labels(spark, large_tables):
    embeddings = read_source(large_tables, "embeddings")
    points = np.stack(embeddings.embedding).astype(float)
    labels = embeddings.label.to_numpy()
    assert_clustering_metrics(
        cluster_quality(spark, large_tables).first(), points, labels
    )


def test_cluster_quality_with_skewed_high_cardinality_labels(spark, as_if_large):
    rng = np.random.default_rng(4)
    labels = np.concatenate(
        [np.arange(5000), rng.integers(5000, size=1700), np.full(3300, 7)]
    )
    points = rng.normal(size=(5000, 4))[labels] + rng.normal(0, 0.2, (10_000, 4))
    records = zip(range(10_000), labels.tolist(), points.tolist())
    metrics = evaluate_clustering(
        create_small_dataframe(
            spark, records, "id long, label int, vector array<double>"
        ),
        "id",
        4,
    ).first()
    assert metrics[:4] == (10_000, 5000, 1e-4, np.mean(labels == 7))
    assert_clustering_metrics(metrics, points, labels)


@pytest.mark.parametrize("dimensions", [3, 64])
def test_candidate_cells_are_pruned_for_well_separated_clusters(spark, dimensions):
    centres = np.random.default_rng(8).normal(0, 10, (5000, dimensions))
    clusters = create_small_dataframe(
        spark, enumerate(centres.tolist()), "label long, centroid array<double>"
    )
    clusters = clusters.selectExpr("*", "0.05D AS scatter", "0.1D AS widest")
    cells, nearby_cells = index_centroids(clusters)
    points = clusters.selectExpr(
        "label AS id", "label", "centroid AS vector", "widest AS radius"
    )
    assert (
        assign_candidate_cells(points, nearby_cells).count()
        < 0.03 * 5000 * cells.select("cell").distinct().count()
    )


def assert_clustering_metrics(metrics, points: np.ndarray, labels: np.ndarray) -> None:
    assert (metrics.calinski_harabasz, metrics.davies_bouldin) == pytest.approx(
        compute_separation_indices(points, labels)
    )
    assert metrics.silhouette == pytest.approx(
        silhouettes(points, labels).mean(), abs=0.02
    )
    assignments = pd.DataFrame(
        {
            "given": labels,
            "nearest": compute_pairwise_distances(
                points, centroids(points, labels)
            ).argmin(1),
        }
    )
    sizes = (
        assignments.value_counts(),
        assignments.given.value_counts(),
        assignments.nearest.value_counts(),
        np.int64(len(assignments)),
    )
    joint_pairs, given_pairs, nearest_pairs, total_pairs = (
        (n * (n - 1) / 2).sum() for n in sizes
    )
    assert metrics.adjusted_rand == pytest.approx(
        (joint_pairs - given_pairs * nearest_pairs / total_pairs)
        / (
            (given_pairs + nearest_pairs) / 2
            - given_pairs * nearest_pairs / total_pairs
        )
    )


def test_invalid_vectors_are_dropped_and_single_cluster_has_null_separation_metrics(
    spark, tmp_path
):
    vectors = [
        [0.0] * 64,
        [1.0] * 64,
        [1.0] * 63,
        [float("nan")] * 64,
        [None] + [1.0] * 63,
        None,
    ]
    records = [
        {"vec_id": vec_id, "embedding": vector, "label": 3}
        for vec_id, vector in enumerate(vectors)
    ]
    source = write_source(
        tmp_path, "embeddings", [*records, {"vec_id": 9, "embedding": vectors[0]}]
    )
    assert rows(cluster_quality(spark, source)) == [
        (2, 1, 1.0, 1.0, None, None, None, None)
    ]
