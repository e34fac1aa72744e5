"""Tests for tabular models (holdout accuracy) and for nearest neighbors and oversampling (against brute force)."""

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression

from martwright.operators.encoding import TabularEncoder
from martwright.operators.neighbors import find_nearest_neighbors, join_on_grid_cells
from martwright.operators.reshape import create_small_dataframe
from martwright.plans.demand.jobs import hourly_demand_models
from martwright.plans.subscriptions.jobs import (
    subscription_classifiers,
    subscription_oversample,
)
from martwright.plans.subscriptions.models import NUMERIC_FEATURES
from tests.support import keyed, read_published_table, rows, run_spec_sql, write_source


@pytest.mark.parametrize("count", [3, 900])
def test_nearest_neighbors_are_exact_with_duplicates_and_outliers(spark, count):
    rng = np.random.default_rng(6)
    points = np.where(
        rng.random((count, 1)) < 0.35, 1.0, rng.standard_cauchy((count, 3)).round(1)
    )
    points_df = create_small_dataframe(
        spark, enumerate(points.tolist()), "id long, p array<double>"
    )
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    neighbor_rows = find_nearest_neighbors(points_df, "id", "p", 3, k=5).collect()
    assert len(neighbor_rows) == count
    for row in neighbor_rows:
        assert row.id not in row.neighbors and len(set(row.neighbors)) == min(
            5, count - 1
        )
        assert np.allclose(
            distances[row.id, row.neighbors], np.sort(distances[row.id])[1:6]
        )


def test_grid_join_avoids_partition_skew_for_distant_outlier(spark, as_if_large):
    candidates_df = spark.range(20_000).selectExpr(
        "id AS other", "array(2 + sin(id), 2 + cos(id)) AS other_at"
    )
    outlier_df = create_small_dataframe(
        spark,
        [([1e6, 0.0], 1e6, 2.0**20)],
        "at array<double>, radius double, cell_size double",
    )
    joined = (
        join_on_grid_cells(outlier_df, candidates_df, 2)
        .selectExpr("other", "spark_partition_id() AS task")
        .toPandas()
    )
    assert (
        sorted(joined.other) == list(range(20_000))
        and joined.task.value_counts().max() < 20_000 / 4
    )


def test_encoder_preserves_rare_categories_and_ignores_unseen_ones(spark):
    categories = [*(f"common {i % 99}" for i in range(297)), "rare"]
    schema = "kind string, unused string, x double, label double"
    train_df = create_small_dataframe(
        spark,
        [
            (category, None, float("nan"), 9.0 * (category == "rare"))
            for category in categories
        ],
        schema,
    )
    encoder = TabularEncoder.fit(train_df, ["x"], ["kind", "unused"])
    model = LinearRegression(regParam=1e-6).fit(encoder.transform(train_df))
    test_df = create_small_dataframe(
        spark,
        [(kind, None, None, None) for kind in ("rare", "common 1", "new", None)],
        schema,
    )
    predictions = keyed(model.transform(encoder.transform(test_df)), "kind")
    assert (
        predictions["rare"].prediction,
        predictions["common 1"].prediction,
    ) == pytest.approx((9, 0), abs=0.01)
    assert (
        list(predictions["rare"].features.indices) == [100]
        and len(predictions["rare"].features) == 101
    )
    assert (
        predictions["new"].features.numNonzeros()
        == predictions[None].features.numNonzeros()
        == 0
    )


def test_oversampling_balances_classes_by_interpolating_nearest_neighbors(
    spark, rough_tables
):
    train = (
        run_spec_sql(rough_tables, "ab_unit_table")
        .query("user_id % 5 > 1")
        .set_index("user_id")
    )
    age = train.age.where(train.age.between(1, 100))
    features = train.assign(age=age.fillna(age.median()))[
        list(NUMERIC_FEATURES)
    ].astype(float)
    minority = (features / features.std(ddof=0))[train.subscription_type == "yearly"]
    synthetic = subscription_oversample(spark, rough_tables).toPandas()

    assert sorted(synthetic.sample_no) == list(
        range(1, len(train) - 2 * len(minority) + 1)
    )
    samples_per_user = synthetic.base_user_id.value_counts()
    assert (
        set(samples_per_user.index) == set(minority.index)
        and samples_per_user.max() - samples_per_user.min() <= 1
    )
    start, end = (
        features.loc[synthetic[column]].to_numpy()
        for column in ("base_user_id", "neighbor_user_id")
    )
    assert np.allclose(
        np.stack(synthetic.features),
        start + synthetic.gap.to_numpy()[:, None] * (end - start),
    )
    assert synthetic.gap.between(0, 1).all() and synthetic.gap.mean() == pytest.approx(
        0.5, abs=0.05
    )
    base_points, neighbor_points = (
        minority.loc[synthetic[column]].to_numpy()
        for column in ("base_user_id", "neighbor_user_id")
    )
    kth_distances = np.sort(
        np.linalg.norm(base_points[:, None] - minority.to_numpy(), axis=2)
    )[:, 5]
    assert (synthetic.base_user_id != synthetic.neighbor_user_id).all()
    assert (
        np.linalg.norm(base_points - neighbor_points, axis=1) <= kth_distances + 1e-9
    ).all()


def test_subscription_classifiers_meet_minimum_auc_on_test_set(
    spark, large_tables, tmp_path
):
    predictions = subscription_classifiers(
        spark, large_tables, str(tmp_path)
    ).toPandas()
    metrics_by_model = keyed(
        read_published_table(spark, tmp_path, "classifier_scores"), "model_name"
    )
    test_user_ids = set(
        run_spec_sql(large_tables, "ab_unit_table").query("user_id % 5 == 0").user_id
    )
    assert set(metrics_by_model) == {"logistic", "forest", "boosted"}
    for model_name, users in predictions.groupby("model_name"):
        is_positive = users.label == 1
        scores = users.probability.to_numpy()
        assert set(users.user_id) == test_user_ids and users.threshold.nunique() == 1
        assert (users.predicted == (users.probability >= users.threshold)).all()
        assert (
            np.sign(np.subtract.outer(scores[is_positive], scores[~is_positive])).mean()
            + 1
        ) / 2 >= 0.7
        assert metrics_by_model[model_name].recall == pytest.approx(
            users.predicted[is_positive].mean()
        )
    importances = (
        read_published_table(spark, tmp_path, "boosted_importances")
        .toPandas()
        .sort_values("importance_rank")
    )
    assert (
        importances.importance.sum() == pytest.approx(1)
        and importances.feature.iloc[0] == "clicks_yearly"
    )


def test_classifiers_handle_missing_features_and_single_class(spark, tmp_path):
    write_source(tmp_path, "trial_records", [])
    source_dir = write_source(
        tmp_path,
        "members",
        [{"user_id": user_id, "arm": "A"} for user_id in range(-5, 5)],
    )
    assert set(
        rows(subscription_classifiers(spark, source_dir), "user_id", "label")
    ) == {(-5, 0), (0, 0)}
    assert subscription_oversample(spark, source_dir).isEmpty()


def test_best_demand_model_outperforms_constant_baseline(spark, large_tables, tmp_path):
    predictions = hourly_demand_models(spark, large_tables, str(tmp_path)).toPandas()
    holdout = run_spec_sql(large_tables, "hourly_demand_features").query(
        "hour_start.dt.day >= 20"
    )
    assert (
        len(predictions) == 6 * len(holdout)
        and np.isfinite(predictions.predicted).all()
        and (predictions.predicted >= 0).all()
    )
    rmsle = (
        (np.log1p(predictions.predicted) - np.log1p(predictions.demand)) ** 2
    ).groupby(predictions.model_rank).mean() ** 0.5
    assert (
        np.allclose(rmsle, predictions.groupby("model_rank").rmsle.max())
        and rmsle.is_monotonic_increasing
    )
    assert rmsle[1] <= 0.9 * np.log1p(holdout.demand).std(ddof=0)
    tuned_forest = read_published_table(spark, tmp_path, "tuned_forest").toPandas()
    assert (
        tuned_forest.importance.sum() == pytest.approx(1)
        and tuned_forest.max_depth.nunique() == 1
    )
