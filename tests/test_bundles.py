"""Test that saved tabular models reproduce their original scores without refitting."""

import numpy as np
import pytest
from pyspark.ml import Estimator
from pyspark.ml.regression import LinearRegression

from martwright.operators import encoding
from martwright.operators.bundles import ModelBundle
from martwright.operators.checks import DataError
from martwright.operators.encoding import TabularEncoder
from martwright.operators.reshape import create_small_dataframe
from martwright.plans.demand.jobs import hourly_demand_scoring
from martwright.plans.subscriptions import scoring
from martwright.plans.subscriptions.jobs import subscription_scoring
from martwright.sources.files import read_document
from martwright.sources.tables import read_table
from martwright.sources.warehouse import Warehouse
from tests.support import keyed, rows, write_source

SCHEMA = "id int, x double, kind string, label double"


def forbid_fitting(monkeypatch) -> None:
    monkeypatch.setattr(
        Estimator, "fit", lambda *_: pytest.fail("scoring must fit nothing")
    )
    monkeypatch.setattr(
        TabularEncoder, "fit", lambda *_: pytest.fail("scoring must fit nothing")
    )


def test_bundle_is_not_committed_when_reloaded_scores_differ(
    spark, tmp_path, monkeypatch
):
    train_df = create_small_dataframe(
        spark, [(1, 1.0, None, 2.0), (2, 3.0, None, 6.0), (3, None, None, 4.0)], SCHEMA
    )
    encoder = TabularEncoder.fit(train_df, ["x"], ["kind"])
    warehouse = Warehouse(spark, str(tmp_path))
    bundle = ModelBundle(
        encoder,
        LinearRegression(regParam=1e-9).fit(encoder.transform(train_df)),
        {"limit": 0.5},
    )
    bundle.save(warehouse, "line", train_df, "id")
    with monkeypatch.context() as patch, pytest.raises(
        DataError, match="does not repeat"
    ):
        patch.setattr(
            encoding,
            "read_document",
            lambda *args: read_document(*args) | {"means": {"x": 9.0}},
        )
        bundle.save(warehouse, "line", train_df, "id")

    loaded = ModelBundle.load(warehouse, "line")
    assert len(warehouse.versions("line")) == 1 and loaded.settings == {"limit": 0.5}
    assert [
        score for _, score in rows(loaded.score(train_df.drop("label")), "id", "score")
    ] == pytest.approx([2, 6, 4])
    with pytest.raises(DataError, match="kind"):
        loaded.score(train_df.drop("kind"))


def test_holdout_users_and_new_members_do_not_affect_other_scores(
    spark, tiny_tables, tmp_path
):
    for name, predicate in (
        ("members", "arm IS NOT NULL AND user_id % 5 > 0"),
        ("trial_records", "true"),
    ):
        read_table(spark, tiny_tables, name).where(predicate).repartition(
            3
        ).write.parquet(f"{tmp_path}/{name}.parquet")
    all_scores, subset_scores = (
        keyed(subscription_scoring(spark, source_dir), "user_id")
        for source_dir in (tiny_tables, str(tmp_path))
    )
    assert len(subset_scores) < len(all_scores) and all(
        all_scores[user_id] == row for user_id, row in subset_scores.items()
    )


def test_scores_are_null_without_training_users(spark, tmp_path):
    write_source(tmp_path, "trial_records", [])
    source_dir = write_source(
        tmp_path, "members", [{"user_id": 5, "arm": "A"}, {"user_id": 7, "arm": "b"}]
    )
    assert rows(subscription_scoring(spark, source_dir)) == [
        (5, "test", 0, *[None] * 3),
        (7, "new", *[None] * 4),
    ]


def test_saved_demand_model_reproduces_scores(spark, tables, tmp_path, monkeypatch):
    scored_df = hourly_demand_scoring(spark, tables, str(tmp_path))
    scores = scored_df.toPandas()
    holdout = scores[scores.hour_start.dt.day >= 20]
    rmsle = (holdout.log_error**2).mean() ** 0.5
    assert np.allclose(
        scores.log_error, np.log1p(scores.demand) - np.log1p(scores.predicted)
    )
    assert (
        scores.is_unusual == (scores.log_error.abs() > 3 * rmsle)
    ).all() and rmsle < np.log1p(holdout.demand).std()
    forbid_fitting(monkeypatch)
    assert rows(hourly_demand_scoring(spark, tables, model_dir=str(tmp_path))) == rows(
        scored_df
    )
