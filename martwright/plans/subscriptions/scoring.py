"""Training, persistence and batch scoring of the subscription model."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from martwright.operators.bundles import ModelBundle
from martwright.operators.checks import require_columns
from martwright.operators.encoding import TabularEncoder
from martwright.operators.evaluation import threshold_sweep
from martwright.operators.sampling import count_class_sizes
from martwright.operators.significance import ARMS
from martwright.plans.experiments.analysis import build_unit_table
from martwright.plans.experiments.exports import Exports
from martwright.plans.subscriptions import models
from martwright.sources.warehouse import Warehouse

MODEL_NAME = "subscription_model"
SCORE_COLUMNS = {"probability": "double", "threshold": "double", "predicted": "int"}


def build_member_features(exports: Exports) -> DataFrame:
    """Build features for all members. Those not enrolled in the experiment get a null ``label`` and ``split`` 'new'."""
    is_enrolled = col("arm").isin(*ARMS)
    return models.build_labelled_users(
        build_unit_table(exports, everyone=True)
    ).withColumns(
        {
            "label": when(is_enrolled, col("label")),
            "split": when(is_enrolled, col("split")).otherwise("new"),
        }
    )


def train_and_save(members: DataFrame, warehouse: Warehouse) -> None:
    """Fit the encoder and GBT model on the training split, tune the threshold on validation, and save the bundle."""
    train = members.where("split = 'train'")
    validation = members.where("split = 'validation'")
    class_sizes = count_class_sizes(train)
    encoder = TabularEncoder.fit(
        train, models.NUMERIC_FEATURES, models.CATEGORICAL_FEATURES
    )
    encoded_train = encoder.training_table(train, "user_id", sum(class_sizes.values()))
    bundle = ModelBundle(
        encoder,
        models.fit_classifiers(encoded_train, class_sizes, ["boosted"])["boosted"],
        {},
    )
    best_row = (
        threshold_sweep(bundle.score(validation), "label = 1", "score")
        .where("is_best")
        .first()
    )
    replace(bundle, settings={"threshold": best_row.threshold_pct / 100}).save(
        warehouse, MODEL_NAME, train, "user_id"
    )


def score_members(members: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Add ``SCORE_COLUMNS`` to raw members using ``bundle``. No label is required; a missing feature column raises."""
    require_columns(members.columns, ["age"], "the input of the model")
    scored = bundle.score(
        members.withColumn("age", expr(models.VALID_AGE_EXPR)), "probability"
    )
    with_threshold = scored.withColumn("threshold", lit(bundle.settings["threshold"]))
    return with_threshold.withColumn("predicted", expr("int(probability >= threshold)"))
