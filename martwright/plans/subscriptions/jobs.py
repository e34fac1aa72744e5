"""Jobs that train, evaluate and apply the yearly subscription models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from martwright.functions.numbers import age_decade
from martwright.operators.bundles import ModelBundle
from martwright.operators.encoding import TabularEncoder
from martwright.operators.evaluation import roc_curve, threshold_sweep
from martwright.operators.neighbors import generate_smote_samples
from martwright.operators.profiling import compute_rate_by_factor
from martwright.operators.reshape import create_small_dataframe
from martwright.operators.sampling import count_class_sizes
from martwright.operators.scaling import FeatureScale, fit_scalers, scaled_vector
from martwright.plans.experiments.exports import read_exports
from martwright.plans.experiments.jobs import ab_unit_table
from martwright.plans.subscriptions import models, scoring
from martwright.runtime import checkpoint, materialize
from martwright.sources.warehouse import Warehouse


def subscription_classifiers(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the test split with three class-weighted models, and write their metrics and GBT feature importances."""
    users = checkpoint(_load_labelled_users(spark, source_dir))
    train = users.where("split = 'train'")
    class_sizes = count_class_sizes(train)
    if not class_sizes:
        schema = "model_name string, user_id bigint, label int, probability double, threshold double, predicted int"
        return create_small_dataframe(spark, [], schema)
    encoder = TabularEncoder.fit(
        train, models.NUMERIC_FEATURES, models.CATEGORICAL_FEATURES
    )
    fitted_models = models.fit_classifiers(
        encoder.training_table(train, "user_id", sum(class_sizes.values())), class_sizes
    )
    predictions = models.predict_test_users(fitted_models, encoder.transform(users))
    Warehouse(spark, output_dir).write_all(
        classifier_scores=models.evaluate_predictions(predictions),
        boosted_importances=encoder.ranked_importances(
            spark, fitted_models["boosted"].featureImportances
        ),
    )
    return predictions


def subscription_scoring(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score every member, enrolled or not, with the saved subscription model, and write the scores.

    If ``model_dir`` (the output directory of an earlier run) is given, training is skipped. Otherwise the GBT model is
    trained and saved first; if the training split is empty, no model is saved and all scores are null.
    """
    warehouse = Warehouse(spark, output_dir)
    members = materialize(
        scoring.build_member_features(read_exports(spark, source_dir))
    )
    if model_dir is None and not members.where("split = 'train'").isEmpty():
        scoring.train_and_save(members, warehouse)
        model_dir = warehouse.root
    if model_dir:
        scored = scoring.score_members(
            members, ModelBundle.load(Warehouse(spark, model_dir), scoring.MODEL_NAME)
        )
    else:
        scored = members.withColumns(
            {
                name: lit(None).cast(data_type)
                for name, data_type in scoring.SCORE_COLUMNS.items()
            }
        )
    scores = scored.selectExpr(
        "user_id", "split AS split_name", "label", *scoring.SCORE_COLUMNS
    )
    return warehouse.write("subscription_scores", scores)


def subscription_rate_by_factor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the yearly subscription rate across user attributes and early behavior to find candidate predictors."""
    attribute_factors = {name: name for name in models.CATEGORICAL_FEATURES} | {
        "age": age_decade("age")
    }
    behavior_factors = {
        f"any_{name}": col(name) > 0 for name in ("clicks_monthly", "clicks_yearly")
    }
    users = _load_labelled_users(spark, source_dir).withColumn(
        "subscribed", expr("label = 1")
    )
    rates = compute_rate_by_factor(
        users, "subscribed", attribute_factors | behavior_factors
    )
    return rates.withColumnsRenamed(
        {"row_count": "users", "outcome_count": "subscribers"}
    )


def subscription_oversample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Generate enough synthetic subscribers with SMOTE to balance the training split."""
    train = checkpoint(_load_labelled_users(spark, source_dir).where("split = 'train'"))
    class_sizes = {0: 0, 1: 0} | count_class_sizes(train)
    samples_needed = class_sizes[0] - class_sizes[1]
    schema = "sample_no bigint, base_user_id bigint, neighbor_user_id bigint, gap double, features array<double>"
    empty_df = create_small_dataframe(spark, [], schema)
    if class_sizes[1] < 2 or samples_needed <= 0:
        return empty_df
    (scaler,) = fit_scalers(train, models.NUMERIC_FEATURES, ["raw_standard"]).values()
    identity_scaler = [FeatureScale(feature.name, feature.fill) for feature in scaler]
    subscribers = train.where("label = 1").select(
        "user_id",
        scaled_vector(scaler).alias("point"),
        scaled_vector(identity_scaler).alias("features"),
    )
    synthetic_samples = generate_smote_samples(
        subscribers, "user_id", "point", "features", len(scaler), samples_needed
    )
    return synthetic_samples.drop("distance").toDF(*empty_df.columns)


def subscription_threshold_tuning(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sweep decision thresholds on the yearly click rate and select the best F1 subject to a minimum accuracy."""
    return threshold_sweep(_load_click_scores(spark, source_dir), "label = 1", "score")


def subscription_roc_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the exact ROC curve and AUC of the yearly click rate as a predictor."""
    return roc_curve(_load_click_scores(spark, source_dir), "label = 1", "score")


def _load_labelled_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.build_labelled_users(ab_unit_table(spark, source_dir))


def _load_click_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load_labelled_users(spark, source_dir).selectExpr(
        "label", "coalesce(try_divide(clicks_yearly, visits), 0) AS score"
    )
