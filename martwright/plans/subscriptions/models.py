"""Class-weighted classifiers with decision thresholds tuned on the validation split."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from martwright.functions.rules import recode
from martwright.operators.evaluation import threshold_sweep
from martwright.operators.joins import lookup_join
from martwright.operators.reshape import union_tagged
from martwright.operators.sampling import SEED, compute_balanced_weights
from martwright.runtime import checkpoint, run_in_parallel

NUMERIC_FEATURES = ("age", "visits", "clicks_monthly", "clicks_yearly")
CATEGORICAL_FEATURES = ("arm", "user_type", "gender")
VALID_AGE_EXPR = "if(age BETWEEN 1 AND 100, age, NULL)"
MODEL_NAMES = ("logistic", "forest", "boosted")
BOOSTING_CLASS_WEIGHTS = {0: 1.0, 1: 2.5}


def build_labelled_users(units: DataFrame) -> DataFrame:
    """Return each user's pre-subscription features, ``label`` and ``split`` (60/20/20 train/validation/test)."""
    return units.selectExpr(
        "user_id",
        *CATEGORICAL_FEATURES,
        f"{VALID_AGE_EXPR} AS age",
        *NUMERIC_FEATURES[1:],
        "int(subscription_type <=> 'yearly') AS label",
        "CASE pmod(user_id, 5) WHEN 0 THEN 'test' WHEN 1 THEN 'validation' ELSE 'train' END AS split",
    )


def fit_classifiers(
    train: DataFrame,
    class_sizes: dict[int, int],
    model_names: Sequence[str] = MODEL_NAMES,
) -> dict[str, Model]:
    """Fit the named models. Logistic regression and random forest use balanced class weights; GBT uses milder ones."""
    balanced_weights = compute_balanced_weights(class_sizes)
    model_specs = {
        "logistic": (
            LogisticRegression(regParam=1e-3, maxIter=50, tol=1e-4),
            balanced_weights,
        ),
        "forest": (
            RandomForestClassifier(
                numTrees=40, maxDepth=6, minInstancesPerNode=10, seed=SEED
            ),
            balanced_weights,
        ),
        "boosted": (
            GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.2, seed=SEED),
            BOOSTING_CLASS_WEIGHTS,
        ),
    }

    def fit(estimator: Estimator, class_weights: dict[int, float]) -> Model:
        return estimator.setWeightCol("weight").fit(
            train.withColumn("weight", recode("label", class_weights))
        )

    fitted_models = run_in_parallel(
        train.sparkSession, (partial(fit, *model_specs[name]) for name in model_names)
    )
    return dict(zip(model_names, fitted_models, strict=True))


def predict_test_users(models: dict[str, Model], users: DataFrame) -> DataFrame:
    """Return each model's probability and predicted label on the test split, using its best validation threshold."""
    probability = (1 - vector_to_array("probability")[0]).alias("probability")
    holdout = users.where("split != 'train'")
    model_outputs = union_tagged(
        {name: model.transform(holdout) for name, model in models.items()}, "model_name"
    )
    scored = checkpoint(
        model_outputs.select("model_name", "user_id", "label", "split", probability)
    )
    sweep = threshold_sweep(
        scored.where("split = 'validation'"), "label = 1", "probability", ["model_name"]
    )
    best_thresholds = sweep.where("is_best").select("model_name", "threshold_pct")
    # If the validation split is empty, all thresholds tie, so fall back to the lowest.
    return lookup_join(
        scored.where("split = 'test'"), checkpoint(best_thresholds), ["model_name"]
    ).selectExpr(
        "model_name",
        "user_id",
        "label",
        "probability",
        "coalesce(threshold_pct, 1) / 100 AS threshold",
        "int(probability >= threshold) AS predicted",
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute each model's accuracy, and its precision, recall and F1 on the positive (minority) class."""
    true_positives = "sum(label * predicted)"
    return predictions.groupBy("model_name", "threshold").agg(
        expr("avg(int(label = predicted)) AS accuracy"),
        expr(f"coalesce(try_divide({true_positives}, sum(predicted)), 0) AS precision"),
        expr(f"coalesce(try_divide({true_positives}, sum(label)), 0) AS recall"),
        expr(
            f"coalesce(try_divide(2 * {true_positives}, sum(label + predicted)), 0) AS f1"
        ),
    )
