"""Candidate regression models for hourly demand."""

from functools import cached_property, partial
from itertools import product

from pyspark.ml import Estimator, Model
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, day, expm1, greatest, lit, log1p

from martwright.operators.encoding import TabularEncoder
from martwright.operators.evaluation import rmsle
from martwright.operators.sampling import SEED
from martwright.runtime import checkpoint, run_in_parallel

NUMERIC_FEATURES = (
    "hour_no",
    "month_no",
    "is_weekend",
    "is_rush_hour",
    "is_commute",
    "temp_c",
    "temp_bin",
    "is_freezing",
)
CATEGORICAL_FEATURES = ("day_part", "season", "weather")

# Split by day of month: FIRST_TEST_DAY onwards is held out; [FIRST_VALIDATION_DAY, FIRST_TEST_DAY) tunes the forest.
FIRST_TEST_DAY = 20
FIRST_VALIDATION_DAY = 15

FOREST_PARAM_GRID = {"maxDepth": (6, 8), "minInstancesPerNode": (5, 30)}

# Least squares on ln(1 + demand) directly minimises RMSLE, the metric used to rank the models.
_LABEL_PARAMS = {"labelCol": "log_demand"}
_FOREST_PARAMS = _LABEL_PARAMS | {
    "numTrees": 20,
    "featureSubsetStrategy": "0.6",
    "seed": SEED,
}


class DemandModelTrainer:
    """Splits hourly data into training and holdout sets by day of month, and fits models on the training set only."""

    def __init__(self, hours: DataFrame):
        hours = checkpoint(hours.withColumn("log_demand", log1p("demand")))
        is_held_out = day("hour_start") >= FIRST_TEST_DAY
        train = hours.where(~is_held_out)
        self.spark = hours.sparkSession
        self.train_hours = train.count()
        self.encoder = TabularEncoder.fit(train, NUMERIC_FEATURES, CATEGORICAL_FEATURES)
        self.train = self.encoder.training_table(train, "hour_start", self.train_hours)
        self.held_out = self.encoder.transform(hours.where(is_held_out))

    def fit_all(self) -> dict[str, Model]:
        """Fit the six candidate models in parallel and return them by name."""
        estimators = {
            "linear": LinearRegression(labelCol="demand", regParam=1e-4),
            "log_linear": LinearRegression(**_LABEL_PARAMS, regParam=1e-4),
            "tree": DecisionTreeRegressor(
                **_LABEL_PARAMS, maxDepth=6, minInstancesPerNode=10, seed=SEED
            ),
            "boosted": GBTRegressor(
                **_LABEL_PARAMS, maxIter=15, maxDepth=4, stepSize=0.2, seed=SEED
            ),
            "forest": RandomForestRegressor(**_FOREST_PARAMS),
        }
        fit_tasks = [
            *(partial(estimator.fit, self.train) for estimator in estimators.values()),
            lambda: self.tuned_forest,
        ]
        return dict(
            zip(
                [*estimators, "tuned_forest"],
                run_in_parallel(self.spark, fit_tasks),
                strict=True,
            )
        )

    @cached_property
    def tuned_forest(self) -> Model:
        """The random forest with the lowest validation RMSLE in a grid search, refitted on the full training set."""
        param_grid = [
            dict(zip(FOREST_PARAM_GRID, values, strict=True))
            for values in product(*FOREST_PARAM_GRID.values())
        ]
        forests = [
            RandomForestRegressor(**_FOREST_PARAMS, **params) for params in param_grid
        ]
        is_validation = day("hour_start") >= FIRST_VALIDATION_DAY
        train = self.train.where(~is_validation)
        validation = self.train.where(is_validation)

        def evaluate(forest: Estimator) -> float:
            return (
                predict(forest.fit(train), validation)
                .select(rmsle("demand", "predicted"))
                .first()[0]
                or 0.0
            )

        errors = (
            [0.0]
            if train.isEmpty()
            else run_in_parallel(
                self.spark, (partial(evaluate, forest) for forest in forests)
            )
        )
        return forests[errors.index(min(errors))].fit(self.train)


def predict(model: Model, hours: DataFrame) -> DataFrame:
    """Return each hour's actual and ``predicted`` demand, with predictions on the original scale and clipped at zero."""
    prediction = (
        expm1("prediction")
        if model.getLabelCol() == "log_demand"
        else col("prediction")
    )
    return model.transform(hours).select(
        "hour_start", "demand", greatest(prediction, lit(0.0)).alias("predicted")
    )
