"""Jobs that build and predict hourly demand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, day, lit, log1p

from martwright.operators.bundles import ModelBundle
from martwright.operators.evaluation import rmsle
from martwright.operators.reshape import create_small_dataframe, union_tagged
from martwright.plans.demand.features import build_hourly_demand, with_features
from martwright.plans.demand.models import FIRST_TEST_DAY, DemandModelTrainer, predict
from martwright.runtime import checkpoint, materialize
from martwright.sources.tables import read_table
from martwright.sources.warehouse import Warehouse


def hourly_demand_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a gap-filled hourly demand series with calendar and weather features."""
    return with_features(
        build_hourly_demand(read_table(spark, source_dir, "app_events"))
    )


def hourly_demand_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute mean and peak demand by weekend flag, weather and hour of day."""
    features = hourly_demand_features(spark, source_dir)
    return features.groupBy("is_weekend", "weather", "hour_no").agg(
        count("*").alias("hours"),
        avg("demand").alias("mean_demand"),
        F.max("demand").alias("peak_demand"),
    )


def hourly_demand_models(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the holdout set with six models, rank them by RMSLE, and write the tuned forest's feature importances."""
    trainer = DemandModelTrainer(hourly_demand_features(spark, source_dir))
    if not trainer.train_hours:
        schema = """model_name string, hour_start timestamp_ntz, demand bigint, predicted double, rmsle double,
            model_rank int"""
        return create_small_dataframe(spark, [], schema)
    predictions = checkpoint(
        union_tagged(
            {
                name: predict(model, trainer.held_out)
                for name, model in trainer.fit_all().items()
            },
            "model_name",
        )
    )
    forest = trainer.tuned_forest
    best_params = {
        "max_depth": forest.getMaxDepth(),
        "min_rows_per_leaf": forest.getMinInstancesPerNode(),
    }
    importances = trainer.encoder.ranked_importances(spark, forest.featureImportances)
    report = importances.withColumns(
        {name: lit(value) for name, value in best_params.items()}
    )
    Warehouse(spark, output_dir).write("tuned_forest", report)

    errors = (
        predictions.groupBy("model_name").agg(rmsle("demand", "predicted")).collect()
    )
    ranked = (
        (*row, rank)
        for rank, row in enumerate(sorted(errors, key=lambda row: row[::-1]), 1)
    )
    return predictions.join(
        create_small_dataframe(
            spark, ranked, "model_name string, rmsle double, model_rank int"
        ),
        "model_name",
    )


def hourly_demand_scoring(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compare each hour's actual demand with the saved model's prediction and flag anomalies.

    If ``model_dir`` (a previous run's output directory) is given, nothing is fitted. Otherwise the tuned forest is first
    fitted and saved with its holdout RMSLE. An hour ``is_unusual`` if its absolute log error exceeds 3 times that RMSLE.
    """
    warehouse = Warehouse(spark, output_dir)
    features = materialize(hourly_demand_features(spark, source_dir))
    if model_dir is None:
        trainer = DemandModelTrainer(features)
        if not trainer.train_hours:
            schema = "hour_start timestamp_ntz, demand bigint, predicted double, log_error double, is_unusual boolean"
            return create_small_dataframe(spark, [], schema)
        holdout_rmsle = (
            predict(trainer.tuned_forest, trainer.held_out)
            .select(rmsle("demand", "predicted"))
            .first()[0]
        )
        bundle = ModelBundle(
            trainer.encoder, trainer.tuned_forest, {"held_out_rmsle": holdout_rmsle}
        )
        bundle.save(
            warehouse,
            "demand_model",
            features.where(day("hour_start") < FIRST_TEST_DAY),
            "hour_start",
        )
    saved_bundle = ModelBundle.load(
        Warehouse(spark, model_dir or warehouse.root), "demand_model"
    )
    predictions = predict(saved_bundle.model, saved_bundle.encoder.transform(features))
    scored = predictions.withColumn("log_error", log1p("demand") - log1p("predicted"))
    is_unusual = F.abs("log_error") > 3 * lit(saved_bundle.settings["held_out_rmsle"])
    return warehouse.write("demand_scores", scored.withColumn("is_unusual", is_unusual))
