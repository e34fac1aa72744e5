"""Jobs that profile and segment card holders. The source data may be Parquet or CSV."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, log1p, right

from martwright.operators.correlation import compute_rank_correlations
from martwright.operators.drift import compute_psi
from martwright.operators.profiling import describe_numeric_columns, compute_histogram
from martwright.operators.reshape import melt, melt_numeric_columns
from martwright.operators.scaling import scaled_vector
from martwright.plans.cards import features, monitoring, segments, studies
from martwright.plans.cards.features import FEATURES, KEY
from martwright.sources.tables import read_table
from martwright.sources.warehouse import Warehouse

HISTOGRAM_FEATURES = (
    "balance",
    "purchases",
    "cash_advance",
    "credit_limit",
    "payments",
    "minimum_payments",
)


def card_feature_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise each card feature: central tendency, spread, tails, skewness, zeros and missing values."""
    return describe_numeric_columns(_read_customers(spark, source_dir), FEATURES)


def card_histograms(spark: SparkSession, source_dir: str, bins: int = 45) -> DataFrame:
    """Compute log-scale histograms of the long-tailed monetary features."""
    amounts = melt_numeric_columns(
        _read_customers(spark, source_dir), [], HISTOGRAM_FEATURES
    ).where("value >= 0")
    return compute_histogram(
        amounts.withColumn("value", log1p("value")), "value", ["feature"], bins
    )


def card_rank_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the rank correlation of every pair of card features."""
    return compute_rank_correlations(
        _read_customers(spark, source_dir), KEY, list(combinations(sorted(FEATURES), 2))
    )


def card_feature_scaling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impute, optionally winsorise or log-transform, and scale the card features under each of four recipes."""
    customers = _read_customers(spark, source_dir)
    fitted_recipes = features.fit_recipes(customers, features.SCALING_RECIPES)
    vectors = {
        recipe: scaled_vector(preprocessing.scaler)
        for recipe, preprocessing in fitted_recipes.items()
    }
    return melt(customers, [KEY], vectors, "recipe", "features")


def card_principal_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the fewest principal components that explain 90% of the scaled features' variance."""
    return features.build_component_table(
        _read_customers(spark, source_dir), features.SEGMENT_RECIPE
    )


def card_segmentation(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Segment the customers by behaviour, and publish the assignments, segment profiles and model."""
    with Warehouse(spark, output_dir).release() as release:
        scored = segments.segment_customers(_read_customers(spark, source_dir), release)
        assignments = scored.drop(*FEATURES)
        release.export_csv(
            segment_assignments=assignments,
            segment_profiles=segments.segment_profiles(scored),
        )
    return assignments


def card_segment_profiles(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile each customer segment by its size and each feature's deviation from the overall average."""
    scored = segments.segment_customers(
        _read_customers(spark, source_dir),
        Warehouse(spark, output_dir),
        silhouettes=False,
    )
    return segments.segment_profiles(scored)


def card_segment_scoring(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Assign every customer, including unseen ones, to a segment using a saved model, and export the assignments.

    If ``model_dir`` (the output directory of an earlier run) is given, training is skipped. Otherwise a model is first
    trained on existing customers only and saved. Customers whose ID ends in 0 or 5 are treated as new.
    """
    warehouse = Warehouse(spark, output_dir)
    customers = _with_is_new_flag(_read_customers(spark, source_dir))
    existing_customers = customers.where("NOT is_new")
    if model_dir is None and not existing_customers.isEmpty():
        segments.train_segment_model(existing_customers, warehouse)
        model_dir = warehouse.root
    assignments = segments.score_with_saved_model(customers, model_dir).select(
        KEY,
        "is_new",
        "point",
        "segment_no",
        "segment_name",
        "distance",
        "confidence_margin",
    )
    warehouse.export_csv(segment_assignments=assignments)
    return assignments


def card_segment_drift(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    batch_dir: str | None = None,
) -> DataFrame:
    """Measure per-feature drift between new customers and the baseline that the segment model was trained on.

    ``source_dir`` holds the baseline and ``batch_dir`` the new batch. Without ``batch_dir``, the source is split as in
    ``card_segment_scoring``. Without ``model_dir``, a model is first trained on the baseline. In addition to the PSI
    bins, the job publishes each segment's share of both populations, and a retraining recommendation with both mean
    silhouette scores.
    """
    warehouse, baseline = Warehouse(spark, output_dir), _read_customers(
        spark, source_dir
    )
    if batch_dir:
        batch = _read_customers(spark, batch_dir)
    else:
        baseline, batch = (
            _with_is_new_flag(baseline).where(condition)
            for condition in ("NOT is_new", "is_new")
        )
    if model_dir is None:
        if baseline.isEmpty():
            return warehouse.write(
                "feature_drift", compute_psi(baseline, batch, FEATURES)
            )
        segments.train_segment_model(baseline, warehouse)
    model = segments.SegmentModel.load(Warehouse(spark, model_dir or warehouse.root))
    return warehouse.write_all(
        **monitoring.monitor_segments(model, baseline, batch)._asdict()
    )[0]


def card_mixture_segments(
    spark: SparkSession, source_dir: str, form: str = "diag"
) -> DataFrame:
    """Fit a five-component Gaussian mixture and return each customer's soft memberships, with the likelihood and BIC.

    ``form`` is the covariance type.
    """
    return segments.compute_soft_segments(_read_customers(spark, source_dir), form)


def card_cluster_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grid-search seven preprocessing recipes and 2 to 10 k-means clusters, comparing separation and balance."""
    recipes = features.SCALING_RECIPES + features.PROJECTED_RECIPES
    return studies.compare_recipes(
        _read_customers(spark, source_dir), recipes, range(2, 11)
    )


def card_algorithm_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare k-means, diagonal and tied Gaussian mixtures, and Ward hierarchical clustering for 3 to 8 clusters."""
    return studies.compare_algorithms(_read_customers(spark, source_dir), range(3, 9))


def card_cluster_stability(
    spark: SparkSession, source_dir: str, runs: int = 20, share: float = 0.8
) -> DataFrame:
    """Evaluate cluster stability by refitting the model on ``runs`` random subsamples of fraction ``share``."""
    return studies.evaluate_stability(_read_customers(spark, source_dir), runs, share)


def _read_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "card_holders")


def _with_is_new_flag(customers: DataFrame) -> DataFrame:
    return customers.withColumn("is_new", right(KEY, lit(1)).isin("0", "5"))
