"""Customer segmentation model: training, persistence, scoring and segment profiling."""

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    element_at,
    explode,
    lit,
    sqrt,
    transform,
)

from martwright.functions.aggregates import population_std
from martwright.functions.arrays import constant_array, argmax, squared_distance
from martwright.functions.numbers import finite_or_null
from martwright.operators.checks import DataError, require_columns
from martwright.operators.clustering.kmeans import (
    KMeansSolution,
    KMeansSpec,
    fit_kmeans,
)
from martwright.operators.clustering.mixture import MixtureSpec, fit_mixtures
from martwright.operators.clustering.pca import Components
from martwright.operators.clustering.points import PointTable
from martwright.operators.clustering.quality import (
    ROW_SILHOUETTE_LANDMARKS,
    summarize_clusters,
)
from martwright.operators.passes import map_vectors
from martwright.operators.quantiles import Distribution
from martwright.operators.reshape import melt_numeric_columns, create_small_dataframe
from martwright.operators.scaling import FeatureScale
from martwright.plans.cards.features import (
    FEATURES,
    KEY,
    SEGMENT_RECIPE,
    Preprocessing,
    fit_recipes,
    build_point_table,
)
from martwright.runtime import checkpoint
from martwright.sources.files import read_document, write_json
from martwright.sources.warehouse import Warehouse

NUM_SEGMENTS = 5
MODEL_NAME = "segment_model"

_ASSIGNMENT_COLUMN_TYPES = {
    "segment_no": "int",
    "segment_name": "string",
    "distance": "double",
    "confidence_margin": "double",
    "silhouette": "double",
}


@dataclass(frozen=True)
class SegmentModel:
    """The fitted preprocessing, centroids and segment names needed to score new customers."""

    preprocessing: Preprocessing
    centres: np.ndarray
    names: list[str]

    @classmethod
    def fit(
        cls,
        points: PointTable,
        preprocessing: Preprocessing,
        num_segments: int = NUM_SEGMENTS,
    ) -> "SegmentModel":
        """Cluster the points and number the segments by descending size, so numbering is stable across refits."""
        unsorted_centres = fit_segment_centres(points, num_segments).centres
        sizes = (
            _assign_nearest_segment(points.keyed, unsorted_centres)
            .groupBy("segment_no")
            .agg(-count("*"), F.min(KEY))
            .collect()
        )
        centres = unsorted_centres[
            [
                segment_no - 1
                for segment_no, *_ in sorted(sizes, key=lambda row: row[1:])
            ]
        ]
        feature_centres = centres @ preprocessing.components.loadings
        return cls(
            preprocessing,
            centres,
            [
                _build_segment_name(segment_no, centre)
                for segment_no, centre in enumerate(feature_centres, 1)
            ],
        )

    def score(self, customers: DataFrame) -> DataFrame:
        """Add each customer's feature vector, nearest segment, centroid distance and margin over the second nearest.

        Rows are scored independently, in the JVM. Fails if the input is missing any of the model's features.
        """
        require_columns(
            customers.columns,
            (feature.name for feature in self.preprocessing.scaler),
            "the customers",
        )
        return self.assign(self.preprocessing.apply(customers, SEGMENT_RECIPE))

    def assign(self, points: DataFrame) -> DataFrame:
        """Like ``score``, but for rows that already have a preprocessed feature vector."""
        segment_name = element_at(lit(self.names), col("segment_no"))
        return _assign_nearest_segment(points, self.centres).withColumn(
            "segment_name", segment_name
        )

    def save(self, warehouse: Warehouse) -> None:
        """Publish the model as a single JSON document, superseding the current version."""
        warehouse.publish(
            MODEL_NAME,
            lambda folder: write_json(
                warehouse.spark, f"{folder}/model.json", asdict(self)
            ),
        )

    @classmethod
    def load(cls, warehouse: Warehouse, version: str | None = None) -> "SegmentModel":
        """Load the given version of the saved model, or the current version by default."""
        document = read_document(
            warehouse.spark, f"{warehouse.location(MODEL_NAME, version)}/model.json"
        )
        scaler = document["preprocessing"]["scaler"]
        pca_params = document["preprocessing"]["components"]
        loadings = np.reshape(pca_params["loadings"], (-1, len(scaler)))
        components = Components(
            np.array(pca_params["mean"]),
            loadings,
            np.array(pca_params["variances"]),
            pca_params["total_variance"],
        )
        preprocessing = Preprocessing(
            [FeatureScale(**feature) for feature in scaler], components
        )
        return cls(preprocessing, np.array(document["centres"]), document["names"])


def fit_segment_centres(
    points: PointTable, num_segments: int = NUM_SEGMENTS
) -> KMeansSolution:
    """Fit k-means with 50 initialisations and refine the best until assignments have effectively converged."""
    return fit_kmeans(
        points, [KMeansSpec(SEGMENT_RECIPE, num_segments)], starts=50, tolerance=1e-10
    )[0]


def _assign_nearest_segment(points: DataFrame, centres: np.ndarray) -> DataFrame:
    distances = transform(
        constant_array(centres),
        lambda centre: sqrt(squared_distance(SEGMENT_RECIPE, centre)),
    )
    # The explode stops the optimiser from inlining the feature vector and recomputing it for each centroid.
    with_distances = points.withColumn(
        SEGMENT_RECIPE, explode(array(SEGMENT_RECIPE))
    ).withColumn("distances", distances)
    return with_distances.selectExpr(
        "* EXCEPT (distances)",
        "array_min(distances) AS distance",
        "int(array_position(distances, distance)) AS segment_no",
        "get(sort_array(distances), 1) AS runner_up",
        "(runner_up - distance) / greatest(runner_up, 1e-9) AS confidence_margin",
    ).drop("runner_up")


def _build_segment_name(segment_no: int, centre: np.ndarray) -> str:
    """Name a segment after the two features on which its centroid deviates most from the average customer."""
    top_indices = np.argsort(-np.abs(centre), kind="stable")[:2]
    return f"S{segment_no}: " + ", ".join(
        f"{'high' if centre[i] > 0 else 'low'} {FEATURES[i]}" for i in top_indices
    )


def segment_customers(
    customers: DataFrame, warehouse: Warehouse, silhouettes: bool = True
) -> DataFrame:
    """Fit and save the model, then add each customer's segment, confidence margin and, optionally, silhouette.

    Scoring uses the reloaded model, which verifies that the saved artifact is sufficient to score new customers.
    """
    if customers.isEmpty():
        return _with_null_assignments(customers)
    fitted_recipes = fit_recipes(customers, [SEGMENT_RECIPE])
    with build_point_table(customers, fitted_recipes, FEATURES) as points:
        SegmentModel.fit(points, fitted_recipes[SEGMENT_RECIPE]).save(warehouse)
        model = SegmentModel.load(warehouse)
        scored = model.score(points.keyed)
        if silhouettes:
            (summary,) = summarize_clusters(
                points,
                [KMeansSolution(SEGMENT_RECIPE, model.centres)],
                ROW_SILHOUETTE_LANDMARKS,
            )
            silhouette = map_vectors(
                lambda batch: summary.silhouettes(batch)[:, None], SEGMENT_RECIPE
            )[0]
            scored = scored.withColumn("silhouette", silhouette)
        return checkpoint(
            scored.select(
                KEY,
                *FEATURES,
                *(name for name in _ASSIGNMENT_COLUMN_TYPES if name in scored.columns),
            )
        )


def train_segment_model(customers: DataFrame, warehouse: Warehouse) -> None:
    """Fit the preprocessing and segments, then save the model. Raises ``DataError`` if ``customers`` is empty."""
    if customers.isEmpty():
        raise DataError("there are no customers to fit the segments to")
    fitted_recipes = fit_recipes(customers, [SEGMENT_RECIPE])
    with build_point_table(customers, fitted_recipes) as points:
        SegmentModel.fit(points, fitted_recipes[SEGMENT_RECIPE]).save(warehouse)


def score_with_saved_model(customers: DataFrame, model_dir: str | None) -> DataFrame:
    """Add each customer's ``point`` and segment from a saved model without refitting; null if ``model_dir`` is None."""
    if model_dir is None:
        return _with_null_assignments(customers).withColumn(
            "point", lit(None).cast("array<double>")
        )
    scored = SegmentModel.load(Warehouse(customers.sparkSession, model_dir)).score(
        customers
    )
    return scored.withColumnRenamed(SEGMENT_RECIPE, "point")


def _with_null_assignments(customers: DataFrame) -> DataFrame:
    return customers.withColumns(
        {
            name: lit(None).cast(dtype)
            for name, dtype in _ASSIGNMENT_COLUMN_TYPES.items()
        }
    )


def compute_soft_segments(
    customers: DataFrame, covariance_type: str, num_components: int = NUM_SEGMENTS
) -> DataFrame:
    """Fit a Gaussian mixture with the given covariance type and return each customer's membership probabilities."""
    if customers.isEmpty():
        schema = f"""{KEY} string, dimensions int, covariance_form string, memberships array<double>, component_no int,
            log_likelihood double, bic double"""
        return create_small_dataframe(customers.sparkSession, [], schema)
    fitted_recipes = fit_recipes(customers, [SEGMENT_RECIPE])
    with build_point_table(customers, fitted_recipes) as points:
        (mixture,) = fit_mixtures(
            points, [MixtureSpec(SEGMENT_RECIPE, num_components, covariance_type)]
        )
    preprocessed = fitted_recipes[SEGMENT_RECIPE].apply(customers, SEGMENT_RECIPE)
    return preprocessed.withColumn(
        "memberships", map_vectors(mixture.memberships, SEGMENT_RECIPE)
    ).select(
        KEY,
        lit(mixture.means.shape[1]).alias("dimensions"),
        lit(covariance_type).alias("covariance_form"),
        "memberships",
        (argmax("memberships") + 1).alias("component_no"),
        lit(mixture.log_likelihood).alias("log_likelihood"),
        lit(mixture.bic).alias("bic"),
    )


def segment_profiles(scored: DataFrame) -> DataFrame:
    """Return one row per segment and feature: segment size and share, and feature mean, median and mean z-score."""
    values = melt_numeric_columns(
        scored, ["segment_no", "segment_name"], FEATURES
    ).withColumn("value", finite_or_null("value"))
    group_keys = ["segment_no", "feature"]
    medians = Distribution(values, "value", group_keys).quantiles(median_value=0.5)
    overall_stats = values.groupBy("feature").agg(
        count("*").alias("everyone"),
        avg("value").alias("mean"),
        population_std("value").alias("deviation"),
    )
    return (
        values.groupBy(*group_keys, "segment_name")
        .agg(count("*").alias("customers"), avg("value").alias("mean_value"))
        .join(overall_stats, "feature")
        .join(medians, group_keys, "left")
        .selectExpr(
            "segment_no",
            "segment_name",
            "customers",
            "customers / everyone AS customer_share",
            "feature",
            "mean_value",
            "median_value",
            "try_divide(mean_value - mean, deviation) AS mean_z_score",
        )
    )
