"""Model selection for the segmentation: preprocessing recipe, cluster count, algorithm and stability."""

from collections.abc import Sequence
from statistics import fmean

import numpy as np
from pyspark.sql import DataFrame

from martwright.operators.clustering.hierarchy import SUMMARY_RADIUS, Cut, with_groups
from martwright.operators.clustering.kmeans import KMeansSpec, fit_kmeans
from martwright.operators.clustering.mixture import MixtureSpec, fit_mixtures
from martwright.operators.clustering.points import cache_points
from martwright.operators.clustering.quality import (
    CLUSTER_METRICS_SCHEMA,
    evaluate_clusters,
    summarize_clusters,
)
from martwright.operators.evaluation import adjusted_rand
from martwright.operators.passes import Batch, map_vectors
from martwright.operators.reshape import create_small_dataframe
from martwright.operators.sampling import SEED, uniform
from martwright.plans.cards.features import (
    KEY,
    SEGMENT_RECIPE,
    fit_recipes,
    build_point_table,
)
from martwright.plans.cards.segments import NUM_SEGMENTS, fit_segment_centres
from martwright.runtime import run_in_parallel

# Number of k-means initialisations per comparison candidate and per subsample refit.
COMPARISON_STARTS = 30
REFIT_STARTS = 20


def compare_recipes(
    customers: DataFrame, recipes: Sequence[str], cluster_counts: Sequence[int]
) -> DataFrame:
    """Return quality metrics of the best k-means solution for each recipe and cluster count."""
    spark = customers.sparkSession
    schema = f"recipe string, k int, dimensions int, {CLUSTER_METRICS_SCHEMA}"
    if customers.isEmpty():
        return create_small_dataframe(spark, [], schema)
    specs = [KMeansSpec(recipe, k) for recipe in recipes for k in cluster_counts]
    with build_point_table(customers, fit_recipes(customers, recipes)) as points:
        models = fit_kmeans(points, specs, COMPARISON_STARTS)
        scores = evaluate_clusters(points, summarize_clusters(points, models))
    rows = (
        (model.space, *model.centres.shape, *score)
        for model, score in zip(models, scores, strict=True)
    )
    return create_small_dataframe(spark, rows, schema)


def compare_algorithms(
    customers: DataFrame, cluster_counts: Sequence[int], radius: float = SUMMARY_RADIUS
) -> DataFrame:
    """Evaluate k-means, diagonal and tied Gaussian mixtures, and Ward linkage over micro-clusters of ``radius``."""
    spark = customers.sparkSession
    schema = f"algorithm string, k int, bic double, {CLUSTER_METRICS_SCHEMA}"
    if customers.isEmpty():
        return create_small_dataframe(spark, [], schema)
    kmeans_specs = [KMeansSpec(SEGMENT_RECIPE, k) for k in cluster_counts]
    mixture_specs = [
        MixtureSpec(SEGMENT_RECIPE, k, covariance_type)
        for covariance_type in ("diag", "tied")
        for k in cluster_counts
    ]
    with build_point_table(
        customers, fit_recipes(customers, [SEGMENT_RECIPE])
    ) as points:
        kmeans_models, mixtures, ward_groups = run_in_parallel(
            spark,
            [
                lambda: fit_kmeans(points, kmeans_specs, COMPARISON_STARTS),
                lambda: fit_mixtures(points, mixture_specs),
                lambda: with_groups(
                    points.keyed, KEY, SEGMENT_RECIPE, max(cluster_counts), radius
                ),
            ],
        )
        candidates = [
            *(("kmeans", model, None) for model in kmeans_models),
            *((f"gmm_{model.form}", model, model.bic) for model in mixtures),
            *(("ward", Cut(SEGMENT_RECIPE, k), None) for k in cluster_counts),
        ]
        with cache_points(ward_groups, KEY) as labelled:
            scores = evaluate_clusters(
                labelled,
                summarize_clusters(labelled, [model for _, model, _ in candidates]),
            )
    rows = (
        (name, model.k, bic, *score)
        for (name, model, bic), score in zip(candidates, scores, strict=True)
    )
    return create_small_dataframe(spark, rows, schema)


def evaluate_stability(
    customers: DataFrame, num_runs: int, sample_fraction: float
) -> DataFrame:
    """Compute the adjusted Rand index, over all customers, between the full fit and each random-subsample refit."""
    spark = customers.sparkSession
    schema = """run_no int, customers bigint, sample_size bigint, adjusted_rand double, mean_rand double,
        min_rand double, max_rand double"""
    if customers.isEmpty():
        return create_small_dataframe(spark, [], schema)
    sample_flags = {
        f"in_run_{run}": uniform(KEY, SEED + run) < sample_fraction
        for run in range(1, num_runs + 1)
    }
    specs = [
        KMeansSpec(SEGMENT_RECIPE, NUM_SEGMENTS, flag_col) for flag_col in sample_flags
    ]
    with build_point_table(
        customers.withColumns(sample_flags),
        fit_recipes(customers, [SEGMENT_RECIPE]),
        list(sample_flags),
    ) as points:
        fit_tasks = [
            lambda: fit_segment_centres(points),
            lambda: fit_kmeans(points, specs, REFIT_STARTS),
        ]
        full_model, sample_models = run_in_parallel(spark, fit_tasks)

        def predict_labels(batch: Batch) -> np.ndarray:
            return np.column_stack(
                [model.labels(batch) for model in (full_model, *sample_models)]
            )

        labelled = points.df.select(
            map_vectors(predict_labels, SEGMENT_RECIPE).alias("labels")
        )
        label_pairs = labelled.selectExpr(
            "labels[0] AS segment", "posexplode_outer(labels) AS (run_no, refitted)"
        )
        agreement = adjusted_rand(
            label_pairs.where("run_no > 0"), "segment", "refitted", ["run_no"]
        )
        # The index is 0/0 only when both labellings are identical and trivial, so treat that as full agreement.
        results = sorted(agreement.fillna({"adjusted_rand": 1.0}).collect())
    ari_scores = [ari for *_, ari in results]
    summary = fmean(ari_scores), min(ari_scores), max(ari_scores)
    rows = (
        (run, count, int(sample_models[run - 1].sizes.sum()), ari, *summary)
        for run, count, ari in results
    )
    return create_small_dataframe(spark, rows, schema)
