"""Drift monitoring for a saved segmentation model: compare new customers with the training baseline."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, lit, sort_array, when

from martwright.operators.clustering.kmeans import KMeansSolution
from martwright.operators.clustering.points import cache_points
from martwright.operators.clustering.quality import (
    evaluate_clusters,
    summarize_clusters,
)
from martwright.operators.drift import compute_psi
from martwright.operators.reshape import create_small_dataframe
from martwright.plans.cards.features import KEY, SEGMENT_RECIPE
from martwright.plans.cards.segments import SegmentModel
from martwright.runtime import run_in_parallel, materialize


class DriftReport(NamedTuple):
    """Per-bin feature drift, segment sizes and shares in the baseline and the batch, and a single-row summary."""

    feature_drift: DataFrame
    segment_shares: DataFrame
    drift_verdict: DataFrame


def monitor_segments(
    model: SegmentModel, baseline: DataFrame, batch: DataFrame
) -> DriftReport:
    """Compare a batch of customers with a saved model's baseline, without refitting.

    Retraining is due if any feature has drifted. Each dataset's mean silhouette shows how well the segments fit it.
    """
    spark = baseline.sparkSession
    scored_baseline = model.score(baseline)
    scored_batch = model.score(batch)
    drift, (baseline_sizes, baseline_silhouette), (batch_sizes, batch_silhouette) = (
        run_in_parallel(
            spark,
            [
                lambda: materialize(
                    compute_psi(
                        baseline,
                        batch,
                        [feature.name for feature in model.preprocessing.scaler],
                    )
                ),
                lambda: _compute_sizes_and_silhouette(model, scored_baseline),
                lambda: _compute_sizes_and_silhouette(model, scored_batch),
            ],
        )
    )
    size_rows = zip(
        range(1, len(model.names) + 1),
        model.names,
        baseline_sizes,
        batch_sizes,
        strict=True,
    )
    schema = (
        "segment_no int, segment_name string, baseline_count bigint, new_count bigint"
    )
    shares = create_small_dataframe(spark, size_rows, schema).selectExpr(
        "*",
        f"try_divide(baseline_count, {sum(baseline_sizes)}) AS baseline_share",
        f"try_divide(new_count, {sum(batch_sizes)}) AS new_share",
    )
    drift_summary = drift.agg(
        bool_or("is_drifted").alias("retraining_due"),
        sort_array(collect_set(when(col("is_drifted"), col("feature")))).alias(
            "drifted_features"
        ),
        F.max("psi").alias("max_psi"),
        lit(baseline_silhouette).cast("double").alias("baseline_silhouette"),
        lit(batch_silhouette).cast("double").alias("new_silhouette"),
    )
    return DriftReport(drift, shares, drift_summary)


def _compute_sizes_and_silhouette(
    model: SegmentModel, scored: DataFrame
) -> tuple[list[int], float | None]:
    """Return the segment sizes and mean silhouette of the scored customers."""
    if scored.isEmpty():
        return [0] * len(model.names), None
    with cache_points(scored.select(KEY, SEGMENT_RECIPE), KEY) as points:
        summaries = summarize_clusters(
            points, [KMeansSolution(SEGMENT_RECIPE, model.centres)]
        )
        return (
            summaries[0].sizes.astype(int).tolist(),
            evaluate_clusters(points, summaries)[0].silhouette,
        )
