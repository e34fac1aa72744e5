"""Evaluation of precomputed cluster labels. The number of clusters is unbounded, so they are kept in DataFrames too."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    sqrt,
    try_divide,
    when,
)

from martwright.functions.arrays import squared_distance
from martwright.operators.blocks import BlockedTable
from martwright.operators.clustering.points import (
    iter_chunk_slices,
    nearest,
    squared_distances,
)
from martwright.operators.clustering.quality import (
    MEAN_SILHOUETTE_LANDMARKS,
    MIN_LANDMARKS_PER_SHELL,
    NUM_SHELLS,
)
from martwright.operators.evaluation import adjusted_rand
from martwright.operators.joins import lookup_join, attach_scalars
from martwright.operators.passes import Batch
from martwright.operators.pivots import PivotTree
from martwright.operators.sampling import uniform
from martwright.runtime import materialize

# Maximum number of centroids per index cell. The landmarks of all clusters in a cell form one block.
CLUSTERS_PER_CELL = 128


def evaluate_clustering(
    vectors: DataFrame,
    key: str,
    dimensions: int,
    num_landmarks: int = MEAN_SILHOUETTE_LANDMARKS,
) -> DataFrame:
    """Return one row of metrics for the integer ``label`` of each ``vector``, including nearest-centroid agreement.

    All metrics are exact except the silhouette, which is estimated from weighted landmarks of each cluster (see
    ``quality.ClusterSummary``). A pivot tree over the centroids prunes distant clusters, so each row is compared only
    with the landmarks of candidate clusters. With few clusters, the landmarks form one small block that is broadcast
    to avoid shuffling the vectors.
    """
    points = vectors.select(col(key).alias("id"), col("label").cast("long"), "vector")
    mean = array(*(avg(col("vector")[axis]) for axis in range(dimensions))).alias(
        "centroid"
    )
    centroids = materialize(points.groupBy("label").agg(count("*").alias("size"), mean))
    with_radius = lookup_join(points, centroids, ["label"]).withColumn(
        "radius", sqrt(squared_distance("vector", "centroid"))
    )
    with_radius = materialize(with_radius.drop("size", "centroid"))
    radius_aggs = (
        "avg(radius) AS scatter",
        "avg(radius * radius) AS variance",
        "max(radius) AS widest",
    )
    clusters = materialize(
        centroids.join(
            with_radius.groupBy("label").agg(*map(expr, radius_aggs)), "label"
        )
    )

    metrics = attach_scalars(
        clusters, points.agg(mean).withColumnRenamed("centroid", "middle")
    ).agg(
        count("*").cast("int").alias("cluster_count"),
        expr("min(size) / sum(size) AS min_share"),
        expr("max(size) / sum(size) AS max_share"),
        try_divide(
            F.sum(col("size") * squared_distance("centroid", "middle"))
            * (F.sum("size") - count("*")),
            expr("sum(size * variance) * (count(*) - 1)"),
        ).alias("calinski_harabasz"),
    )
    cells, neighbour_cells = index_centroids(clusters)
    landmarks = _sample_cluster_landmarks(
        with_radius, clusters.join(cells, "label"), num_landmarks
    )
    row_metrics = materialize(
        _compute_row_metrics(
            assign_candidate_cells(with_radius, neighbour_cells), landmarks
        )
    )
    for metric_df in (
        _compute_davies_bouldin(neighbour_cells),
        adjusted_rand(row_metrics, "label", "nearest"),
        row_metrics.agg(avg("silhouette").alias("silhouette")),
    ):
        metrics = attach_scalars(metrics, metric_df)
    return metrics.selectExpr("row_count AS point_count", "* EXCEPT (row_count)")


def index_centroids(clusters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Index the centroids and return two DataFrames: the ``cell`` of each ``label``, and its neighbouring cells.

    The second holds the cluster's maximum Davies-Bouldin ``ratio`` in the cell, the distance to the ``closest``
    centroid in the cell, and a ``bound`` over all cells: the minimum, over the other clusters, of the centroid
    distance plus that cluster's scatter.
    """
    summaries = clusters.selectExpr(
        "label AS id", "centroid AS vector", "scatter AS extent", "widest"
    )
    tree = PivotTree.of(summaries, CLUSTERS_PER_CELL)
    # A centroid can only exceed the current maximum ratio if it is within the sum of both scatters divided by that ratio.
    slope = expr("1 / greatest(ratio, 1e-150)")
    search_radius = greatest(expr("bound + 2 * widest"), slope * col("extent"))
    matches = tree.search(
        summaries,
        2,
        _compare_centroids,
        "ratio double, closest double, bound double",
        search_radius,
        slope,
    )
    matches = materialize(matches.withColumnRenamed("id", "label"))
    neighbour_cells = matches.drop("bound").join(
        matches.groupBy("label").agg(F.min("bound").alias("bound")), "label"
    )
    return tree.members.selectExpr("id AS label", "cell"), neighbour_cells.join(
        clusters.select("label", "widest"), "label"
    )


def assign_candidate_cells(points: DataFrame, neighbour_cells: DataFrame) -> DataFrame:
    """Pair each point with every ``cell`` that may contain its own cluster, nearest centroid or nearest other cluster.

    For a point at ``radius`` from its centroid, the mean distance to some other cluster is at most ``bound + radius``.
    Its mean distance to a cluster is at least its distance to that cluster's centroid, which is at least
    ``closest - radius`` for any centroid in the cell.
    """
    candidates = neighbour_cells.where("closest <= bound + 2 * widest").selectExpr(
        "label", "cell", "closest - bound AS lead"
    )
    return (
        points.join(materialize(candidates), "label")
        .where("lead <= 2 * radius")
        .select("id", "label", "vector", "cell")
    )


def _sample_cluster_landmarks(
    points: DataFrame, clusters: DataFrame, num_landmarks: int
) -> DataFrame:
    """Sample each cluster's landmarks, stratified by shell. ``weight`` is the number of rows a landmark represents."""
    shell = expr(
        f"least(floor(4 * log2(greatest(1, try_divide(8 * radius, sqrt(variance))))), {NUM_SHELLS - 1})"
    )
    with_shell = lookup_join(
        points, clusters.select("label", "size", "variance"), ["label"]
    ).withColumn("shell", shell)
    with_counts = lookup_join(
        with_shell, with_shell.groupBy("label", "shell").count(), ["label", "shell"]
    )
    sample_rate = greatest(
        num_landmarks / col("size"), MIN_LANDMARKS_PER_SHELL / col("count")
    )
    return materialize(
        with_counts.where(uniform("id") < sample_rate)
        .groupBy("label", "shell", "count")
        .agg(collect_list("vector").alias("vectors"))
        .join(clusters, "label")
        .withColumns(
            {"weight": expr("count / size(vectors)"), "vector": explode("vectors")}
        )
        .select("cell", "label", "size", "centroid", "weight", "vector")
    )


def _compute_row_metrics(candidates: DataFrame, landmarks: DataFrame) -> DataFrame:
    """Return each row's ``label``, the label of its ``nearest`` centroid, and its ``silhouette``."""
    return (
        BlockedTable(landmarks)
        .meet(
            candidates,
            _compute_landmark_distances,
            ["id", "label"],
            "inside double, outside double, gap double, nearest long",
        )
        .groupBy("id", "label")
        .agg(
            F.min("inside").alias("a"),
            F.min("outside").alias("b"),
            expr("min((gap, nearest)).nearest AS nearest"),
        )
        .select(
            "label",
            "nearest",
            when(
                _is_finite("b"),
                when(
                    _is_finite("a"), expr("(b - a) / greatest(a, b, 1e-300)")
                ).otherwise(0.0),
            ).alias("silhouette"),
        )
    )


def _compute_davies_bouldin(neighbour_cells: DataFrame) -> DataFrame:
    mean = (
        neighbour_cells.groupBy("label")
        .agg(F.max("ratio").alias("worst"))
        .agg(avg("worst").alias("mean"))
    )
    return mean.select(when(_is_finite("mean"), col("mean")).alias("davies_bouldin"))


def _compute_landmark_distances(rows: Batch, block: Batch) -> tuple[np.ndarray, dict]:
    """Compute each row's mean distance to its own and the nearest other cluster, and its nearest centroid, in a block."""
    order = np.argsort(block["label"])
    block = {name: column[order] for name, column in block.items()}
    labels, offsets, counts = np.unique(
        block["label"], return_index=True, return_counts=True
    )
    sizes = block["size"][offsets]
    centroids = block["centroid"][offsets]
    weights = block["weight"] / np.add.reduceat(block["weight"], offsets).repeat(counts)
    centroid_error = (
        np.add.reduceat(weights[:, None] * block["vector"], offsets) - centroids
    )
    landmarks = block["vector"] - centroid_error.repeat(counts, axis=0)
    vectors = rows["vector"]
    intra_dist, inter_dist = np.empty((2, len(vectors)))
    for chunk in iter_chunk_slices(len(vectors), len(landmarks)):
        means = np.add.reduceat(
            np.sqrt(squared_distances(vectors[chunk], landmarks)) * weights,
            offsets,
            axis=1,
        )
        is_own = rows["label"][chunk, None] == labels
        intra_dist[chunk] = np.where(
            is_own & (sizes > 1), means * sizes / (sizes - 1).clip(1), np.inf
        ).min(axis=1)
        inter_dist[chunk] = np.where(is_own, np.inf, means).min(axis=1)
    nearest_idx = nearest(vectors, centroids)
    distances = {
        "inside": intra_dist,
        "outside": inter_dist,
        "gap": ((vectors - centroids[nearest_idx]) ** 2).sum(axis=1),
    }
    return np.arange(len(vectors)), distances | {"nearest": labels[nearest_idx]}


def _compare_centroids(query: Batch, other: Batch) -> tuple[np.ndarray, dict]:
    """Compute the ``index_centroids`` columns for one cell. The ratio is infinite if two centroids coincide."""
    ratio, closest, bound = np.empty((3, len(query["id"])))
    for chunk in iter_chunk_slices(len(ratio), other["vector"].size):
        distances = np.linalg.norm(
            query["vector"][chunk, None] - other["vector"], axis=2
        )
        is_other = query["id"][chunk, None] != other["id"]
        scatter = query["extent"][chunk, None] + other["extent"]
        ratios = np.divide(
            scatter,
            distances,
            out=np.full(distances.shape, np.inf),
            where=distances > 0,
        )
        ratio[chunk], closest[chunk] = ratios.max(
            axis=1, where=is_other, initial=-np.inf
        ), distances.min(axis=1)
        bound[chunk] = (distances + other["extent"]).min(
            axis=1, where=is_other, initial=np.inf
        )
    return np.arange(len(ratio)), {"ratio": ratio, "closest": closest, "bound": bound}


def _is_finite(column: str) -> Column:
    return F.abs(column) < math.inf
