"""k-NN graphs for high-dimensional vectors: exact where a pivot tree prunes well, otherwise approximated with a forest.

With many independent dimensions the triangle inequality prunes almost nothing, so an exact search compares all pairs.
However, nearby vectors are still far more likely to share a leaf than distant ones. Each tree in the forest samples its
own pivots and compares only vectors in the same leaf, at a cost linear in the row count (Dasgupta and Sinha, 2015).
Trees are added until the target recall is reached on a sample whose exact neighbours are known.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from martwright.operators.ordered import top_k
from martwright.operators.passes import to_batch
from martwright.operators.pivots import PivotTree, find_nearest_members
from martwright.operators.reshape import union_all
from martwright.operators.sampling import uniform
from martwright.runtime import (
    repartition_for_compute,
    repartition_if_small,
    materialize,
)

# Approximate sample size for measuring recall, which gives an estimate accurate to about 0.01.
RECALL_SAMPLE_ROWS = 500

INITIAL_TREES = 8

# Shuffling a high-dimensional vector costs as much as a few thousand distance computations, so leaves are large.
LEAF_SIZE = 16_384

# Approximate per-row cost of building a tree and searching its leaves, measured in cell visits.
_VISITS_PER_TREE = 2


def build_knn_graph(
    rows: DataFrame, k: int, recall: float = 1.0, cell_size: int = LEAF_SIZE
) -> DataFrame:
    """Return ``id``, ``neighbor``, ``distance`` and rank (``place``) for each row's ``k`` nearest rows, including itself.

    ``rows`` must be a materialised table with a unique ``id`` and a ``vector``. A ``recall`` below 1 allows an
    approximate search that reaches that recall on a sample, excluding self-matches. Exact search is still used when it
    is cheaper.
    """
    tree = PivotTree.of(rows, cell_size)
    if recall < 1 and tree.count_cells() >= _VISITS_PER_TREE * INITIAL_TREES:
        sample = materialize(
            rows.where(uniform("id") * rows.count() < RECALL_SAMPLE_ROWS)
        )
        exact_radii = (
            tree.nearest(sample, k).groupBy("id").agg(F.max("distance").alias("reach"))
        )
        probes = materialize(
            sample.join(exact_radii, "id").withColumn("slope", lit(0.0))
        )
        visits_per_row = tree.cells_within(probes).count() / probes.count()
        graph = _build_graph_from_forest(
            rows, k, probes, recall, visits_per_row / _VISITS_PER_TREE, cell_size
        )
        if graph is not None:
            return graph
    return tree.nearest(repartition_if_small(rows), k)


def leaf_neighbors(
    rows: DataFrame, k: int, tree_ids: range, cell_size: int
) -> DataFrame:
    """Return ``id``, ``neighbor`` and ``distance`` for each row's ``k`` nearest neighbours within its leaf of each tree."""

    def search_leaf(leaf: pa.Table) -> pa.Table:
        members = to_batch(leaf)
        neighbors, distances = find_nearest_members(members["vector"], members, k)
        ids = members["id"].repeat(neighbors.shape[1])
        return pa.table(
            {"id": ids, "neighbor": neighbors.ravel(), "distance": distances.ravel()}
        )

    schema = rows.selectExpr(
        "id", "id AS neighbor", "0D AS distance"
    ).schema.toNullable()
    forest = PivotTree.of(repartition_if_small(rows), cell_size, tree_ids)
    return (
        repartition_for_compute(forest.members, "cell")
        .groupBy("cell")
        .applyInArrow(search_leaf, schema)
    )


def _build_graph_from_forest(
    rows: DataFrame,
    k: int,
    probes: DataFrame,
    recall: float,
    max_trees: float,
    cell_size: int,
) -> DataFrame | None:
    """Add trees until the graph reaches ``recall``. Return ``None`` if a round needs more than ``max_trees`` new trees."""
    previous_graphs = []
    tree_ids = range(INITIAL_TREES)
    expected_pairs = max(k - 1, 1) * probes.count()
    while len(tree_ids) <= max_trees:
        pairs = union_all(
            [*previous_graphs, leaf_neighbors(rows, k, tree_ids, cell_size)]
        ).repartition("id")
        distinct_pairs = pairs.groupBy("id", "neighbor").agg(
            F.min("distance").alias("distance")
        )
        graph = materialize(
            top_k(distinct_pairs, ["id"], ["distance", "neighbor"], k, "place")
        )
        measured_recall = (
            graph.join(probes, "id").where("place > 1 AND distance <= reach").count()
            / expected_pairs
        )
        if measured_recall >= recall:
            return graph
        # Trees miss a neighbour independently. Farther neighbours are missed more often, hence the 10% margin.
        growth_factor = (
            1.1 * math.log(1 - recall) / math.log(1 - max(measured_recall, 0.01))
        )
        previous_graphs = [graph.drop("place")]
        tree_ids = range(tree_ids.stop, math.ceil(growth_factor * tree_ids.stop))
    return None
