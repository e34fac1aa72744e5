"""A distributed metric index for vectors: a pivot tree stored in DataFrames (based on Brin's GNAT, 1995).

An oversized cell is split by sampling some members as pivots and assigning each member to its nearest pivot's child.
Queries prune children with the triangle inequality, using the child's radius or the bisecting hyperplane between its
pivot and the pivot nearest to the query. There is no all-pairs comparison of either cells or vectors.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from martwright.operators.blocks import BlockedTable, BlockComparator
from martwright.operators.clustering.points import (
    build_distance_factors,
    iter_chunk_slices,
    squared_distances,
)
from martwright.operators.ordered import top_k
from martwright.operators.passes import Batch, to_list_array
from martwright.operators.sampling import SEED, uniform
from martwright.runtime import materialize

CELL_SIZE = 2048
MAX_PIVOTS = 32

# Tolerance for floating-point error when comparing squared distances, relative to the largest one.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class PivotTree:
    """A pivot tree. ``members`` holds the indexed rows with their leaf ``cell``; ``levels`` the children per depth."""

    members: DataFrame
    levels: Sequence[BlockedTable]

    @classmethod
    def of(
        cls, rows: DataFrame, cell_size: int = CELL_SIZE, roots: Sequence[int] = (0,)
    ) -> "PivotTree":
        """Index rows with a unique ``id``, a ``vector`` and, optionally, an ``extent`` (see ``cells_within``).

        No leaf has more than ``cell_size`` members, as duplicate vectors are spread across identical pivots. An
        independent tree over all rows is built for each of the ``roots``, and searches start from root 0.
        """
        extent = col("extent") if "extent" in rows.columns else lit(0.0)
        rows, levels = materialize(rows), []
        members = rows.withColumn("cell", explode(lit(list(roots)).cast("array<long>")))
        cell_counts = members.groupBy("cell").count()
        while not cell_counts.where(col("count") > cell_size).isEmpty():
            pivots = _sample_pivots(rows, members, cell_counts, cell_size)
            with_tiebreaker = members.withColumn(
                "draw", uniform(struct("cell", "id"), -SEED)
            )
            members = materialize(
                BlockedTable(pivots).meet(
                    with_tiebreaker,
                    _assign_to_nearest_pivot,
                    rows.columns,
                    "cell long, radius double",
                )
            )
            cell_stats = (
                F.max("radius").alias("radius"),
                F.max(extent).alias("extent"),
                count("*").alias("count"),
            )
            children = materialize(
                pivots.join(
                    members.groupBy(col("cell").alias("child")).agg(*cell_stats),
                    "child",
                )
            )
            members = members.drop("radius")
            cell_counts = children.selectExpr("child AS cell", "count")
            levels.append(BlockedTable(children))
        return cls(members, levels)

    def count_cells(self) -> int:
        """Return the number of leaf cells."""
        return self.levels[-1].table.count() if self.levels else 1

    def home_cells(self, queries: DataFrame, least: int) -> DataFrame:
        """Route each ``vector`` via its nearest pivots to a leaf ``cell``, avoiding cells under ``least`` members."""
        routed = queries.withColumn("cell", lit(0).cast("long"))
        for level in self.levels:
            routed = level.meet(
                routed,
                partial(_assign_to_home_cell, least),
                queries.columns,
                "cell long",
            )
        return routed

    def cells_within(self, queries: DataFrame) -> DataFrame:
        """Return a row per query and ``cell`` that may contain a member within distance ``reach + slope * extent``.

        ``gap`` is a lower bound on the distance from the query's ``vector`` to any member of the cell.
        """
        routed = queries.withColumns({"cell": lit(0).cast("long"), "gap": lit(0.0)})
        for level in self.levels:
            routed = level.meet(
                routed,
                _find_children_within_radius,
                queries.columns,
                "cell long, gap double",
            )
        return routed

    def search(
        self,
        queries: DataFrame,
        least: int,
        comparator: BlockComparator,
        result_schema: str,
        radius: Column,
        slope: Column,
    ) -> DataFrame:
        """Compare each query with its candidate cells and return ``id``, ``cell`` and the ``result_schema`` columns.

        A query is first compared with its home cell. ``radius`` and ``slope`` are evaluated on the query's columns and
        that result, and select the other cells that could improve on it. A null ``radius`` skips all other cells.
        """
        cells = BlockedTable(self.members)
        home_results = cells.meet(
            self.home_cells(queries, least),
            comparator,
            [*queries.columns, "cell"],
            result_schema,
        )
        result_columns = ["id", *home_results.columns[len(queries.columns) :]]
        if not self.levels:
            return home_results.select(*result_columns)
        home_results = materialize(home_results)
        search_bounds = (
            col("cell").alias("home"),
            radius.alias("reach"),
            slope.alias("slope"),
        )
        probes = home_results.select(*queries.columns, *search_bounds).where(
            "reach IS NOT NULL"
        )
        other_cells = self.cells_within(probes).where("cell != home")
        return home_results.select(*result_columns).union(
            cells.meet(other_cells, comparator, ["id", "cell"], result_schema)
        )

    def nearest(self, queries: DataFrame, k: int) -> DataFrame:
        """Return ``id``, ``neighbor``, ``distance`` and rank (``place``) for each query's ``k`` nearest neighbors.

        The search is exact, but ties between equidistant members are broken arbitrarily.
        """

        def find_neighbors(rows: Batch, members: Batch) -> tuple[np.ndarray, dict]:
            neighbors, distances = map(
                to_list_array, find_nearest_members(rows["vector"], members, k)
            )
            return np.arange(len(neighbors)), {
                "neighbors": neighbors,
                "distances": distances,
            }

        schema = f"neighbors array<{dict(self.members.dtypes)['id']}>, distances array<double>"
        kth_distance = coalesce(get("distances", k - 1), lit(np.inf))
        pairs = (
            self.search(
                queries.select("id", "vector"),
                k,
                find_neighbors,
                schema,
                when(kth_distance > 0, kth_distance),
                lit(0.0),
            )
            .select("id", posexplode(arrays_zip("neighbors", "distances")))
            .selectExpr(
                "id",
                "col.neighbors AS neighbor",
                "col.distances AS distance",
                "pos + 1 AS place",
            )
        )
        return (
            top_k(pairs, ["id"], ["distance", "neighbor"], k, "place")
            if self.levels
            else pairs
        )

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the nearest ``neighbor`` of each row's ``vector``. A single-cell tree needs no join."""
        if self.levels:
            return rows.join(self.nearest(rows, 1).select("id", "neighbor"), "id")

        def find_neighbor(batch: Batch, members: Batch) -> tuple[np.ndarray, dict]:
            neighbors, _ = find_nearest_members(batch["vector"], members, 1)
            return np.arange(len(neighbors)), {"neighbor": neighbors[:, 0]}

        schema = f"neighbor {dict(self.members.dtypes)['id']}"
        return BlockedTable(self.members).meet(
            self.home_cells(rows, 1), find_neighbor, rows.columns, schema
        )


def find_nearest_members(
    queries: np.ndarray, members: Batch, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and distances of each query's ``k`` nearest members, or of all members if there are fewer."""
    order = np.argsort(members["id"])
    ids = members["id"][order]
    vectors = members["vector"][order]
    nearest_indices = []
    query_factors, member_factors = build_distance_factors(
        queries - vectors[0], vectors - vectors[0]
    )
    for chunk in iter_chunk_slices(len(queries), min(len(ids), CELL_SIZE)):
        sq_distances = query_factors[chunk] @ member_factors.T
        if k == 1:
            nearest_indices.append(sq_distances.argmin(axis=1, keepdims=True))
        else:
            nearest_indices.append(
                np.argpartition(sq_distances, min(k, len(ids)) - 1, axis=1)[
                    :, :k
                ].copy()
            )
    nearest_indices = np.sort(np.concatenate(nearest_indices), axis=1)
    distances = np.linalg.norm(queries[:, None] - vectors[nearest_indices], axis=2)
    distance_order = np.argsort(distances, axis=1, kind="stable")
    return np.take_along_axis(
        ids[nearest_indices], distance_order, 1
    ), np.take_along_axis(distances, distance_order, 1)


def _sample_pivots(
    rows: DataFrame, members: DataFrame, cell_counts: DataFrame, cell_size: int
) -> DataFrame:
    """Sample enough pivots to leave children a quarter full. A cell within the size limit gets one and is not split."""
    num_pivots = when(
        col("count") > cell_size, ceil(4 * col("count") / cell_size)
    ).otherwise(1)
    random_order = [uniform(struct("cell", "id")), "id"]
    candidates = top_k(
        members.select("cell", "id"), ["cell"], random_order, MAX_PIVOTS, "turn"
    )
    pivots = (
        candidates.join(cell_counts, "cell")
        .where(col("turn") <= num_pivots)
        .join(rows.select("id", "vector"), "id")
    )
    return materialize(
        pivots.select("cell", xxhash64("cell", "turn").alias("child"), "vector")
    )


def _compute_pivot_distances(
    rows: Batch, pivots: Batch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the squared distance from each row to each pivot, and each row's rounding error tolerance."""
    origin = pivots["vector"][pivots["child"].argmin()]
    sq_distances = squared_distances(rows["vector"] - origin, pivots["vector"] - origin)
    return sq_distances, _ROUNDING_TOLERANCE * sq_distances.max(axis=1, keepdims=True)


def _assign_to_nearest_pivot(rows: Batch, pivots: Batch) -> tuple[np.ndarray, dict]:
    order = np.argsort(pivots["child"])
    sq_distances, tolerance = _compute_pivot_distances(rows, pivots)
    cumulative_ties = np.cumsum(
        sq_distances[:, order] <= sq_distances.min(axis=1, keepdims=True) + tolerance,
        axis=1,
    )
    pivot_indices = order[
        (cumulative_ties > rows["draw"][:, None] * cumulative_ties[:, -1:]).argmax(
            axis=1
        )
    ]
    radii = np.linalg.norm(rows["vector"] - pivots["vector"][pivot_indices], axis=1)
    return np.arange(len(pivot_indices)), {
        "cell": pivots["child"][pivot_indices],
        "radius": radii,
    }


def _assign_to_home_cell(
    least: int, rows: Batch, children: Batch
) -> tuple[np.ndarray, dict]:
    has_enough_members = children["count"] >= min(least, children["count"].max())
    child_indices = np.where(
        has_enough_members, _compute_pivot_distances(rows, children)[0], np.inf
    ).argmin(axis=1)
    return np.arange(len(child_indices)), {"cell": children["child"][child_indices]}


def _find_children_within_radius(
    rows: Batch, children: Batch
) -> tuple[np.ndarray, dict]:
    sq_distances, tolerance = _compute_pivot_distances(rows, children)
    tolerance = 4 * tolerance + _ROUNDING_TOLERANCE * children["radius"] ** 2
    pivot_separation = np.linalg.norm(
        children["vector"][:, None] - children["vector"], axis=2
    )[sq_distances.argmin(axis=1)]
    sq_margin = sq_distances - sq_distances.min(axis=1, keepdims=True) - tolerance
    hyperplane_bound = np.divide(
        sq_margin,
        2 * pivot_separation,
        out=np.zeros_like(sq_margin),
        where=pivot_separation > 0,
    )
    ball_bound = np.sqrt((sq_distances - tolerance).clip(0)) - children["radius"]
    lower_bounds = np.maximum(
        np.maximum(hyperplane_bound, ball_bound), rows["gap"][:, None]
    )
    row_indices, child_indices = np.nonzero(
        lower_bounds
        <= rows["reach"][:, None] + np.outer(rows["slope"], children["extent"])
    )
    return row_indices, {
        "cell": children["child"][child_indices],
        "gap": lower_bounds[row_indices, child_indices],
    }
