"""Connected components of an edge list, computed with DataFrame joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, when

from martwright.runtime import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where ``root`` is the smallest node in its component.

    ``edges_df`` has two integer columns; self-loops and edges with a null endpoint are ignored. In each iteration every
    node takes its smallest neighbour as its parent, edges to a parent are shortcut to the grandparent, and all other
    edges move to the parents of their endpoints. Path lengths therefore halve per iteration (see Liu and Tarjan 2019).

    A high-degree node is never collected in one task: minima are partially aggregated before the shuffle, and joins are
    between materialized tables, so adaptive query execution can split skewed keys. Materializing each iteration also
    limits recomputation after an executor is lost.
    """
    src_col, dst_col = edges_df.columns
    edges = materialize(_orient_edges(edges_df, src_col, dst_col).distinct())
    while True:
        parents = materialize(edges.groupBy("high").agg(F.min("low").alias("parent")))
        is_parent_edge = col("low") == col("parent")
        updated_edges = (
            edges.join(parents, "high")
            .join(parents.toDF("low", "above_low"), "low", "left")
            .select(
                when(is_parent_edge, col("high")).otherwise(col("parent")).alias("one"),
                coalesce("above_low", "low").alias("other"),
                (~is_parent_edge | isnotnull("above_low")).alias("moved"),
            )
        )
        edges = materialize(
            _orient_edges(updated_edges, "one", "other", "moved").distinct()
        )
        if edges.where("moved").isEmpty():
            return edges.select(col("high").alias("node"), col("low").alias("root"))


def _orient_edges(
    edges: DataFrame, src_col: str, dst_col: str, *extra_cols: str
) -> DataFrame:
    endpoints = greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias(
        "low"
    )
    return edges.select(*endpoints, *extra_cols).where("high > low")
