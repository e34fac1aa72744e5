"""Find the roots of a forest by pointer jumping. The number of joins is logarithmic in the maximum depth."""

from pyspark.sql import DataFrame

from martwright.runtime import materialize


def find_roots(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for each (node, parent) edge. Edges must be acyclic, with one parent per node.

    Each iteration joins materialised tables, so adaptive execution can split skewed partitions when many nodes share
    an ancestor.
    """
    edges = materialize(edges.toDF("node", "root"))
    while True:
        next_edges = edges.join(edges.toDF("root", "further"), "root", "left")
        next_edges = materialize(
            next_edges.selectExpr(
                "node",
                "coalesce(further, root) AS root",
                "further IS NOT NULL AS moved",
            )
        )
        edges = next_edges.drop("moved")
        if next_edges.where("moved").isEmpty():
            return edges
