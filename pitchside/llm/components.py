"""Connected components of a graph given as an edge table.

Every node hooks onto its smallest neighbour, the resulting trees are flattened by pointer doubling and each tree
becomes one node of a smaller graph, until no edge is left. The number of nodes at least halves in each round.
All steps are joins and ``min`` aggregations; a node with very many edges is pre-aggregated or split by AQE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.store import Workspace


def _follow(left: DataFrame, column: str, pointers: DataFrame) -> DataFrame:
    """Replace ``column`` by what it points to; nodes without a pointer stay."""
    target = pointers.select(F.col("node").alias("_node"), F.col("label").alias("_label"))
    joined = left.join(target, F.col(column) == F.col("_node"), "left")
    return joined.withColumn(column, F.coalesce("_label", column)).select(*left.columns)


def components(space: Workspace, edges: DataFrame) -> DataFrame:
    """``node, label`` for each node of the edges ``a, b`` (longs): the smallest node it can reach."""
    edges = space.saved(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    labels = None
    while not edges.isEmpty():
        # Only the larger end needs a pointer: the smaller end of every edge of a local minimum stays a root.
        pointers = space.saved(edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("label")))
        while True:
            jumped = space.saved(_follow(pointers, "label", pointers))
            settled = jumped.join(pointers, ["node", "label"], "left_anti").isEmpty()
            pointers = jumped
            if settled:
                break
        if labels is None:
            labels = pointers
        else:
            known = labels.select("node")
            labels = space.saved(
                _follow(labels, "label", pointers).unionByName(pointers.join(known, "node", "left_anti"))
            )
        edges = _follow(_follow(edges, "a", pointers), "b", pointers).where("a <> b")
        edges = space.saved(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
    return labels
