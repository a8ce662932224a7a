"""Connected components of a document graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    when,
)

from tillroll.operators.lookups import as_lookup
from tillroll.sources.workspace import checkpoint_and_measure


def _orient_edge(src, dst) -> list:
    return [greatest(src, dst).alias("node"), least(src, dst).alias("root")]


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column integer edge list to ``root``, its component's minimum.

    Root nodes are omitted from the result. Each iteration makes a node's smallest neighbour its
    parent, connects the node to its grandparent, and moves its other edges to the parents of both
    endpoints (Liu and Tarjan, 2019). This uses only aggregations and joins, so no task has to
    collect a node's full adjacency list.
    """
    node = col("node")
    root = col("root")
    parent = col("parent")
    edges = edge_list.select(*_orient_edge(*edge_list.columns)).filter(node != root)
    while True:
        parents = as_lookup(edges.groupBy("node").agg(F.min("root").alias("parent")))
        root_parents = parents.select(node.alias("root"), parent.alias("beyond"))
        src = when(root == parent, node).otherwise(parent)
        dst = coalesce("beyond", root)
        changed = (root != parent) | col("beyond").isNotNull()
        next_edges, metrics = checkpoint_and_measure(
            edges.join(parents, "node")
            .join(root_parents, "root", "left")
            .groupBy(*_orient_edge(src, dst))
            .agg(bool_or(changed).alias("moved")),
            moved=count_if("moved"),
        )
        edges = next_edges.filter(node != root).drop("moved")
        if not metrics["moved"]:
            return edges
