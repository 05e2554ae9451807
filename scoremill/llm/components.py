"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from scoremill.llm.scratch import Scratch
from scoremill.llm.spread import salted_join


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return (node, component) rows for ``edges`` (node, parent), which must satisfy parent <= node.

    Each component is identified by its smallest node, which has no row of its own. The iteration count is logarithmic
    in the length of the longest path, the edge count never grows, and no step collects a node's adjacency list.
    """
    edges = scratch.table(
        edges.select("node", "parent").filter("parent < node").distinct()
    )
    while not _is_star_forest(edges):
        edges = scratch.table(_small_star(scratch.table(_large_star(edges))))
    return edges.withColumnRenamed("parent", "component")


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect the children of each node to that node's minimum parent."""
    lookup = _min_parents(edges).withColumnRenamed("node", "parent")
    return salted_join(edges, lookup, ["parent"], "node", "left").selectExpr(
        "node", "coalesce(lowest, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    with_min_parent = salted_join(edges, _min_parents(edges), ["node"], "parent")
    return with_min_parent.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(is_child) AND count(*) > 1 AS busy"))
        .filter("busy")
        .isEmpty()
    )
