"""Connected components by hooking and shortcutting (Liu and Tarjan, 2019)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallystar.llm.tables import skew_safe_join, checkpoint_step


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with the minimum node of its ``component``.

    The minimum nodes themselves are omitted. In each iteration, a node's *parent* is the minimum of
    its smaller neighbours. The edge to the parent is redirected to the grandparent, and every other
    edge to the parents of its endpoints. The edge count therefore never grows, and each iteration
    halves the length of a chain. The loop converges when no node with a parent has any other edge.
    """
    while True:
        oriented_edges = checkpoint_step(_orient_edges(edges), "edges")
        endpoints = oriented_edges.selectExpr(
            "stack(2, node, neighbour, neighbour, NULL) AS (node, smaller)"
        )
        agg_exprs = F.min("smaller").alias("parent"), count("*").alias("count")
        nodes = checkpoint_step(endpoints.groupBy("node").agg(*agg_exprs), "nodes")
        parents = nodes.select("node", "parent").filter("parent IS NOT NULL")
        if nodes.filter("parent IS NOT NULL AND count > 1").isEmpty():
            return parents.withColumnRenamed("parent", "component")

        neighbours = nodes.withColumnRenamed("node", "neighbour")
        edges = skew_safe_join(oriented_edges, parents, "node", sizes=nodes)
        edges = skew_safe_join(
            edges, parents.toDF("neighbour", "onward"), "neighbour", "left", neighbours
        )
        edges = edges.selectExpr(
            "IF(parent = neighbour, node, parent)", "nvl(onward, neighbour)"
        )


def _orient_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.toDF("one", "other").filter("one != other")
    endpoint_exprs = "greatest(one, other) AS node", "least(one, other) AS neighbour"
    return without_self_loops.selectExpr(*endpoint_exprs).distinct()
