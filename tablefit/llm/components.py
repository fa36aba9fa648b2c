"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefit.llm.corpus import checkpoint_and_cleanup


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges (`a`, `b`) with its component's minimum node as `root`.

    In each iteration, a node takes the minimum of itself and its neighbours as its parent. Edges
    to a parent are redirected to the grandparent, and all other edges to their endpoints' parents
    (Liu and Tarjan, 2019), until every component is a star. A path graph converges in a logarithmic
    number of iterations. Neighbours are only aggregated or joined to a checkpointed table, so Spark
    can handle skew from high-degree nodes.
    """
    edges = checkpoint_and_cleanup(_normalize_edges(input_edges))
    while True:
        nodes = checkpoint_and_cleanup(_assign_parents(edges))
        if nodes.filter(~F.col("is_settled")).count() == 0:
            return nodes.select("node", F.col("parent").alias("root"))
        high_parents, low_parents = (
            nodes.select(
                F.col("node").alias(endpoint),
                F.col("parent").alias(f"{endpoint}_parent"),
            )
            for endpoint in ("high", "low")
        )
        is_parent_edge = F.col("low") == F.col("high_parent")
        next_edges = edges.join(high_parents, "high").join(low_parents, "low")
        next_edges = next_edges.select(
            F.when(is_parent_edge, F.col("high"))
            .otherwise(F.col("high_parent"))
            .alias("a"),
            F.col("low_parent").alias("b"),
        )
        edges = checkpoint_and_cleanup(_normalize_edges(next_edges))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _assign_parents(edges: DataFrame) -> DataFrame:
    """Return each node's parent and whether the node is the centre or a leaf of a star."""
    node = F.explode(F.array("high", "low")).alias("node")
    is_settled = (F.min("low") == F.col("node")) | (F.count("*") == 1)
    return (
        edges.select(node, "low")
        .groupBy("node")
        .agg(F.min("low").alias("parent"), is_settled.alias("is_settled"))
    )
