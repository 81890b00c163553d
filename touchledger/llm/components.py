"""Distributed connected components for graphs too large to fit on a single machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.llm.documents import broadcast_if_small
from touchledger.sources.sinks import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `edges` has the endpoint columns `node` and `other`, both small numeric keys. In each iteration,
    every node takes its smallest neighbour as its parent. The edge to the parent is redirected to
    the grandparent (pointer jumping), and every other edge is moved to its endpoints' parents. The
    edge count never grows, and path lengths halve with each iteration.
    """
    edges = _normalize_edges(edges, F.col("node"), F.col("other"), F.lit(True))
    while not edges.where("moved").isEmpty():
        min_neighbours = edges.groupBy("node").agg(F.min("other").alias("parent"))
        parents = broadcast_if_small(stage(min_neighbours, "parents"))
        edges_with_parents = edges.join(
            parents.toDF("other", "beyond"), "other", "left"
        ).join(parents, "node")
        is_parent_edge = F.col("other") == F.col("parent")
        edges = _normalize_edges(
            edges_with_parents,
            F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent")),
            F.coalesce("beyond", "other"),
            ~is_parent_edge | F.col("beyond").isNotNull(),
        )
    return edges.select("node", F.col("other").alias("root"))


def _normalize_edges(
    df: DataFrame, src: Column, dst: Column, moved: Column
) -> DataFrame:
    """Materialise deduplicated edges directed from larger to smaller node, dropping self-loops."""
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("other")
    edges = df.where(src != dst).select(*endpoints, moved.alias("moved"))
    return stage(
        edges.groupBy("node", "other").agg(F.max("moved").alias("moved")), "links"
    )
