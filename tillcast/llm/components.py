"""Distributed connected components for graphs that do not fit on one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.frames import skew_join, stage_and_count


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Find the connected components of a two-column edge list.

    Returns each `node` that can reach a smaller id, with the minimum reachable id as its `component_id`.

    Edges point from a node to a smaller parent. Each iteration attaches a node and its other parents to its minimum
    parent, then redirects those edges to that parent's own minimum parent. This combines a small-star and a
    large-star step (Kiveris et al., "Connected components in MapReduce and beyond", 2014). It never adds edges and
    shortens long chains geometrically. Neighbors are only aggregated with `min`, so the edges of a high-degree
    node are never collected in a single task.

    The input is read more than once, so persist it if it is expensive to compute.
    """
    node = F.col("node")
    parent = F.col("parent")
    min_parent = F.col("least")
    endpoints = F.greatest(*pairs_df.columns).alias("node"), F.least(
        *pairs_df.columns
    ).alias("parent")
    edges_df = pairs_df.select(*endpoints).where(node != parent)
    while True:
        min_parents_df = edges_df.groupBy("node").agg(F.min("parent").alias("least"))
        updated_df = skew_join(
            skew_join(edges_df, min_parents_df, ["node"]),
            min_parents_df.toDF("least", "above"),
            ["least"],
            "left",
        ).select(
            F.when(parent == min_parent, node).otherwise(parent).alias("node"),
            F.coalesce("above", "least").alias("parent"),
            ((parent != min_parent) | F.col("above").isNotNull()).alias("has_moved"),
        )
        edges_df, n_changed = stage_and_count(updated_df, F.col("has_moved"))
        if not n_changed:
            return edges_df.groupBy("node").agg(F.min("parent").alias("component_id"))
