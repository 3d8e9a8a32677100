"""Join-based connected components for graphs too large for a single machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagepanel.storage import staged


def connected_components(raw_edges_df: DataFrame) -> DataFrame:
    """Return (node, component) for each non-root node, labelled by its root: the minimum node id.

    ``raw_edges_df`` has two node id columns. Direction, duplicates, self-loops and nulls are ignored.

    In each iteration a node takes its smallest neighbour as its parent and relinks to its
    grandparent (pointer jumping), and all other edges move to the parents of their endpoints.
    Path lengths halve, so few iterations are needed. Adjacency lists are never collected, and each
    iteration is materialised to shared storage.
    """
    edges_df = _distinct_edges(
        raw_edges_df, *(raw_edges_df[name] for name in raw_edges_df.columns)
    )
    while True:
        parents_df = staged(_find_min_neighbours(edges_df))
        if not parents_df.filter(F.col("degree") > 1).count():
            return parents_df.select("node", F.col("parent").alias("component"))
        for endpoint in ("high", "low"):
            lookup_df = parents_df.select(
                F.col("node").alias(endpoint),
                F.col("parent").alias(f"above_{endpoint}"),
            )
            edges_df = edges_df.join(lookup_df, endpoint, "left")
        is_parent_edge = F.col("low") == F.col("above_high")
        high = F.when(is_parent_edge, F.col("high")).otherwise(F.col("above_high"))
        edges_df = _distinct_edges(edges_df, high, F.coalesce("above_low", "low"))


def with_component(
    df: DataFrame, node_column: str, components_df: DataFrame, output_column: str
) -> DataFrame:
    """Add each node's component id as ``output_column``, defaulting to the node's own id."""
    lookup_df = components_df.toDF(node_column, "reached")
    joined_df = df.join(lookup_df, node_column, "left")
    return joined_df.withColumn(output_column, F.coalesce("reached", node_column)).drop(
        "reached"
    )


def _distinct_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    return staged(df.filter(src != dst).select(*endpoints).distinct())


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    """Return the minimum neighbour and the degree of each node that has a smaller neighbour."""
    symmetric_edges_df = edges_df.toDF("node", "other").union(
        edges_df.select("low", "high")
    )
    nodes_df = symmetric_edges_df.groupBy("node").agg(
        F.min("other").alias("parent"), F.count("*").alias("degree")
    )
    return nodes_df.filter(F.col("parent") < F.col("node"))
