"""Compute connected components of an edge list without collecting it to the driver."""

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
    xxhash64,
)

from spindlewatch.llm.frames import checkpoint, checkpoint_with_total
from spindlewatch.operators.joins import lookup_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite ``edges`` (``node`` to a smaller ``parent``) until every component is a star graph.

    Returns one row per non-root node, with the component's smallest node as its parent. Each
    iteration hooks a node's other parents to its minimum parent and points the node at its
    grandparent (pointer jumping). This halves each path, so iterations are O(log path length).
    """
    node = col("node")
    parent = col("parent")
    min_parent = col("best")
    edges = checkpoint(edges.where(parent < node).distinct())
    n_changed = True
    while n_changed:
        min_parents = edges.groupBy("node").agg(F.min("parent").alias("best"))
        grandparents = min_parents.select(
            node.alias("parent"), min_parent.alias("grandparent")
        )
        src = when(parent == min_parent, node).otherwise(min_parent)
        dst = coalesce("grandparent", "parent")
        updated_edges = (
            lookup_join(edges, grandparents, "parent", xxhash64("node"), "left")
            .join(min_parents, "node")
            .where(src != dst)
            .groupBy(greatest(src, dst).alias("node"), least(src, dst).alias("target"))
            .agg(bool_or((parent != min_parent) | (parent != dst)).alias("moved"))
        )
        edges, n_changed = checkpoint_with_total(updated_edges, count_if("moved"))
        edges = edges.select(node, col("target").alias("parent"))
    return edges
