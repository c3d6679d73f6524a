"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from carryrisk.operators.joins import null_safe_join
from carryrisk.workspace import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Compute ``(node, root)`` component assignments from ``(node, other)`` edges.

    The root is the smallest node in a component and has no row of its own. In each iteration a
    node hooks onto its smallest neighbour, shortcuts to that neighbour's parent, and moves its
    other edges to the parents of their endpoints (after Liu and Tarjan, 2019). Paths shrink
    geometrically, the edge count never grows, and a node's neighbours are only aggregated, never
    collected into a list.
    """
    node, other = col("node"), col("other")
    edges = materialize(input_edges.select("node", "other"))
    while True:
        edges = edges.filter(node != other).select(
            greatest(node, other).alias("node"), least(node, other).alias("other")
        )
        parents = edges.groupBy("node").agg(F.min("other").alias("parent"))
        with_parents = null_safe_join(edges, parents, ["node"])
        with_parents = null_safe_join(
            with_parents, parents.toDF("other", "next"), ["other"]
        )
        is_parent_edge = other == col("parent")
        edges = materialize(
            with_parents.groupBy(
                when(is_parent_edge, node).otherwise(col("parent")).alias("node"),
                coalesce("next", other).alias("other"),
            ).agg(bool_or(~is_parent_edge | col("next").isNotNull()).alias("moved"))
        )
        if not edges.filter("moved").count():
            return edges.select("node", other.alias("root"))
