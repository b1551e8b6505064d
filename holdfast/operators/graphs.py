"""Distributed connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.materialize import checkpointed
from holdfast.operators.relational import splittable_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite edges (``high`` to a smaller ``low``) to point to their component's minimum node.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and each pass halves a chain's length.
    """
    edges = checkpointed(edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpointed(_small_star(checkpointed(_large_star(edges))))
    return edges


def _smallest_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(join_key)).agg(
        F.expr("min(low) AS smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = splittable_join(edges, _smallest_neighbours(edges, "low"), ["low"], "left")
    return joined.selectExpr("high", "coalesce(smallest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = splittable_join(edges, _smallest_neighbours(edges, "high"), ["high"])
    return joined.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple outgoing edges, or both incoming and outgoing edges."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, outgoing)")
    degrees = endpoints.groupBy("node").agg(
        F.expr("max(outgoing) = 1 AND count(*) > 1 AS unsettled")
    )
    return degrees.where("unsettled").isEmpty()
