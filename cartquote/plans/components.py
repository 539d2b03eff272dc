"""Connected components using aggregations and joins.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The iteration count grows with the logarithm of a
component's size, not with its diameter, and the edge count never grows. Only a node's minimum
neighbour is needed, so the neighbours of high-degree nodes are pre-aggregated, never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartquote.functions.columns import named_columns
from cartquote.plans.joins import build_lookup_table
from cartquote.plans.scratch import materialize


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its component's minimum ID, ``root``.

    Root nodes have no row of their own.
    """
    edges = materialize(_normalize_edges(raw_edges.toDF("a", "b")))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _normalize_edges(raw_edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient ``(a, b)`` edges from ``high`` to ``low``, and deduplicate."""
    edges = raw_edges.where("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    return edges.distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = build_lookup_table(edges, ["high"], lowest="min(low)").toDF(
        "low", "lowest"
    )
    return edges.join(min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = build_lookup_table(edges, ["high"], b="min(low)")
    return _normalize_edges(
        edges.join(min_neighbours, "high").selectExpr(
            "IF(low = b, high, low) AS a", "b"
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(*named_columns(neighbours="count(*)", lowest="min(neighbour)"))
        .where("neighbours > 1 AND lowest < node")
        .isEmpty()
    )
