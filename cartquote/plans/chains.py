"""Reachability along successor chains using pointer doubling.

Each node points a fixed number of hops ahead, and each iteration doubles that distance, so the
iteration count is logarithmic in the length of the longest chain. Unreached nodes with no
incoming pointer are unreachable and are pruned, so the table shrinks wherever chains merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartquote.functions.columns import union_all
from cartquote.plans.joins import build_lookup_table
from cartquote.plans.scratch import materialize


def find_reachable_nodes(edges: DataFrame) -> DataFrame:
    """Return each distinct ``node`` reachable from a start node, including the start nodes.

    ``edges`` has one row per ``node``, with a nullable ``successor`` and an ``is_start`` flag.
    The graph must be acyclic.
    """
    edges = materialize(
        edges.selectExpr("node", "successor AS jump", "is_start AS is_reached")
    )
    reached = [edges.where("is_reached").select("node")]
    pointers = edges.where("jump IS NOT NULL")
    while not (
        frontier := pointers.where("is_reached").selectExpr("jump AS node")
    ).isEmpty():
        reached.append(frontier)
        pointers = materialize(_double_pointers(pointers))
    return union_all(reached).distinct()


def _double_pointers(pointers: DataFrame) -> DataFrame:
    targets = build_lookup_table(pointers, ["jump"], is_hit="any(is_reached)").toDF(
        "node", "is_hit"
    )
    return (
        pointers.join(targets, "node", "left")
        .where("is_reached OR is_hit IS NOT NULL")
        .join(pointers.selectExpr("node AS jump", "jump AS further"), "jump")
        .selectExpr("node", "further AS jump", "is_reached OR is_hit AS is_reached")
    )
