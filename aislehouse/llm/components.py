"""Connected components of a large graph as joins and grouped minimums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislehouse.sources.tables import write_table


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _linked_to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours, and the node itself, to the least node among them.

    With ``larger_only`` a node looks at all neighbours and moves the larger
    ones; without it, a node looks at the smaller ones and moves them.
    """
    seen = _both_ways(edges) if larger_only else edges.select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    )
    least = seen.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    joined = seen.join(least, "u")
    if larger_only:
        moved = joined.where("v > u").select("v", "least")
    else:
        moved = joined.select("v", "least").union(least.select("u", "least"))
    return moved.where("v != least").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """The least node that each node of ``edges`` (u, v) can reach: ``node``, ``component``.

    Alternates two steps that only shorten paths, until every node hangs on its
    component's least node. Nodes without an edge to another node are left out.
    """
    state = write_table(edges.where("u != v").select("u", "v").distinct(), "edges")
    mark = None
    while True:
        state = write_table(_linked_to_least(_linked_to_least(state, True), False), "edges")
        now = state.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    least = state.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return state.select(F.col("u").alias("node"), F.col("v").alias("component")).union(least)
