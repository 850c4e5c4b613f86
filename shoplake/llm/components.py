"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import join_spread, stored


def _hang_on_smallest(edges: DataFrame, all_neighbours: bool) -> DataFrame:
    """Link every node's neighbours to the smallest node around it instead of to the node itself.

    With ``all_neighbours`` the larger neighbours move, otherwise the smaller ones and the node.
    A node with very many links does not bring them to one task.
    """
    around = edges.union(edges.select("b", "a")) if all_neighbours else edges
    smallest = around.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"), F.count(F.lit(1)).alias("held"))
    near = join_spread(around, stored(smallest, "components-smallest"), "a", "held")
    if all_neighbours:
        moved = near.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = near.select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("e"))
        moved = moved.select("e.a", F.col("e.low").alias("b"))
    return stored(moved.where("a != b").distinct(), "components")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (``a``, ``b``) but the smallest of each component.

    ``component`` is the smallest node that can be reached. The two steps above alternate
    until every component is a star around its smallest node, after a number of turns that
    grows with the logarithm of the graph's size. Each step is stored, so that a lost
    executor repeats that step only.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, last = stored(edges, "components"), None
    while True:
        seen = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == last or not seen[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        last = seen
        edges = _hang_on_smallest(_hang_on_smallest(edges, True), False)
