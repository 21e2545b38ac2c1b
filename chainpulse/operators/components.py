"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainpulse.operators.sizing import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (columns ``a`` and ``b`` of one type) by component.

    Every round, each node joins the neighbour that comes first in an order
    drawn anew for the round, and links between joined nodes carry on; a
    constant share of the nodes goes each time, so the number of rounds grows
    with the logarithm of the largest component. Each round's result is a
    stored table, so a lost executor costs a task and not the rounds before.

    Returns ``node`` and ``component`` (one of its nodes), one row per node that
    has a link to another one. Repeated links and links from a node to itself
    change nothing; links with a null end are ignored.
    """
    def both_ways(edges: DataFrame) -> DataFrame:
        return edges.union(edges.select("b", "a")).toDF("a", "b").filter("a <> b").distinct()

    edges = materialize(both_ways(links.select("a", "b")))
    found, turn = None, 0
    while not edges.isEmpty():
        def order(node: str, turn: int = turn) -> F.Column:
            return F.xxhash64(F.col(node), F.lit(turn))

        first = edges.groupBy("a").agg(F.min_by("b", order("b")).alias("b"))
        joined = materialize(first.select(
            F.col("a").alias("node"),
            F.when(order("b") < order("a"), F.col("b")).otherwise(F.col("a")).alias("component")))
        found = joined if found is None else materialize(
            found.join(joined.toDF("component", "next"), "component", "left")
            .select("node", F.coalesce("next", "component").alias("component")))
        edges = materialize(
            edges.join(joined.toDF("a", "a_next"), "a").join(joined.toDF("b", "b_next"), "b")
            .select(F.col("a_next").alias("a"), F.col("b_next").alias("b")).filter("a <> b").distinct())
        turn += 1
    return edges.toDF("node", "component") if found is None else found
