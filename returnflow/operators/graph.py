"""Connected components of an undirected graph held as an edge DataFrame.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014).  Every round is
a grouped minimum plus a join on the node id, so no node's neighbourhood is
ever collected into one task, and the number of rounds grows with the log of
the graph size rather than with its diameter.  Lineage is cut after each
round by writing the edge list to the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnflow.session import materialize


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    d = _both_ways(edges)
    mins = d.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    return (d.join(mins, "a").where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.col("m").alias("b"))
            .where(F.col("a") != F.col("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    d = _both_ways(edges).where(F.col("b") <= F.col("a"))
    mins = d.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    spokes = d.join(mins, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    centres = mins.select("a", F.col("m").alias("b"))
    return (spokes.unionByName(centres).where(F.col("a") != F.col("b")).distinct())


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Map every node to the smallest node of its component.

    ``nodes`` has one column ``id``; ``edges`` has columns ``a`` and ``b`` of
    the same type.  Returns ``(id, component)``.
    """
    current = (edges.select("a", "b").where(F.col("a") != F.col("b"))
               .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
               .distinct().transform(materialize))
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(current)).transform(materialize)
        # Both edge lists are distinct sets: equal sizes plus containment means equal.
        same = nxt.count() == current.count() and nxt.exceptAll(current).isEmpty()
        current = nxt
        if same:
            break
    else:
        raise RuntimeError(f"the components did not settle in {max_rounds} rounds")
    # The rounds leave stars: every non-centre node points at its centre.
    roots = _both_ways(current).groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("component"))
    return (nodes.select("id").distinct()
            .join(roots.withColumnRenamed("a", "id"), "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))
