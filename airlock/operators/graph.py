"""Graph traversals as iterated DataFrame joins.

Both algorithms advance one hop per round with a join against the edge
list and stop when a round adds nothing.  Each round's result is
checkpointed (to the session's checkpoint folder), so lineage stays one
round deep however many rounds the graph needs, and a lost executor costs
one round, not the whole traversal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlock.session import work_dir


def shortest_hops(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int | None = None) -> DataFrame:
    """``(origin, destination, hops)``: least edges on a path, for every reachable pair.

    Breadth-first from all origins at once: round k joins the pairs first
    reached in round k - 1 with the edges and keeps pairs not reached before.
    A pair's origin never equals its destination.
    """
    work_dir(edges.sparkSession)
    e = edges.select(F.col(src).alias("_from"), F.col(dst).alias("_to")).where(F.col("_from") != F.col("_to")).distinct()
    e = e.checkpoint(eager=True)
    frontier = e.select(F.col("_from").alias("origin"), F.col("_to").alias("destination")).withColumn(
        "hops", F.lit(1)
    ).checkpoint(eager=True)
    reached = frontier
    hops = 1
    while not frontier.isEmpty() and (max_rounds is None or hops < max_rounds):
        hops += 1
        step = (
            frontier.join(e, frontier["destination"] == e["_from"])
            .select("origin", F.col("_to").alias("destination"))
            .where(F.col("origin") != F.col("destination"))
            .distinct()
            .join(reached.select("origin", "destination"), ["origin", "destination"], "left_anti")
            .withColumn("hops", F.lit(hops))
        ).checkpoint(eager=True)
        reached = reached.unionByName(step).checkpoint(eager=True)
        frontier = step
    return reached


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node", src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)``: the smallest node id of each node's undirected component.

    Every node starts labelled with itself; each round a node takes the
    smallest label among itself and its neighbours, then that label's own
    label, so that long paths shorten quickly, until no label changes.
    A node with no edge is its own component.
    """
    work_dir(nodes.sparkSession)
    links = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where(
        F.col("a") != F.col("b")
    ).distinct().checkpoint(eager=True)
    labels = nodes.select(F.col(node).alias("node")).distinct().withColumn("component", F.col("node")).checkpoint(eager=True)
    while True:
        offered = links.join(labels, links["a"] == labels["node"]).select(F.col("b").alias("node"), "component")
        updated = (
            labels.unionByName(offered).groupBy("node").agg(F.min("component").alias("component"))
            .join(labels.select("node"), "node", "left_semi")
        ).checkpoint(eager=True)
        beyond = updated.select(F.col("node").alias("component"), F.col("component").alias("_next"))
        updated = updated.join(beyond, "component").select("node", F.col("_next").alias("component")).checkpoint(eager=True)
        changed = updated.join(labels.withColumnRenamed("component", "_old"), "node").where(
            F.col("component") != F.col("_old")
        )
        labels = updated
        if changed.isEmpty():
            return labels
