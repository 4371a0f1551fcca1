"""Connected components of a graph given as links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrules.llm.words import settled


def _towards_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node (the larger ones, or the smaller ones and itself) to its smallest.

    The smallest neighbour is an aggregate and the join can be split, so a node with very many
    links never has to fit into one task.
    """
    if larger_only:
        edges = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select(F.col("a").alias("node"), F.least("a", "least").alias("least"))
    linked = edges.join(least, edges["a"] == least["node"])
    if larger_only:
        moved = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = linked.select(F.col("b").alias("a"), F.col("least").alias("b")) \
            .unionAll(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it can reach) for every node of ``links`` (``a``, ``b``).

    Nodes are of any type with an order. Links may repeat, point either way or join a node to
    itself; links holding a null are left out. Each round is stored, so a lost executor costs one round.
    """
    links = links.where("a is not null and b is not null and a != b")
    edges = settled(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        edges = settled(_towards_smallest(_towards_smallest(edges, True), False))
        # Stars are reached when a round changes nothing: no link moved, none appeared.
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.unionAll(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
