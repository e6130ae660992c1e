"""Walks over edge tables, by repeated joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sink import stored


def fewest_steps(starts: DataFrame, edges: DataFrame) -> DataFrame:
    """The fewest edges from each origin to every node it can reach.

    ``starts`` has (origin, node), the nodes each origin begins at; ``edges``
    has (a, b).  Returns (origin, node, steps), steps from 1 on.  A start is
    reached only if some walk leads back to it.  Each round follows one more
    edge from the nodes that the last round reached first, and the walk ends
    when a round reaches none, so there are as many rounds as the longest of
    the shortest walks has edges.
    """
    edges = stored(edges.select("a", "b").distinct(), "edges")
    follow = lambda front: (front.join(edges, F.col("node") == F.col("a"))
                            .select("origin", F.col("b").alias("node")).distinct())
    rounds = [stored(follow(starts).withColumn("steps", F.lit(1)), "reached")]
    while not rounds[-1].isEmpty():
        known = reduce(DataFrame.union, rounds).select("origin", "node")
        new = follow(rounds[-1]).join(known, ["origin", "node"], "left_anti")
        rounds.append(stored(new.withColumn("steps", F.lit(len(rounds) + 1)), "reached"))
    return reduce(DataFrame.union, rounds)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest node reachable.

    Each step takes the smallest label among a node's neighbours and then
    follows the label's own label, so the number of steps grows with the
    logarithm of a component's width.  Labels stay in Spark; only whether any
    label changed reaches the driver.  Returns (node, component), one row
    per node that has an edge.  No edges give no rows.
    """
    both = stored(
        edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct(),
        "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("b"), F.col("node")).alias("component"))
    while True:
        labels = stored(labels, "labels")
        near = (both.join(labels, F.col("a") == F.col("node"))
                .select(F.col("b").alias("node"), "component", F.lit(None).cast("long").alias("own")))
        lowest = (near.union(labels.select("node", "component", F.col("component").alias("own")))
                  .groupBy("node").agg(F.min("component").alias("component"), F.min("own").alias("own")))
        ahead = lowest.select(F.col("node").alias("component"), F.col("component").alias("next"))
        moved = stored(lowest.join(ahead, "component").select("node", F.col("next").alias("component"), "own"),
                       "labels")
        labels = moved.select("node", "component")
        if moved.where("component <> own").isEmpty():
            return labels
