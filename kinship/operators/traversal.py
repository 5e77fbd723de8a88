"""Iterative graph traversal: connected components and hop distances.

Both are loops of joins and aggregations over the two-way friendship edges,
driven by one small emptiness check per round. Lineage is cut every round
by writing the round's table into the cluster's shared folder
(``spark.checkpoint.dir``), so a lost executor costs one round, not the
whole history, and plans stay small.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinship.session import discard, stage


def component_roots(edges: DataFrame) -> DataFrame:
    """``node, root``: the smallest node reachable from every node of ``edges`` that is not itself a root.

    ``edges`` has two columns of numbers, in either direction and with repeats.
    Each round hangs every node's larger neighbours, then its smaller ones,
    under the smallest neighbour (large-star and small-star). A chain of n
    nodes is flat after about log n rounds. Only minima are grouped, so a hub
    is partially aggregated and its join partition can be split. Joins are
    merge joins, so that no round's table is broadcast through the driver.
    """
    u, v = edges.columns
    pairs = edges.select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).where("u != v").distinct()
    links, before = stage(pairs), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        hung = both.join(lowest.hint("merge"), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = hung.groupBy("u").agg(F.min("v").alias("m"))
        small = hung.join(lowest.hint("merge"), "u").select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e"))
        after = stage(small.where("e.u != e.m").select("e.u", F.col("e.m").alias("v")).distinct())
        discard(links)
        links, before = after, state


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``user_id, component_id``: the smallest id reachable through the edges, for every node."""
    roots = component_roots(edges.select("user_id", "friend_id")).withColumnRenamed("node", "user_id")
    joined = nodes.select("user_id").distinct().join(roots, "user_id", "left")
    return joined.select("user_id", F.coalesce("root", "user_id").alias("component_id"))


def hops_from(source: int, directed: DataFrame) -> DataFrame:
    """``user_id, hops``: shortest friendship-chain length from ``source``.

    Breadth-first search by frontier expansion: each round joins the frontier
    to the edges, drops users already reached (anti-join) and appends the
    new ones with the next hop count. The source alone gives one row.
    """
    spark = directed.sparkSession
    reached = stage(spark.range(1).select(F.lit(source).cast("bigint").alias("user_id"), F.lit(0).cast("bigint").alias("hops")))
    frontier = reached
    for depth in count(1):
        step = (
            frontier.select("user_id")
            .join(directed, "user_id")
            .select(F.col("friend_id").alias("user_id"))
            .distinct()
            .join(reached.select("user_id"), "user_id", "left_anti")
        )
        frontier = stage(step.withColumn("hops", F.lit(depth).cast("bigint")))
        if frontier.isEmpty():
            break
        reached = stage(reached.unionByName(frontier))
    return reached
