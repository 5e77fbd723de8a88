"""Figures about the whole graph that need no friend lists.

Reach and median ages are estimates from mergeable sketches, pre-aggregated in
each task, so a hub's huge group never meets in one place. Triangles and top
pairs are counted exactly, in the same way at every size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinship.operators import graph, ranking

A, B = "user_a", "user_b"


def approx_triangle_count(edges: DataFrame) -> DataFrame:
    """The number of two-way triangles, from the shared friends of each friendship.

    The shared-friend search never goes through a hub's list, so it is cheap
    enough to count every triangle, once for each of its sides.
    """
    pairs, _ = graph.two_way_graph(edges)
    rows = graph.shared_neighbours(pairs)
    return rows.agg((F.count(F.lit(1)) / 3).cast("bigint").alias("triangles"))


def approx_friends_of_friends(friendships: DataFrame, lg_k: int = 12) -> DataFrame:
    """Per user with a two-way friend: distinct users within two friendships.

    Each user's sketch covers their friends and themselves; a user's reach
    is the union of their friends' sketches, minus the user. Sketches are
    ``lg_k``-sized HyperLogLog (relative error about 1.04 / sqrt(2^lg_k)),
    exact for small sets.
    """
    directed = graph.both_directions(friendships)
    own = directed.select("user_id").distinct().select("user_id", F.col("user_id").alias("friend_id"))
    sketches = directed.unionByName(own).groupBy("user_id").agg(
        F.hll_sketch_agg("friend_id", lg_k).alias("sketch")
    )
    reach = directed.join(sketches.withColumnRenamed("user_id", "friend_id"), "friend_id").groupBy("user_id").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    return reach.select("user_id", (F.hll_sketch_estimate("sketch") - 1).cast("bigint").alias("reach"))


def approx_median_friend_age(friend_age_rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per user: an age from their friends' ages near the median position."""
    return friend_age_rows.groupBy("user_id").agg(
        F.percentile_approx("age", 0.5, accuracy).cast("bigint").alias("median_age")
    )


def approx_top_mutual_pairs(edges: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` friendships with the most shared friends, without their lists."""
    counts = graph.mutual_counts(graph.shared_neighbours(graph.pair_summary(edges)))
    top = ranking.top_k(counts, "mutual_count", k, [A, B])
    return top.select(F.col("position").cast("int"), A, B, F.col("mutual_count").cast("bigint"))
