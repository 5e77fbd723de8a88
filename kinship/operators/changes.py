"""What changed in the shared friends of each friendship between two friend graphs.

A shared friend is four listings: both users list each other, and both list the
friend. It is new exactly if it stands in the later graph and one of its four
listings does not stand in the earlier one. So only listings that changed are
searched around, and the work follows their number, not that of all friendships.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinship.functions.parsing import id_list_text
from kinship.operators import graph
from kinship.operators.graph import A, B
from kinship.session import stage, tidy


def _around(edges: DataFrame, fresh: DataFrame) -> DataFrame:
    """Shared friends (``user_a, user_b, mutual_id``) in ``edges`` that need a listing of ``fresh``, which is part of ``edges``."""
    back = edges.select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id"))
    friends = stage(edges.join(back, ["user_id", "friend_id"], "left_semi"))
    listed = graph.out_degrees(edges)

    # The friendship itself is new: all friends that the two share are.
    new_pairs = graph.undirected(fresh.join(friends, ["user_id", "friend_id"], "left_semi")).distinct()
    ends = new_pairs.join(listed.toDF(A, "deg_a"), A).join(listed.toDF(B, "deg_b"), B)
    whole = graph.shared_listings(ends, edges)

    # A user's listing of x is new: x is shared with those friends of the user who list x too. Go
    # through the user's friends or through those who list x, whoever are fewer.
    sizes = graph.out_degrees(friends).toDF("user_id", "friends")
    listers = edges.groupBy("friend_id").agg(F.count("*").alias("listers"))
    sized = stage(fresh.join(sizes, "user_id").join(listers, "friend_id").select("user_id", F.col("friend_id").alias("mutual_id"), (F.col("friends") <= F.col("listers")).alias("by_friends")))
    lists = edges.toDF("other", "mutual_id")
    known = friends.toDF("user_id", "other")
    by_friends = sized.where("by_friends").join(known, "user_id").join(lists, ["other", "mutual_id"], "left_semi")
    by_listers = sized.where("not by_friends").join(lists, "mutual_id").join(known, ["user_id", "other"], "left_semi")
    single = by_friends.select("user_id", "other", "mutual_id").unionByName(by_listers.select("user_id", "other", "mutual_id"))
    pairs = single.select(F.least("user_id", "other").alias(A), F.greatest("user_id", "other").alias(B), "mutual_id")
    return whole.unionByName(pairs).distinct()


@tidy
def mutual_friends_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """``user_a, user_b, gained, lost``: ids that a pair shares only now or only before, ascending, joined by ','.

    ``before`` and ``now`` are distinct listings ``user_id, friend_id``. Pairs that are not friends share nobody.
    """
    keys = ["user_id", "friend_id"]
    gained = _around(now, stage(now.join(before, keys, "left_anti"))).withColumn("new", F.lit(True))
    lost = _around(before, stage(before.join(now, keys, "left_anti"))).withColumn("new", F.lit(False))
    ids = [id_list_text(F.sort_array(F.collect_list(F.when(F.col("new") == new, F.col("mutual_id"))))) for new in (True, False)]
    return gained.unionByName(lost).groupBy(A, B).agg(ids[0].alias("gained"), ids[1].alias("lost"))
