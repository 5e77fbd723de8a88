"""Friendship-graph operators over edge DataFrames.

Conventions: ``edges`` is the distinct directed relation ``user_id ->
friend_id`` without self-loops (``friend_id`` is in F(``user_id``)); an
undirected pair is two columns ``user_a < user_b``.

Scale notes. A single "welcome" account can be a friend of most users, so
any plan that copies a friend list onto every edge grows with the square of
that account's degree. The operators here never do: shared friends are
found as triangles, each once, from its user with the fewest links. For a few
pairs only, the friend list of the lower-degree end is expanded and looked up at the
other end. Both take at most O(m^1.5) steps. Hot join keys that remain (the
hub as a probe key) are split at run time by adaptive query execution's skew
join, and every aggregation is partial (map-side) before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinship.session import stage, tidy

A, B = "user_a", "user_b"


def undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every undirected pair in ``user_a, user_b`` form."""
    return edges.select(
        F.least("user_id", "friend_id").alias(A), F.greatest("user_id", "friend_id").alias(B)
    )


def canonical_pairs(listings: DataFrame) -> DataFrame:
    """Distinct unordered pairs joined by at least one listing (loops dropped)."""
    return undirected(listings.filter(F.col("user_id") != F.col("friend_id"))).distinct()


def out_degrees(edges: DataFrame) -> DataFrame:
    """``user_id, deg``: size of each user's cleaned friend set (users with one)."""
    return edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("deg"))


def pair_summary(edges: DataFrame) -> DataFrame:
    """One row per listed unordered pair with what both ends say about it.

    ``two_way`` is true when each end lists the other; ``deg_a``/``deg_b`` are
    the friend-set sizes of the ends that list the pair (NULL otherwise) and
    ``max_lister_deg`` the largest of them. Listings are grouped by pair
    first. The pairs then stream past hashed degrees, so no task sorts or
    groups all pairs of a hub.
    """
    a, b = F.least("user_id", "friend_id"), F.greatest("user_id", "friend_id")
    pairs = edges.groupBy(a.alias(A), b.alias(B)).agg(
        (F.count(F.lit(1)) == 2).alias("two_way"),
        F.max(F.col("user_id") == a).alias("a_lists"),
        F.max(F.col("user_id") == b).alias("b_lists"),
    )
    degrees = out_degrees(edges)
    known = pairs.join(degrees.toDF(A, "size_a").hint("shuffle_hash"), A, "left").join(degrees.toDF(B, "size_b").hint("shuffle_hash"), B, "left")
    return known.select(
        A,
        B,
        "two_way",
        F.when(F.col("a_lists"), F.col("size_a")).alias("deg_a"),
        F.when(F.col("b_lists"), F.col("size_b")).alias("deg_b"),
    ).withColumn("max_lister_deg", F.greatest("deg_a", "deg_b"))


def two_way_friendships(edges: DataFrame) -> DataFrame:
    """Pairs ``user_a < user_b`` in which each user lists the other."""
    pair = edges.groupBy(F.least("user_id", "friend_id").alias(A), F.greatest("user_id", "friend_id").alias(B))
    return pair.agg(F.count(F.lit(1)).alias("n")).filter("n = 2").select(A, B)


def pending_requests(edges: DataFrame) -> DataFrame:
    """``user_id, requested_by, requests``: who lists a user without being listed back, ascending."""
    user, friend = F.col("user_id"), F.col("friend_id")
    pair = edges.groupBy(F.least(user, friend).alias(A), F.greatest(user, friend).alias(B))
    open_ = pair.agg(F.count(F.lit(1)).alias("n"), F.min(user).alias("by"), F.min(friend).alias("asked")).filter("n = 1")
    listed = open_.groupBy(F.col("asked").alias("user_id")).agg(F.sort_array(F.collect_list("by")).alias("requested_by"))
    return listed.withColumn("requests", F.size("requested_by").cast("bigint"))


def friendship_growth(before: DataFrame, now: DataFrame) -> DataFrame:
    """``user_id, gained, lost``: friendships that only ``now`` or only ``before`` has, for each user of either."""
    marked = now.withColumn("change", F.lit(1)).unionByName(before.withColumn("change", F.lit(-1)))
    changes = marked.groupBy(A, B).agg(F.sum("change").alias("change"))
    ends = changes.select(F.explode(F.array(A, B)).alias("user_id"), "change")
    return ends.groupBy("user_id").agg(F.count_if(F.col("change") > 0).alias("gained"), F.count_if(F.col("change") < 0).alias("lost"))


def both_directions(pairs: DataFrame) -> DataFrame:
    """An undirected pair table as directed ``user_id, friend_id`` rows."""
    return pairs.select(F.col(A).alias("user_id"), F.col(B).alias("friend_id")).unionByName(
        pairs.select(F.col(B).alias("user_id"), F.col(A).alias("friend_id"))
    )


def shared_listings(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """For every pair, the ids both ends point to: ``user_a, user_b, mutual_id``.

    ``pairs`` carries ``user_a, user_b, deg_a, deg_b`` where the degrees are
    the ends' out-degrees in ``edges``. Only the lower-degree end's neighbours
    (ties: ``user_a``) are expanded; each is kept if the other end lists it
    too, checked with a semi-join on the exact ``(user, friend)`` key. A pair
    of a hub and an ordinary user therefore costs the ordinary user's degree.

    Friend lists stream past hashed pairs, so no task sorts a hub's list. Few pairs meet
    at one key: a user is the lower end of at most sqrt(2 * listings) of them.
    """
    small_is_a = F.coalesce("deg_a", F.lit(0)) <= F.coalesce("deg_b", F.lit(0))
    s, t, mutual = F.col("s"), F.col("t"), F.col("mutual_id")
    oriented = pairs.select(F.when(small_is_a, F.col(A)).otherwise(F.col(B)).alias("s"), F.when(small_is_a, F.col(B)).otherwise(F.col(A)).alias("t"))
    expand = edges.select(F.col("user_id").alias("s"), F.col("friend_id").alias("mutual_id"))
    probe = edges.select(F.col("user_id").alias("t"), F.col("friend_id").alias("mutual_id"))
    candidates = expand.join(oriented.hint("shuffle_hash"), "s").filter(mutual != t)
    kept = candidates.join(probe, ["t", "mutual_id"], "left_semi")
    return kept.select(F.least(s, t).alias(A), F.greatest(s, t).alias(B), "mutual_id")


def shared_neighbours(links: DataFrame) -> DataFrame:
    """For every two-way friendship of a whole graph, the ids both ends list: ``user_a, user_b, mutual_id``.

    ``links`` has one row per listed pair, as ``pair_summary`` gives it: ``deg_a`` is NULL
    unless ``user_a`` lists ``user_b``, and ``deg_b`` the other way round. Two users and
    a shared friend are three users who are linked pairwise. Every such triangle is
    found once, from the user with the fewest links, and then read from each of
    its sides. Nobody is that user towards more than sqrt(2 * links) others.
    """
    ways = F.when(F.col("deg_a").isNotNull(), 1).otherwise(0) + F.when(F.col("deg_b").isNotNull(), 2).otherwise(0)
    pairs = links.select(A, B, ways.alias("ways"))
    sizes = pairs.select(F.explode(F.array(A, B)).alias("user_id")).groupBy("user_id").agg(F.count(F.lit(1)).alias("size"))
    sized = pairs.join(sizes.toDF(A, "size_a").hint("shuffle_hash"), A).join(sizes.toDF(B, "size_b").hint("shuffle_hash"), B)
    a_low = F.struct("size_a", A) < F.struct("size_b", B)
    # ``ways`` from the lower end: 1 if it lists the other one, 2 if the other one lists it, 3 if both do.
    turned = F.when(a_low | (F.col("ways") == 3), F.col("ways")).otherwise(3 - F.col("ways"))
    upward = sized.select(F.when(a_low, F.col(A)).otherwise(F.col(B)).alias("low"), F.when(a_low, F.col(B)).otherwise(F.col(A)).alias("high"), turned.alias("ways"))
    wedges = upward.toDF("low", A, "to_a").join(upward.toDF("low", B, "to_b"), "low").where(F.col(A) < F.col(B))

    def side(one, other, third, condition):
        ends = F.least(one, other).alias(A), F.greatest(one, other).alias(B)
        return F.when(F.expr(condition), F.struct(*ends, F.col(third).alias("mutual_id")))

    sides = [
        side(A, B, "low", "ways = 3 and to_a >= 2 and to_b >= 2"),
        side("low", A, B, "to_a = 3 and to_b in (1, 3) and ways in (1, 3)"),
        side("low", B, A, "to_b = 3 and to_a in (1, 3) and ways >= 2"),
    ]
    found = wedges.join(pairs, [A, B]).select(F.explode(F.array_compact(F.array(*sides))).alias("found"))
    return found.select("found.*")


def shared_candidates(edges: DataFrame) -> DataFrame:
    """Shared friends of each two-way friendship, one row per pair and friend."""
    return shared_neighbours(pair_summary(edges))


def collect_ids(long_rows: DataFrame, value: str, alias: str) -> DataFrame:
    """Group ``user_a, user_b, value`` into an ascending id array per pair."""
    return long_rows.groupBy(A, B).agg(F.array_sort(F.collect_list(value)).alias(alias))


def mutual_friend_lists(edges: DataFrame) -> DataFrame:
    """``user_a, user_b, mutual``: ascending shared ids per friendship (non-empty)."""
    return collect_ids(shared_candidates(edges), "mutual_id", "mutual")


def mutual_counts(shared: DataFrame) -> DataFrame:
    """Number of shared friends per pair from the long form (pairs with any)."""
    return shared.groupBy(A, B).agg(F.count(F.lit(1)).alias("mutual_count"))


def friendship_support(edges: DataFrame) -> DataFrame:
    """Every two-way friendship with its number of shared friends, 0 included."""
    links = pair_summary(edges)
    counts = mutual_counts(shared_neighbours(links))
    return (
        links.filter("two_way").select(A, B)
        .join(counts, [A, B], "left")
        .select(A, B, F.coalesce("mutual_count", F.lit(0)).cast("bigint").alias("mutual_count"))
    )


def pair_friend_lists(friend_graph: DataFrame, friendships: DataFrame) -> DataFrame:
    """Each friendship with both ends' full friend lists side by side.

    The output itself holds every friend list once per friendship of its
    owner, so its size is the sum of d(a) + d(b) over friendships; the
    shared-friend operators do not go through it.
    """
    fa = friend_graph.select(F.col("user_id").alias(A), F.col("friends").alias("friends_a"))
    fb = friend_graph.select(F.col("user_id").alias(B), F.col("friends").alias("friends_b"))
    return friendships.join(fa, A).join(fb, B).select(A, B, "friends_a", "friends_b")


def invert_edges(listings: DataFrame) -> DataFrame:
    """Per listed friend: the distinct users listing it and the listing count."""
    return listings.groupBy("friend_id").agg(
        F.array_sort(F.collect_set("user_id")).alias("listed_by"),
        F.count(F.lit(1)).alias("listings"),
    )


def user_degrees(edges: DataFrame, users: DataFrame) -> DataFrame:
    """Per id: friends listed, times listed, two-way friends and one-way-out.

    ``users`` holds every ``user_id`` with a kept line (also those with an
    empty friend set). The per-pair summary is reused so the two-way count
    costs no extra join.
    """
    listed = out_degrees(edges).withColumnRenamed("deg", "listed")
    listed_by = edges.groupBy(F.col("friend_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("listed_by")
    )
    tw = both_directions(two_way_friendships(edges)).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("two_way")
    )
    ids = users.select("user_id").unionByName(edges.select(F.col("friend_id").alias("user_id"))).distinct()
    out = ids.join(listed, "user_id", "left").join(listed_by, "user_id", "left").join(tw, "user_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "user_id",
        F.coalesce("listed", zero).alias("listed"),
        F.coalesce("listed_by", zero).alias("listed_by"),
        F.coalesce("two_way", zero).alias("two_way"),
        (F.coalesce("listed", zero) - F.coalesce("two_way", zero)).alias("one_way_out"),
    )


def degree_distribution(degrees: DataFrame) -> DataFrame:
    """How many ids have each number of two-way friends (zero included)."""
    return degrees.groupBy(F.col("two_way").alias("degree")).agg(F.count(F.lit(1)).alias("users"))


def two_way_graph(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The two-way friendship graph as (pairs with degrees, directed edges)."""
    friends = two_way_friendships(edges)
    directed = both_directions(friends)
    deg = out_degrees(directed)
    pairs = friends.join(deg.select(F.col("user_id").alias(A), F.col("deg").alias("deg_a")), A).join(
        deg.select(F.col("user_id").alias(B), F.col("deg").alias("deg_b")), B
    )
    return pairs.select(A, B, "deg_a", "deg_b"), directed


def triangle_rows(edges: DataFrame) -> DataFrame:
    """Every triangle of two-way friendships once per edge: ``user_a, user_b, mutual_id``.

    Each triangle {x, y, z} gives three rows, one per edge with the third
    user as ``mutual_id``.
    """
    pairs, _ = two_way_graph(edges)
    return shared_neighbours(pairs)


@tidy
def triangle_count(edges: DataFrame) -> DataFrame:
    """One row: the number of triangles of two-way friendships.

    Every friendship points from the user with fewer friends to the one with more (ties
    by id). A triangle then has one user who points at both others, and is found there
    once. Nobody points at more than sqrt(2 * friendships) users, hubs least of all.
    """
    directed = both_directions(two_way_friendships(edges))
    degrees = out_degrees(directed)
    ends = directed.join(degrees, "user_id").select("user_id", "friend_id", F.struct("deg", "user_id").alias("low"))
    ranked = ends.join(degrees.toDF("friend_id", "friend_deg"), "friend_id")
    ranked = ranked.withColumn("high", F.struct(F.col("friend_deg").alias("deg"), F.col("friend_id").alias("user_id")))
    upward = stage(ranked.where("low < high").select("user_id", "friend_id", F.col("high.deg").alias("deg")))
    one, other = upward.toDF("user_id", "x", "x_deg"), upward.toDF("user_id", "y", "y_deg")
    wedges = one.join(other, "user_id").where("x_deg < y_deg or (x_deg = y_deg and x < y)").select("x", "y")
    return wedges.join(upward.select(F.col("user_id").alias("x"), F.col("friend_id").alias("y")), ["x", "y"]).agg(
        F.count(F.lit(1)).alias("triangles")
    )


def triangles_per_user(edges: DataFrame) -> DataFrame:
    """Triangles containing each user with at least one two-way friend."""
    friends = two_way_friendships(edges)
    users = both_directions(friends).select("user_id").distinct()
    per_user = triangle_rows(edges).groupBy(F.col("mutual_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("triangles")
    )
    return users.join(per_user, "user_id", "left").select(
        "user_id", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")
    )


def local_clustering(degrees: DataFrame, triangles: DataFrame) -> DataFrame:
    """Share of pairs of a user's two-way friends who are friends themselves."""
    d = F.col("two_way").cast("double")
    return (
        degrees.filter(F.col("two_way") >= 2)
        .join(triangles, "user_id", "left")
        .select(
            "user_id",
            (F.coalesce("triangles", F.lit(0)) / (d * (d - 1) / 2)).alias("coefficient"),
        )
    )


def mutual_count_histogram(support: DataFrame) -> DataFrame:
    """How many friendships share each number of friends."""
    return support.groupBy("mutual_count").agg(F.count(F.lit(1)).alias("friendships"))
