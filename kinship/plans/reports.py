"""The four friendship reports, from raw landing lines to result rows.

* ``mutual_friends`` - for every two-way friendship, the friends both list.
* ``top_mutual_pairs`` - the ``k`` friendships sharing the most friends.
* ``mutual_friend_details`` - names and cities of the shared friends of every
  listed pair.
* ``lowest_avg_friend_age`` - the ``k`` users whose friends are youngest on
  average, listed highest average first, with their addresses.

Each function returns a DataFrame; nothing is collected to the driver. The
parsed friend edges, which several branches of a report read, are staged
once in the shared checkpoint folder so the raw text is parsed only once. Text layouts
for the output files are in ``line_layouts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinship.functions.parsing import id_list_text
from kinship.operators import graph, people, ranking
from kinship.session import stage
from kinship.sources import adjacency, profiles

AS_OF = "2023-02-28"
A, B = "user_a", "user_b"


def mutual_friends(adjacency_lines: DataFrame) -> DataFrame:
    """``user_a, user_b, mutual_friends``: shared ids ascending, joined by ','."""
    edges = stage(adjacency.friend_edges(adjacency_lines))
    lists = graph.mutual_friend_lists(edges)
    return lists.select(A, B, id_list_text(F.col("mutual")).alias("mutual_friends"))


def top_mutual_pairs(adjacency_lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` friendships with the most shared friends.

    Counts are aggregated per pair first (partial aggregation, no lists);
    the shared-friend search then runs again for the ``k`` winning pairs
    only (a semi-join on a frame of at most ``k`` rows) to list their ids.
    """
    edges = stage(adjacency.friend_edges(adjacency_lines))
    links = graph.pair_summary(edges)
    counts = graph.mutual_counts(graph.shared_neighbours(links))
    best = ranking.top_k(counts, "mutual_count", k, [A, B])
    # Shared ids are listed again for the k winning pairs only.
    winners = links.join(F.broadcast(best.select(A, B)), [A, B], "left_semi")
    ids = graph.collect_ids(graph.shared_listings(winners, edges), "mutual_id", "mutual")
    return best.join(ids, [A, B]).select(
        F.col("position").cast("int"),
        A,
        B,
        F.col("mutual_count").cast("bigint"),
        id_list_text(F.col("mutual")).alias("mutual_friends"),
    )


def mutual_friend_details(adjacency_lines: DataFrame, profile_lines: DataFrame) -> DataFrame:
    """Labels ``name: city`` of the shared friends of every listed pair.

    Rows are the pairs that some end lists while listing someone else too;
    a pair that is not two-way or shares nothing gets ``[]``. Shared ids are
    found first and labels looked up afterwards, so only shared friends carry
    a label through the shuffle.
    """
    edges = stage(adjacency.friend_edges(adjacency_lines))
    summary = graph.pair_summary(edges)
    return _details(summary, graph.shared_neighbours(summary), profile_lines)


def _details(summary: DataFrame, shared: DataFrame, profile_lines: DataFrame) -> DataFrame:
    labelled = people.lookup_labels(shared, profiles.load_profiles(profile_lines), "mutual_id")
    grouped = labelled.groupBy(A, B).agg(
        F.array_sort(F.collect_list(F.struct("mutual_id", "label"))).alias("items")
    )
    text = F.array_join(F.transform("items", lambda x: x["label"]), ",")
    details = grouped.select(A, B, text.alias("labels"))
    rows = summary.filter(F.col("max_lister_deg") >= 2).select(A, B)
    return rows.join(details, [A, B], "left").select(
        A, B, F.concat(F.lit("["), F.coalesce("labels", F.lit("")), F.lit("]")).alias("details")
    )


def shared_friend_reports(adjacency_lines: DataFrame, profile_lines: DataFrame, k: int = 10) -> dict[str, DataFrame]:
    """The three reports on shared friends by name, from one search for the shared friends of all pairs."""
    edges = stage(adjacency.friend_edges(adjacency_lines))
    summary = stage(graph.pair_summary(edges))
    lists = stage(graph.collect_ids(graph.shared_neighbours(summary), "mutual_id", "mutual"))
    text = id_list_text(F.col("mutual")).alias("mutual_friends")
    counts = lists.select(A, B, F.size("mutual").cast("bigint").alias("mutual_count"))
    best = F.broadcast(ranking.top_k(counts, "mutual_count", k, [A, B]))
    return {
        "mutual_friends": lists.select(A, B, text),
        "top_mutual_pairs": lists.join(best, [A, B]).select(F.col("position").cast("int"), A, B, "mutual_count", text),
        "mutual_friend_details": _details(summary, lists.select(A, B, F.explode("mutual").alias("mutual_id")), profile_lines),
    }


def avg_friend_age(adjacency_lines: DataFrame, profile_lines: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Per listing user: friends with an age counted and their truncated mean age."""
    listings = adjacency.loose_listings(adjacency_lines)
    ages = people.user_ages(profiles.load_profiles(profile_lines), as_of)
    return people.avg_friend_age(people.friend_ages(listings, ages))


def lowest_avg_friend_age(
    adjacency_lines: DataFrame, profile_lines: DataFrame, as_of: str = AS_OF, k: int = 15
) -> DataFrame:
    """The ``k`` users with the lowest mean friend age, highest first.

    Selection is ``TakeOrderedAndProject`` on the per-user means; the address
    join runs on the ``k`` selected rows only.
    """
    prof = profiles.load_profiles(profile_lines)
    listings = adjacency.loose_listings(adjacency_lines)
    means = people.avg_friend_age(people.friend_ages(listings, people.user_ages(prof, as_of)))
    chosen = ranking.bottom_k_reversed(means, "avg_age", k, ["user_id"])
    return people.attach_addresses(F.broadcast(chosen), prof).select(
        F.col("position").cast("int"), "user_id", "address", F.col("avg_age").cast("bigint")
    )


def line_layouts() -> dict[str, tuple[list[str], str]]:
    """Text line layout of each report: ``(sort columns, SQL line expression)``."""
    return {
        "mutual_friends": ([A, B], "concat(user_a, ',', user_b, '\t', mutual_friends)"),
        "top_mutual_pairs": (
            ["position"],
            "concat(user_a, ',', user_b, '\t', mutual_count, '\t', mutual_friends)",
        ),
        "mutual_friend_details": (
            ["key_text"],
            "concat(user_a, ',', user_b, '\t', details)",
        ),
        "lowest_avg_friend_age": (["position"], "concat(user_id, '\t', address, ', ', avg_age)"),
    }
