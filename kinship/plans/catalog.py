"""The query catalogue: every job as a function of (spark, base folder).

``base`` is a folder holding the landing tables (``adjacency_lines``,
``profile_lines``, ``saved_pair_counts``, ``saved_friend_ages``) as Parquet.
Each function returns a DataFrame with the job's result; list-valued results
that are reported as text are rendered as joined strings. Loaders, quarantines
and reports also store their result in a new folder of the session's shared
folder, as a table or as lines of text, and return what they stored. Tables that a
job stages on the way are deleted when its result is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinship.operators import audit, changes, circles, cores, discovery, estimate, graph, nearby, people, ranking, reach, recommend, social, traversal
from kinship.plans import batch, reports, resume
from kinship.session import new_subfolder, shared_folder, small_tasks, stage, tidy
from kinship.sources import adjacency, landing, profiles, saved
from kinship.sources.text import write_results

AS_OF = reports.AS_OF
A, B = "user_a", "user_b"

# The welcome account: the user the single-user jobs look at by default.
DEFAULT_USER = 1


def _adj(spark: SparkSession, base: str) -> DataFrame:
    return landing.read_adjacency_lines(spark, base)


def _prof(spark: SparkSession, base: str) -> DataFrame:
    return landing.read_profile_lines(spark, base)


def _edges(spark: SparkSession, base: str) -> DataFrame:
    return stage(adjacency.friend_edges(_adj(spark, base)))


def _profiles(spark: SparkSession, base: str) -> DataFrame:
    return profiles.load_profiles(_prof(spark, base))


def _ages(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    return people.user_ages(_profiles(spark, base), as_of)


def _reported(spark: SparkSession, rows: DataFrame, layout: str) -> DataFrame:
    """Write a report as text to a new folder and return its rows."""
    stored = stage(rows)
    write_results(stored, new_subfolder(spark, layout), layout)
    return stored


# -- the four reports ---------------------------------------------------------


@small_tasks
@tidy
def mutual_friends(spark: SparkSession, base: str) -> DataFrame:
    """For every two-way friendship, the friends both users list (pairs sharing none left out)."""
    return _reported(spark, reports.mutual_friends(_adj(spark, base)), "mutual_friends")


@small_tasks
@tidy
def top_mutual_pairs(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` two-way friendships with the most shared friends, with counts and ids."""
    return _reported(spark, reports.top_mutual_pairs(_adj(spark, base), k), "top_mutual_pairs")


@small_tasks
@tidy
def mutual_friend_details(spark: SparkSession, base: str) -> DataFrame:
    """Names and cities of the shared friends of every listed pair (``[]`` when none)."""
    return _reported(spark, reports.mutual_friend_details(_adj(spark, base), _prof(spark, base)), "mutual_friend_details")


@tidy
def lowest_avg_friend_age(spark: SparkSession, base: str, as_of: str = AS_OF, k: int = 15) -> DataFrame:
    """The ``k`` users whose friends are youngest on average, highest average first."""
    return _reported(spark, reports.lowest_avg_friend_age(_adj(spark, base), _prof(spark, base), as_of, k), "lowest_avg_friend_age")


# -- restarts from saved output -----------------------------------------------


@tidy
def top_pairs_resume(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Top pairs from the pair counts a stopped run saved (committed files only).

    Lines that do not parse are stored with their ``line_id`` beside the report.
    """
    lines = landing.read_table(spark, base, landing.SAVED_PAIR_COUNTS)
    resume.rejected_saved_pairs(lines).write.parquet(new_subfolder(spark, "rejected_saved_pairs"))
    return _reported(spark, resume.top_pairs_resume(lines, k), "top_mutual_pairs")


@tidy
def lowest_avg_age_resume(spark: SparkSession, base: str, k: int = 15) -> DataFrame:
    """Lowest mean friend ages from the per-friend ages a stopped run saved.

    The number of skipped lines is stored beside the report.
    """
    sums = stage(resume.saved_age_sums(landing.read_table(spark, base, landing.SAVED_FRIEND_AGES)))
    resume.skipped_friend_age_lines(sums).write.parquet(new_subfolder(spark, "skipped_friend_age_lines"))
    return _reported(spark, resume.lowest_avg_age_resume(sums, _prof(spark, base), k), "lowest_avg_friend_age")


def read_saved_pair_counts(spark: SparkSession, base: str) -> DataFrame:
    """Typed rows of the committed saved pair-count lines."""
    return saved.read_saved_pair_counts(landing.read_table(spark, base, landing.SAVED_PAIR_COUNTS))


def read_saved_friend_ages(spark: SparkSession, base: str) -> DataFrame:
    """Typed rows of the committed saved friend-age lines (age NULL when unreadable)."""
    return saved.read_saved_friend_ages(landing.read_table(spark, base, landing.SAVED_FRIEND_AGES))


def saved_avg_friend_age(spark: SparkSession, base: str) -> DataFrame:
    """Each user's mean friend age as the stopped run's saved output gives it."""
    return resume.saved_avg_friend_age(resume.saved_age_sums(landing.read_table(spark, base, landing.SAVED_FRIEND_AGES)))


def avg_age_change(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """How each user's mean friend age moved between the saved run and now."""
    return resume.avg_age_change(saved_avg_friend_age(spark, base), avg_friend_age(spark, base, as_of))


def audit_saved_results(spark: SparkSession, base: str) -> DataFrame:
    """Problem lines of the saved output: leftovers, broken lines, count mismatches, repeats."""
    return audit.audit_saved_results(
        landing.read_table(spark, base, landing.SAVED_PAIR_COUNTS),
        landing.read_table(spark, base, landing.SAVED_FRIEND_AGES),
    )


# -- loading and quarantine ---------------------------------------------------


@tidy
def load_friend_graph(spark: SparkSession, base: str) -> DataFrame:
    """One pooled, cleaned, ascending friend list per user (the friend-list table)."""
    return stage(adjacency.load_friend_graph(_adj(spark, base)))


def load_friend_graph_loose(spark: SparkSession, base: str) -> DataFrame:
    """One row per listing in the average-age job's loose reading of the lines."""
    return adjacency.loose_listings(_adj(spark, base))


@tidy
def load_profiles(spark: SparkSession, base: str) -> DataFrame:
    """One typed profile per user id, the smallest line winning among duplicates."""
    return stage(_profiles(spark, base))


@tidy
def rejected_adjacency_lines(spark: SparkSession, base: str) -> DataFrame:
    """Friend-list lines that lose data under the strict reading, with a reason."""
    return stage(adjacency.rejected_adjacency_lines(_adj(spark, base)))


@tidy
def rejected_profile_lines(spark: SparkSession, base: str) -> DataFrame:
    """Profile lines that cannot give a complete profile, with a reason."""
    return stage(profiles.rejected_profile_lines(_prof(spark, base)))


def file_arrival_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per landed file: first arrival, line count and usable lines."""
    adj = social.file_arrival_summary(adjacency.with_rejection_reason(_adj(spark, base)), "adjacency")
    prof = social.file_arrival_summary(profiles.with_rejection_reason(_prof(spark, base)), "profiles")
    return adj.unionByName(prof)


def audit_graph(spark: SparkSession, base: str) -> DataFrame:
    """One-way friendships, repeated listings and self-listings in the friend lists."""
    return audit.audit_graph(adjacency.friend_listings(_adj(spark, base)))


def audit_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Graph ids without a profile, ids with several profile lines and unreadable birth dates."""
    adj = _adj(spark, base)
    ids = adjacency.listing_users(adj).unionByName(
        adjacency.friend_edges(adj).select(F.col("friend_id").alias("user_id"))
    )
    rows = profiles.split_profiles(_prof(spark, base)).filter(F.col("user_id").isNotNull())
    return audit.audit_profiles(ids, rows, _profiles(spark, base))


# -- graph building blocks ----------------------------------------------------


def friend_listings(spark: SparkSession, base: str) -> DataFrame:
    """One row per listed friend token of the kept lines, repeats included."""
    return adjacency.friend_listings(_adj(spark, base))


def canonical_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Distinct unordered pairs joined by at least one listing."""
    return graph.canonical_pairs(adjacency.friend_listings(_adj(spark, base)))


def invert_edges(spark: SparkSession, base: str) -> DataFrame:
    """For each listed user, who lists them and how often (loose reading)."""
    return graph.invert_edges(adjacency.loose_listings(_adj(spark, base)))


@small_tasks
@tidy
def two_way_friendships(spark: SparkSession, base: str) -> DataFrame:
    """The friendship table: pairs in which each user lists the other."""
    return stage(graph.two_way_friendships(_edges(spark, base)))


def pending_requests(spark: SparkSession, base: str) -> DataFrame:
    """Per user, the people who list them but whom they do not list back."""
    return graph.pending_requests(adjacency.friend_edges(_adj(spark, base)))


def friendship_growth(spark: SparkSession, base: str) -> DataFrame:
    """Friendships each user gained and lost between the earlier run's graph and the current one."""
    earlier = adjacency.friend_edges(landing.read_table(spark, base, landing.PRIOR_ADJACENCY))
    now = adjacency.friend_edges(_adj(spark, base))
    return graph.friendship_growth(graph.two_way_friendships(earlier), graph.two_way_friendships(now))


@small_tasks
@tidy
def mutual_friends_changes(spark: SparkSession, base: str) -> DataFrame:
    """Shared friends that each pair gained and lost between the earlier export and the current one."""
    earlier = stage(adjacency.friend_edges(landing.read_table(spark, base, landing.PRIOR_ADJACENCY)))
    return changes.mutual_friends_changes(earlier, _edges(spark, base))


@small_tasks
@tidy
def friend_circles(spark: SparkSession, base: str) -> DataFrame:
    """Each user's circle of people who are mostly friends with each other."""
    return circles.friend_circles(graph.two_way_friendships(adjacency.friend_edges(_adj(spark, base))))


@small_tasks
@tidy
def friendship_cores(spark: SparkSession, base: str) -> DataFrame:
    """How tightly knit the closest group around each friendship is."""
    return cores.friendship_cores(graph.two_way_friendships(adjacency.friend_edges(_adj(spark, base))))


@tidy
def campaign_seeds(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """``k`` accounts to spread an announcement, so that many users hear it from a friend."""
    return reach.campaign_seeds(two_way_friendships(spark, base), k)


@tidy
def reach_by_distance(spark: SparkSession, base: str) -> DataFrame:
    """How many pairs of users are within one, two, three and more friendships of each other."""
    return reach.reach_by_distance(two_way_friendships(spark, base))


@small_tasks
@tidy
def nearby_users(spark: SparkSession, base: str) -> DataFrame:
    """For every user, the people closest to them through all chains of friendships."""
    return nearby.nearby_users(two_way_friendships(spark, base))


@small_tasks
@tidy
def shared_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Shared friends of every friendship in long form: one row per pair and friend."""
    return graph.shared_candidates(_edges(spark, base))


@tidy
def pair_friend_lists(spark: SparkSession, base: str) -> DataFrame:
    """Every friendship with both users' full friend lists side by side."""
    adj = _adj(spark, base)
    edges = stage(adjacency.friend_edges(adj))
    return graph.pair_friend_lists(adjacency.load_friend_graph(adj), graph.two_way_friendships(edges))


@small_tasks
@tidy
def friendship_support(spark: SparkSession, base: str) -> DataFrame:
    """Shared-friend count of every friendship, zero included."""
    return graph.friendship_support(_edges(spark, base))


@small_tasks
@tidy
def sort_by_pair_key(spark: SparkSession, base: str) -> DataFrame:
    """The mutual-friends lines numbered in the text order of their pair key."""
    return ranking.sort_by_pair_key(mutual_friends(spark, base), "mutual_friends")


@tidy
def user_degrees(spark: SparkSession, base: str) -> DataFrame:
    """Per user: friends listed, times listed, two-way friends and one-way listings."""
    adj = _adj(spark, base)
    return graph.user_degrees(stage(adjacency.friend_edges(adj)), adjacency.listing_users(adj))


@tidy
def degree_distribution(spark: SparkSession, base: str) -> DataFrame:
    """How many users have each number of two-way friends."""
    return graph.degree_distribution(user_degrees(spark, base))


@tidy
def most_listed_users(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` users whom the most others list as a friend."""
    top = ranking.top_k(user_degrees(spark, base), "listed_by", k, ["user_id"])
    return top.select(F.col("position").cast("int"), "user_id", "listed_by", "two_way")


@small_tasks
@tidy
def triangle_count(spark: SparkSession, base: str) -> DataFrame:
    """Number of triangles of two-way friendships."""
    return graph.triangle_count(_edges(spark, base))


@small_tasks
@tidy
def triangles_per_user(spark: SparkSession, base: str) -> DataFrame:
    """Triangles of two-way friendships each user belongs to."""
    return graph.triangles_per_user(_edges(spark, base))


@small_tasks
@tidy
def local_clustering(spark: SparkSession, base: str) -> DataFrame:
    """Share of pairs of a user's friends who are friends themselves."""
    adj = _adj(spark, base)
    edges = stage(adjacency.friend_edges(adj))
    degrees = graph.user_degrees(edges, adjacency.listing_users(adj))
    return graph.local_clustering(degrees, graph.triangles_per_user(edges))


@small_tasks
@tidy
def mutual_count_histogram(spark: SparkSession, base: str) -> DataFrame:
    """How many friendships share each number of friends."""
    return graph.mutual_count_histogram(friendship_support(spark, base))


@tidy
def connected_components(spark: SparkSession, base: str) -> DataFrame:
    """Each user's group of users linked by chains of friendships (smallest id labels it)."""
    shared_folder(spark)
    adj = _adj(spark, base)
    edges = stage(adjacency.friend_edges(adj))
    nodes = graph.user_degrees(edges, adjacency.listing_users(adj)).select("user_id")
    directed = graph.both_directions(graph.two_way_friendships(edges))
    return traversal.connected_components(nodes, directed)


@tidy
def friend_hops_from_user(spark: SparkSession, base: str, source: int = DEFAULT_USER) -> DataFrame:
    """Fewest friendships from ``source`` to every user reachable from them."""
    shared_folder(spark)
    directed = graph.both_directions(graph.two_way_friendships(_edges(spark, base)))
    return traversal.hops_from(source, directed)


# -- profiles and ages ----------------------------------------------------------


def profile_labels(spark: SparkSession, base: str) -> DataFrame:
    """Display label ``name: city`` for every profile."""
    return people.profile_labels(_profiles(spark, base))


def profile_addresses(spark: SparkSession, base: str) -> DataFrame:
    """Postal address ``street, city, state`` for every profile."""
    return people.profile_addresses(_profiles(spark, base))


def clean_birth_dates(spark: SparkSession, base: str) -> DataFrame:
    """Lenient birth date of every profile line with a valid id."""
    return profiles.clean_birth_dates(_prof(spark, base))


def user_ages(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Completed years of age on ``as_of`` of every user with a birth date."""
    return _ages(spark, base, as_of)


@small_tasks
@tidy
def mutual_friend_labels(spark: SparkSession, base: str) -> DataFrame:
    """Shared friends of every friendship with their profile labels."""
    shared = graph.shared_candidates(_edges(spark, base))
    return people.lookup_labels(shared, _profiles(spark, base), "mutual_id").select(A, B, "mutual_id", "label")


@small_tasks
@tidy
def mutual_friends_of_user(spark: SparkSession, base: str, user: int = DEFAULT_USER) -> DataFrame:
    """For one ``user``: each friend they share friends with, and those friends' labels."""
    return social.mutual_friends_of_user(mutual_friend_labels(spark, base), user)


def friend_ages(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Every loose listing whose friend has an age, with that age."""
    return people.friend_ages(adjacency.loose_listings(_adj(spark, base)), _ages(spark, base, as_of))


def avg_friend_age(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Each user's truncated mean age of the friends they list."""
    return reports.avg_friend_age(_adj(spark, base), _prof(spark, base), as_of)


def avg_friend_age_with_address(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Each user's mean friend age with their address, unranked."""
    means = avg_friend_age(spark, base, as_of)
    return people.attach_addresses(means, _profiles(spark, base)).select("user_id", "address", "avg_age")


def highest_avg_friend_age(spark: SparkSession, base: str, as_of: str = AS_OF, k: int = 15) -> DataFrame:
    """The ``k`` users whose friends are oldest on average, oldest first."""
    means = avg_friend_age(spark, base, as_of)
    top = ranking.top_k(means, "avg_age", k, ["user_id"])
    return people.attach_addresses(F.broadcast(top), _profiles(spark, base)).select(
        F.col("position").cast("int"), "user_id", "address", F.col("avg_age").cast("bigint")
    )


def tagged_user_records(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Listings keyed by friend and ages keyed by user, tagged by origin."""
    return people.tagged_user_records(adjacency.loose_listings(_adj(spark, base)), _ages(spark, base, as_of))


@tidy
def same_city_friend_share(spark: SparkSession, base: str) -> DataFrame:
    """Share of each user's two-way friends who live in the same city."""
    return social.same_city_friend_share(two_way_friendships(spark, base), _profiles(spark, base))


def friend_birthdays(spark: SparkSession, base: str, as_of: str = AS_OF, days: int = 7) -> DataFrame:
    """For every user, the two-way friends whose birthday falls within ``days`` days from ``as_of``."""
    friends = graph.two_way_friendships(adjacency.friend_edges(_adj(spark, base)))
    return social.friend_birthdays(friends, _profiles(spark, base), as_of, days)


@tidy
def friendships_between_cities(spark: SparkSession, base: str) -> DataFrame:
    """Two-way friendships between every pair of (normalised) cities."""
    return social.friendships_between_cities(two_way_friendships(spark, base), _profiles(spark, base))


def avg_friend_age_by_state(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Per state: users with a mean friend age and the mean of those means."""
    return social.avg_friend_age_by_state(avg_friend_age(spark, base, as_of), _profiles(spark, base))


@tidy
def friend_age_gaps(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Two-way friendships per age difference between the friends."""
    return social.friend_age_gaps(two_way_friendships(spark, base), _ages(spark, base, as_of))


# -- the four reports written as text ----------------------------------------


@tidy
def report_batch(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Run the four reports into a new output root under the shared folder."""
    return batch.run_reports(
        spark,
        landing.table_path(base, landing.ADJACENCY),
        landing.table_path(base, landing.PROFILES),
        new_subfolder(spark, "reports"),
        as_of,
    )


@tidy
def strict_reports(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Run the four reports, refusing each whose input has a bad id."""
    return batch.run_strict_reports(
        spark,
        landing.table_path(base, landing.ADJACENCY),
        landing.table_path(base, landing.PROFILES),
        new_subfolder(spark, "reports"),
        as_of,
    )


# -- text files for others and for the archive --------------------------------


@tidy
def legacy_export(spark: SparkSession, base: str) -> DataFrame:
    """Friend lists and profiles as text files for programs that read 32-bit ids and cut addresses at colons."""
    return batch.run_export(two_way_friendships(spark, base), stage(_profiles(spark, base)), new_subfolder(spark, "export"))


@tidy
def erase_closed_accounts(spark: SparkSession, base: str) -> DataFrame:
    """The archived earlier friend lists without accounts that have closed since."""
    archive = landing.read_table(spark, base, landing.PRIOR_ADJACENCY)
    return batch.run_erasure(archive, _adj(spark, base), _profiles(spark, base), new_subfolder(spark, "archive"))


# -- estimates ------------------------------------------------------------------


@small_tasks
@tidy
def approx_triangle_count(spark: SparkSession, base: str) -> DataFrame:
    """Number of triangles, for graphs of any size."""
    return estimate.approx_triangle_count(_edges(spark, base))


@tidy
def approx_friends_of_friends(spark: SparkSession, base: str) -> DataFrame:
    """Estimated number of people within two friendships of each user."""
    return estimate.approx_friends_of_friends(two_way_friendships(spark, base))


def approx_median_friend_age(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Approximate median age of the friends each user lists."""
    return estimate.approx_median_friend_age(friend_ages(spark, base, as_of))


@small_tasks
@tidy
def approx_top_mutual_pairs(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Ten friendships with (close to) the most shared friends, counts exact."""
    return estimate.approx_top_mutual_pairs(_edges(spark, base), k)


# -- discovery ------------------------------------------------------------------


@small_tasks
@tidy
def similar_friend_sets(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of users whose friend lists overlap strongly (Jaccard >= 0.5)."""
    return discovery.similar_friend_sets(_edges(spark, base))


@small_tasks
@tidy
def link_prediction(spark: SparkSession, base: str) -> DataFrame:
    """Scores of pending one-way listings: how likely each is to become a friendship."""
    return discovery.link_scores(_edges(spark, base))


@tidy
def age_imputation(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Ages predicted for users without a birth date; ids ending in 0 are held out."""
    adj = _adj(spark, base)
    edges = stage(adjacency.friend_edges(adj))
    nodes = graph.user_degrees(edges, adjacency.listing_users(adj)).select("user_id")
    labels = _ages(spark, base, as_of)
    return discovery.impute_ages(graph.two_way_friendships(edges), labels, nodes, F.col("user_id") % 10 == 0)


@small_tasks
@tidy
def friend_recommendations(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Top ``k`` people each user does not list yet, by two-way friends in common."""
    adj = _adj(spark, base)
    return recommend.friend_recommendations(stage(adjacency.friend_edges(adj)), adjacency.listing_users(adj), k)
