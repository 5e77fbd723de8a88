"""Analytics over the two-way friendship graph joined with profiles.

Every profile join is many-to-one (one profile per id), every aggregation is
partially aggregated before its shuffle, and no operator materialises a
friend list: two-way friendships are pair rows, and per-user numbers come
from ``groupBy`` over those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinship.operators.graph import both_directions
from kinship.operators.people import label_text, normalised_city

A, B = "user_a", "user_b"


def same_city_friend_share(friendships: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per user with a city: two-way friends with a city and the share in the same city.

    Friendships stream past hashed cities, so those of a hub are not sorted in one task.
    """
    cities = profiles.select("user_id", normalised_city().alias("city")).filter(F.col("city").isNotNull())
    directed = both_directions(friendships)
    mine = cities.select("user_id", F.col("city").alias("my_city"))
    theirs = cities.select(F.col("user_id").alias("friend_id"), F.col("city").alias("their_city"))
    joined = directed.join(mine.hint("shuffle_hash"), "user_id").join(theirs.hint("shuffle_hash"), "friend_id")
    per_user = joined.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("friends_with_city"),
        F.count(F.when(F.col("my_city") == F.col("their_city"), F.lit(1))).alias("same_city"),
    )
    return per_user.select(
        "user_id",
        "friends_with_city",
        "same_city",
        (F.col("same_city") / F.col("friends_with_city")).alias("share"),
    )


def friendships_between_cities(friendships: DataFrame, profiles: DataFrame) -> DataFrame:
    """Two-way friendships per unordered pair of normalised cities."""
    cities = profiles.select("user_id", normalised_city().alias("city")).filter(F.col("city").isNotNull())
    ca = cities.select(F.col("user_id").alias(A), F.col("city").alias("ca"))
    cb = cities.select(F.col("user_id").alias(B), F.col("city").alias("cb"))
    joined = friendships.join(ca, A).join(cb, B)
    return joined.groupBy(F.least("ca", "cb").alias("city_a"), F.greatest("ca", "cb").alias("city_b")).agg(
        F.count(F.lit(1)).alias("friendships")
    )


def friend_age_gaps(friendships: DataFrame, ages: DataFrame) -> DataFrame:
    """Two-way friendships per absolute age difference of the two friends."""
    aa = ages.select(F.col("user_id").alias(A), F.col("age").alias("age_a"))
    ab = ages.select(F.col("user_id").alias(B), F.col("age").alias("age_b"))
    joined = friendships.join(aa, A).join(ab, B)
    return joined.groupBy(F.abs(F.col("age_a") - F.col("age_b")).alias("gap")).agg(
        F.count(F.lit(1)).alias("friendships")
    )


def avg_friend_age_by_state(means: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per state as written: users with a mean friend age and the mean of those means."""
    joined = means.join(profiles.select("user_id", "state"), "user_id", "left")
    return joined.groupBy("state").agg(
        F.count(F.lit(1)).alias("users"), F.avg(F.col("avg_age").cast("double")).alias("mean_avg_age")
    )


def mutual_friends_of_user(labelled_shared: DataFrame, user: int) -> DataFrame:
    """For one user: every friend they share friends with, and those friends' labels.

    The filter on ``user`` is pushed below the shared-friend search, so only
    friendships touching ``user`` are expanded.
    """
    rows = labelled_shared.filter((F.col(A) == user) | (F.col(B) == user))
    return rows.select(
        F.when(F.col(A) == user, F.col(B)).otherwise(F.col(A)).alias("friend_id"), "mutual_id", "label"
    )


def file_arrival_summary(flagged_lines: DataFrame, source: str) -> DataFrame:
    """Per landed file: first arrival, line count and lines without a rejection.

    ``flagged_lines`` are the landing lines with their per-line ``reason``
    (see ``with_rejection_reason``), so this is one partially aggregated
    ``groupBy`` over the scan, with no join.
    """
    return flagged_lines.groupBy("source_file").agg(
        F.min("ingested_at").alias("ingested_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("reason").isNull(), F.lit(1))).alias("usable"),
    ).select(F.lit(source).alias("source"), "source_file", "ingested_at", "lines", "usable")


def friend_birthdays(friendships: DataFrame, profiles: DataFrame, as_of: str, days: int) -> DataFrame:
    """For every user, two-way friends with a birthday on ``as_of`` or the ``days`` - 1 days after it.

    ``user_id, friend_id, birthday, turns, label``. A birthday is the day on which the age goes up, so
    one of 29 February falls on 1 March in other years. Of the next birthday of everyone, the few near
    ones are chosen before they meet the friendships.
    """
    today = F.to_date(F.lit(as_of))

    def in_year(year):
        return F.date_add(F.make_date(year, F.month("dob"), F.lit(1)), F.dayofmonth("dob") - 1)

    this_year = in_year(F.year(today))
    following = F.when(this_year >= today, this_year).otherwise(in_year(F.year(today) + 1))
    born = profiles.where(F.col("dob") < today).select("*", following.alias("birthday"))
    turns = (F.year("birthday") - F.year("dob")).cast("long")
    near = born.where(F.datediff("birthday", today) < days).select(
        F.col("user_id").alias("friend_id"), "birthday", turns.alias("turns"), label_text().alias("label")
    )
    return both_directions(friendships).join(near, "friend_id").select("user_id", "friend_id", "birthday", "turns", "label")
