"""Profile-side operators: labels, addresses, ages and mean friend age.

Profiles are one row per user (``load_profiles``), so every join below is
many-to-one and can never fan out. Joins are left to the planner: adaptive
execution broadcasts the profile side when its measured size is under the
broadcast threshold and falls back to a sort-merge join (with skew splitting
for the hub's id) when it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinship.functions.parsing import age_on, truncated_div


def _text(col: str):
    return F.coalesce(F.col(col), F.lit(""))


def label_text():
    """A profile's label ``name: city``; a NULL field is empty text."""
    return F.concat(_text("name"), F.lit(": "), _text("city"))


def profile_labels(profiles: DataFrame) -> DataFrame:
    """``user_id, label`` of every profile."""
    return profiles.select("user_id", label_text().alias("label"))


def profile_addresses(profiles: DataFrame) -> DataFrame:
    """``user_id, address`` with address ``street, city, state``, kept exactly."""
    return profiles.select(
        "user_id",
        F.concat_ws(", ", _text("street"), _text("city"), _text("state")).alias("address"),
    )


def user_ages(profiles: DataFrame, as_of: str) -> DataFrame:
    """Completed years of age on ``as_of`` of every profile with a birth date."""
    return profiles.filter(F.col("dob").isNotNull()).select(
        "user_id", age_on(F.col("dob"), as_of).alias("age")
    )


def friend_ages(listings: DataFrame, ages: DataFrame) -> DataFrame:
    """Every listing whose friend has an age, with that age (repeats kept).

    Listings stream past hashed ages, so those of a hub are not sorted in one task.
    """
    a = ages.select(F.col("user_id").alias("friend_id"), "age")
    return listings.join(a.hint("shuffle_hash"), "friend_id").select("user_id", "friend_id", "age")


def avg_friend_age(friend_age_rows: DataFrame) -> DataFrame:
    """Per listing user: ``friends_counted`` and the truncated mean ``avg_age``."""
    sums = friend_age_rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("friends_counted"), F.sum("age").alias("total")
    )
    return sums.select(
        "user_id",
        "friends_counted",
        truncated_div(F.col("total"), F.col("friends_counted")).alias("avg_age"),
    )


def attach_addresses(means: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left join of per-user rows to their address; no profile gives ''."""
    return means.join(profile_addresses(profiles), "user_id", "left").withColumn(
        "address", F.coalesce("address", F.lit(""))
    )


def lookup_labels(rows: DataFrame, profiles: DataFrame, on: str) -> DataFrame:
    """Add ``label`` for the id column ``on``; an id without profile gives 'null'."""
    labels = profile_labels(profiles).withColumnRenamed("user_id", on)
    return rows.join(labels, on, "left").withColumn("label", F.coalesce("label", F.lit("null")))


def tagged_user_records(listings: DataFrame, ages: DataFrame) -> DataFrame:
    """Listings keyed by the friend and ages keyed by the user, tagged by origin."""
    friends = listings.select(
        F.col("friend_id").alias("key"), F.lit("friends").alias("tag"), F.col("user_id").alias("value")
    )
    aged = ages.select(F.col("user_id").alias("key"), F.lit("age").alias("tag"), F.col("age").alias("value"))
    return friends.unionByName(aged)


def normalised_city(col: str = "city"):
    """City compared without outer white space and with Unicode case folded."""
    c = F.lower(F.trim(F.col(col), F.lit(" \t\n\r\x0b\f")))
    return F.when(c != "", c)


def with_addresses_of_top(chosen: DataFrame, profile_lines: DataFrame, parse) -> DataFrame:
    """Attach addresses to a top-k frame, parsing only those users' profiles.

    ``chosen`` is bounded by its k (a ranking's limit), so its rows are
    brought to the driver once; the profile lines are then narrowed to those
    ids before the per-id choice, and the ranking is not computed twice.
    ``parse`` is the profile loader taking ``(lines, only=...)``.
    """
    spark = chosen.sparkSession
    top = spark.createDataFrame(chosen.collect(), chosen.schema)
    return attach_addresses(F.broadcast(top), parse(profile_lines, only=top))
