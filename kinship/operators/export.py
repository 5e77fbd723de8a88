"""Friend lists and profiles as plain lines for programs with narrow readers.

Such programs hold ids in 32 bits and cut an address at a colon or carriage return, and
stop at a friend without a birth date. So users are numbered from 1, those characters
become spaces, and only friends who both have a birth date are exported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinship.operators.graph import A, B, both_directions
from kinship.operators.ranking import global_positions


def people_with_birth_dates(friendships: DataFrame, profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The friendships (both ways: ``user_id, friend_id``) between people with a birth date, and their profiles."""
    people = profiles.where("dob is not null")
    ids = people.select("user_id")
    pairs = friendships.join(ids.toDF(A), A, "left_semi").join(ids.toDF(B), B, "left_semi")
    return both_directions(pairs), people


def numbered_users(pairs: DataFrame) -> DataFrame:
    """``position, user_id``: everyone with a friend in ``pairs``, numbered from 1 by ascending id."""
    return global_positions(pairs.select("user_id").distinct(), "user_id")


def numbered_lines(pairs: DataFrame, people: DataFrame, numbers: DataFrame) -> DataFrame:
    """``file, user_id, line``: a line of ``friends`` and one of ``profiles`` for every numbered user."""

    def plain(column: str) -> Column:
        return F.translate(F.coalesce(column, F.lit("")), ":\r", "  ")

    friends = pairs.join(numbers.toDF("friend", "friend_id"), "friend_id").groupBy("user_id").agg(F.sort_array(F.collect_list("friend")).alias("friends"))
    listed = F.concat_ws("\t", F.col("position").cast("string"), F.array_join(F.col("friends").cast("array<string>"), ","))
    blank = F.lit("")
    fields = ["position", plain("name"), blank, plain("street"), plain("city"), plain("state"), blank, blank, blank, F.date_format("dob", "MM/dd/yyyy")]
    lists = numbers.join(friends, "user_id").select(F.lit("friends").alias("file"), "user_id", listed.alias("line"))
    return lists.unionByName(numbers.join(people, "user_id").select(F.lit("profiles").alias("file"), "user_id", F.concat_ws(",", *fields).alias("line")))
