"""Restarting the two chained jobs from the output a stopped run saved.

The first step of each chained job (pair counts for the top-pairs report,
per-friend ages for the average-age report) may already be on disk. These
plans finish the report from that saved text instead of recomputing it,
using committed files only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinship.functions.parsing import truncated_div
from kinship.operators import people, ranking
from kinship.sources import profiles
from kinship.sources.landing import committed_lines
from kinship.sources.saved import parse_friend_age_lines, parse_pair_count_lines

A, B = "user_a", "user_b"


def rejected_saved_pairs(pair_lines: DataFrame) -> DataFrame:
    """Committed saved pair-count lines that do not parse: ``line_id, line``."""
    return parse_pair_count_lines(committed_lines(pair_lines), "line").filter(~F.col("ok")).select("line_id", "line")


def top_pairs_resume(pair_lines: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` pairs by saved count, from committed saved lines only.

    A pair saved on several lines keeps its largest count, then its smallest
    id text: a partially aggregated ``min(struct)`` per pair.
    """
    parsed = parse_pair_count_lines(committed_lines(pair_lines)).filter("ok")
    best = parsed.groupBy(A, B).agg(
        F.min(F.struct((-F.col("mutual_count")).alias("neg"), F.col("mutual_friends").alias("text"))).alias("m")
    )
    pairs = best.select(A, B, (-F.col("m.neg")).alias("mutual_count"), F.col("m.text").alias("mutual_friends"))
    top = ranking.top_k(pairs, "mutual_count", k, [A, B])
    return top.select(
        F.col("position").cast("int"), A, B, F.col("mutual_count").cast("bigint"), "mutual_friends"
    )


def saved_age_sums(age_lines: DataFrame) -> DataFrame:
    """Per user of the committed saved lines: ``lines``, ``friends_counted`` (those with an age) and the ages' ``total``.

    Lines without a valid user are counted under a null ``user_id``.
    """
    parsed = parse_friend_age_lines(committed_lines(age_lines))
    return parsed.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count("age").alias("friends_counted"), F.sum("age").alias("total")
    )


def skipped_friend_age_lines(sums: DataFrame) -> DataFrame:
    """One row: saved friend-age lines ``skipped`` for lack of id or age, from ``saved_age_sums``."""
    used = F.when(F.col("user_id").isNotNull(), F.col("friends_counted")).otherwise(0)
    return sums.agg(F.coalesce(F.sum(F.col("lines") - used), F.lit(0)).alias("skipped"))


def saved_avg_friend_age(sums: DataFrame) -> DataFrame:
    """Per user, the truncated mean of the saved ages (identical lines each count), from ``saved_age_sums``."""
    known = sums.filter(F.col("user_id").isNotNull() & (F.col("friends_counted") > 0))
    return known.select(
        "user_id", "friends_counted", truncated_div(F.col("total"), F.col("friends_counted")).alias("avg_age")
    )


def lowest_avg_age_resume(sums: DataFrame, profile_lines: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` lowest saved mean friend ages, highest first, with addresses, from ``saved_age_sums``."""
    chosen = ranking.bottom_k_reversed(saved_avg_friend_age(sums), "avg_age", k, ["user_id"])
    return people.with_addresses_of_top(chosen, profile_lines, profiles.load_profiles).select(
        F.col("position").cast("int"), "user_id", "address", F.col("avg_age").cast("bigint")
    )


def avg_age_change(saved_means: DataFrame, current_means: DataFrame) -> DataFrame:
    """How each user's mean friend age moved from the saved run to now."""
    s = saved_means.select("user_id", F.col("avg_age").alias("saved_avg"))
    c = current_means.select("user_id", F.col("avg_age").alias("current_avg"))
    return s.join(c, "user_id").select(
        "user_id", "saved_avg", "current_avg", (F.col("current_avg") - F.col("saved_avg")).alias("change")
    )
