"""Friend-list parsing: the strict reading, the loose reading and quarantine.

Strict reading (used by the mutual-friend jobs): strip one byte-order mark,
trim characters up to U+0020 at both ends, split at tabs and keep lines with
exactly two fields; the first is the user, the second a comma-separated list
of friend ids. Invalid tokens are dropped.

Loose reading (used by the average-age job): every comma or white-space
character separates tokens, the first token is the user and every later
valid token is a listing; no trimming and no field-count check.

All work is per line (``select``/``explode``) until the final pooling, which
is one ``groupBy`` on the user id with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinship.functions.parsing import (
    LOOSE_SEPARATOR,
    is_blank_token,
    java_trim,
    padded_id,
    strict_id,
    strip_bom,
)


def strict_user_and_tokens() -> list[Column]:
    """``user_id`` and the comma ``tokens`` of a ``line``; NULL unless it has exactly two fields."""
    fields = F.split(java_trim(strip_bom(F.col("line"))), "\t", -1)
    two = F.size(fields) == 2
    return [F.when(two, padded_id(F.get(fields, 0))).alias("user_id"), F.when(two, F.split(F.get(fields, 1), ",", -1)).alias("tokens")]


def split_strict(lines: DataFrame) -> DataFrame:
    """Per line: trimmed text, its tab fields, the parsed user and raw tokens.

    Returns ``line_id, source_file, trimmed, n_fields, user_id, tokens`` where
    ``user_id`` is NULL unless the line has exactly two fields and a valid
    user, and ``tokens`` is the comma split of the second field.
    """
    trimmed = java_trim(strip_bom(F.col("line")))
    return lines.select(
        "line_id",
        "source_file",
        trimmed.alias("trimmed"),
        F.size(F.split(trimmed, "\t", -1)).alias("n_fields"),
        *strict_user_and_tokens(),
    )


def friend_listings(lines: DataFrame) -> DataFrame:
    """One row per valid friend token of every kept line: ``user_id, friend_id``.

    Repeated ids, repeated lines, self-listings and one-way listings all stay,
    once per occurrence.
    """
    parsed = split_strict(lines).filter(F.col("user_id").isNotNull())
    return parsed.select(
        "user_id", F.explode(F.transform("tokens", padded_id)).alias("friend_id")
    ).filter(F.col("friend_id").isNotNull())


def listing_users(lines: DataFrame) -> DataFrame:
    """Distinct users with at least one kept line (even with no valid friend)."""
    return split_strict(lines).filter(F.col("user_id").isNotNull()).select("user_id").distinct()


def friend_edges(lines: DataFrame) -> DataFrame:
    """Distinct directed listings ``user_id -> friend_id`` without self-loops.

    This is the edge form of the cleaned friend sets: ``friend_id`` is in
    F(``user_id``) exactly when the pair is a row here. Repeats are few, so they are dropped
    after the shuffle only: the task that parses a hub's line does not hold all its ids.
    """
    return (
        friend_listings(lines)
        .filter(F.col("user_id") != F.col("friend_id"))
        .repartition("user_id", "friend_id")
        .distinct()
    )


def load_friend_graph(lines: DataFrame) -> DataFrame:
    """Pool all kept lines of each user into one cleaned friend list.

    One row per user with at least one kept line: ``friends`` holds the
    distinct friend ids other than the user, ascending, possibly empty.
    """
    parsed = split_strict(lines).filter(F.col("user_id").isNotNull())
    ids = F.filter(F.transform("tokens", padded_id), lambda x: x.isNotNull())
    listed = parsed.select("user_id", F.explode_outer(ids).alias("friend_id"))
    return listed.groupBy("user_id").agg(
        F.array_sort(
            F.collect_set(
                F.when(F.col("friend_id") != F.col("user_id"), F.col("friend_id"))
            )
        ).alias("friends")
    )


def with_rejection_reason(lines: DataFrame) -> DataFrame:
    """Every line with ``reason``: why the strict reading loses data, or NULL.

    Reasons, in order: ``blank`` (nothing left after trimming), ``field_count``
    (not exactly two tab fields), ``bad_user`` (invalid user token) and
    ``bad_token`` (a non-empty friend token is invalid). Empty tokens from
    doubled or trailing commas are not a loss. A per-line projection: no
    shuffle, so it also runs unchanged on a stream.
    """
    trimmed = java_trim(strip_bom(F.col("line")))
    fields = F.split(trimmed, "\t", -1)
    tokens = F.split(F.get(fields, 1), ",", -1)
    bad_token = F.exists(tokens, lambda t: ~is_blank_token(t) & padded_id(t).isNull())
    reason = (
        F.when(trimmed == "", F.lit("blank"))
        .when(F.size(fields) != 2, F.lit("field_count"))
        .when(padded_id(F.get(fields, 0)).isNull(), F.lit("bad_user"))
        .when(bad_token, F.lit("bad_token"))
    )
    return lines.withColumn("reason", reason)


def rejected_adjacency_lines(lines: DataFrame) -> DataFrame:
    """Lines that lose data under the strict reading: ``line_id, source_file, reason``."""
    return with_rejection_reason(lines).filter(F.col("reason").isNotNull()).select(
        "line_id", "source_file", "reason"
    )


def loose_listings(lines: DataFrame) -> DataFrame:
    """The loose dialect: one ``user_id, friend_id`` row per valid listed token.

    Repeats, self-listings and one-way listings stay; a repeated line gives
    its rows again. A line whose first token is not an id gives no rows.
    """
    tokens = F.split(strip_bom(F.col("line")), LOOSE_SEPARATOR, -1)
    parsed = lines.select(
        strict_id(F.get(tokens, 0)).alias("user_id"),
        F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(1))).alias("rest"),
        F.size(tokens).alias("n"),
    ).filter(F.col("user_id").isNotNull())
    friends = F.when(F.col("n") > 1, F.transform("rest", strict_id))
    return parsed.select("user_id", F.explode(friends).alias("friend_id")).filter(
        F.col("friend_id").isNotNull()
    )
