"""Profile parsing: positional comma-separated lines, no header, no quoting.

Field layout: ``ID,FIRST,LAST,STREET,CITY,STATE,ZIP,COUNTRY,USERNAME,DOB``.
Only the id, first name, street, city, state and birth date are used. Fields
are split at every comma and kept exactly as written; a ``"`` is an ordinary
character. Choosing one line per id is a ``groupBy`` with ``min(struct)``, which
Spark pre-aggregates on the map side, so a hot id never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinship.functions.parsing import lenient_date, padded_id

# Positions of the fields the jobs read.
ID, NAME, STREET, CITY, STATE, DOB = 0, 1, 3, 4, 5, 9
PROFILE_FIELDS = 10

PROFILE_COLUMNS = ["user_id", "name", "street", "city", "state", "dob_text", "dob"]


def split_profiles(lines: DataFrame) -> DataFrame:
    """Every profile line split into its positional fields.

    Returns ``line_id, source_file, n_fields, user_id, name, street, city,
    state, dob_text, dob``; ``user_id`` is NULL for headers, blanks and other
    lines without a valid id, and a field missing from a short line is NULL.
    """
    fields = F.split(F.col("line"), ",", -1)
    dob_text = F.get(fields, DOB)
    return lines.select(
        "line_id",
        "source_file",
        F.size(fields).alias("n_fields"),
        padded_id(F.get(fields, ID)).alias("user_id"),
        F.get(fields, NAME).alias("name"),
        F.get(fields, STREET).alias("street"),
        F.get(fields, CITY).alias("city"),
        F.get(fields, STATE).alias("state"),
        dob_text.alias("dob_text"),
        lenient_date(dob_text).alias("dob"),
    )


def clean_birth_dates(lines: DataFrame) -> DataFrame:
    """Lenient birth date of every profile line with a valid id."""
    return split_profiles(lines).filter(F.col("user_id").isNotNull()).select(
        "line_id", "user_id", "dob_text", "dob"
    )


def load_profiles(lines: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """One typed profile per user id.

    Among several lines of an id, the kept one has the smallest
    ``(name, street, city, state, dob_text)`` by code point, NULL first, so
    the choice never depends on file order or arrival time. ``only``
    (a small frame of ``user_id``) restricts the result to those ids before
    any line is grouped; all lines of those ids are kept, so the choice is
    the same.
    """
    parsed = split_profiles(lines).filter(F.col("user_id").isNotNull())
    if only is not None:
        parsed = parsed.join(F.broadcast(only.select("user_id")), "user_id", "left_semi")
    chosen = parsed.groupBy("user_id").agg(
        F.min(F.struct("name", "street", "city", "state", "dob_text")).alias("p")
    )
    return chosen.select(
        "user_id",
        "p.name",
        "p.street",
        "p.city",
        "p.state",
        "p.dob_text",
        lenient_date(F.col("p.dob_text")).alias("dob"),
    )


def with_rejection_reason(lines: DataFrame) -> DataFrame:
    """Every profile line with ``reason`` it cannot give a full profile, or NULL.

    Reasons, in order: ``bad_id`` (no valid id: headers and blanks included),
    ``short`` (fewer than 10 comma fields) and ``bad_birth_date`` (no date
    under the lenient reader). An extra eleventh field is no reason. A
    per-line projection, usable on a stream as well.
    """
    fields = F.split(F.col("line"), ",", -1)
    reason = (
        F.when(padded_id(F.get(fields, ID)).isNull(), F.lit("bad_id"))
        .when(F.size(fields) < PROFILE_FIELDS, F.lit("short"))
        .when(lenient_date(F.get(fields, DOB)).isNull(), F.lit("bad_birth_date"))
    )
    return lines.withColumn("reason", reason)


def rejected_profile_lines(lines: DataFrame) -> DataFrame:
    """Profile lines that cannot give a complete profile: ``line_id, source_file, reason``."""
    return with_rejection_reason(lines).filter(F.col("reason").isNotNull()).select(
        "line_id", "source_file", "reason"
    )
