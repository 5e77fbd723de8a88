"""Erases accounts from archived friend-list lines and leaves all other characters as they are.

An id counts wherever it stands: as the user, as a friend, or in a field too many.
Only the places of erased ids are shuffled. A line is rebuilt from the stretches
between them, so the cost of a hub's long line grows with its length alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinship.functions.parsing import java_trim, padded_id, strip_bom
from kinship.session import stage


def _core() -> Column:
    return java_trim(strip_bom(F.col("line")))


def ids_in_lines(lines: DataFrame) -> DataFrame:
    """``user_id``: every id that stands anywhere in the friend-list lines, once."""
    pieces = F.split(_core(), "[\t,]", -1)
    found = lines.select(F.explode(F.transform(pieces, padded_id)).alias("user_id"))
    return found.where("user_id is not null").distinct()


def closed_accounts(archive: DataFrame, lines: DataFrame, profiles: DataFrame) -> DataFrame:
    """``user_id`` of those in the ``archive`` who are neither in today's ``lines`` nor have a profile."""
    open_ids = ids_in_lines(lines).unionByName(profiles.select("user_id"))
    return ids_in_lines(archive).join(open_ids, "user_id", "left_anti")


def _without(field: Column, gone: Column) -> Column:
    """``field`` without its comma-separated pieces at the ascending places ``gone``."""

    def between(pieces: Column) -> Column:
        def stretch(i: Column) -> Column:
            start = F.when(i == 0, 0).otherwise(F.get(gone, i - 1) + 1)
            return F.slice(pieces, start + 1, F.coalesce(F.get(gone, i), F.size(pieces)) - start)

        return F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(gone)), stretch)), ",")

    # The field is split once, not once for each stretch, as the value of a lambda's argument.
    return F.when(gone.isNull(), field).otherwise(F.get(F.transform(F.array(F.split(field, ",", -1)), between), F.lit(0)))


def erase_accounts(archive: DataFrame, closed: DataFrame) -> DataFrame:
    """Every row of ``archive`` without the ids of ``closed``: ``line_id, source_file, line, dropped, erased``.

    ``dropped`` marks the lines of an erased user, which are to go as a whole; ``erased`` is
    the number of ids left out of the others. A byte-order mark, characters up to U+0020 at both
    ends, repeats and bad tokens stay. Repeated ``line_id`` values are separate lines.
    """
    rows = stage(archive.select(F.monotonically_increasing_id().alias("row"), "line_id", "source_file", "line"))
    fields = rows.select("row", F.posexplode(F.split(_core(), "\t", -1)).alias("field", "text"))
    ids = F.transform(F.split("text", ",", -1), padded_id)
    places = fields.select("row", "field", F.posexplode(ids).alias("place", "user_id")).where("user_id is not null")
    by_field = places.join(closed, "user_id").groupBy("row", "field").agg(F.sort_array(F.collect_list("place")).alias("gone"))
    by_row = by_field.groupBy("row").agg(
        F.map_from_entries(F.collect_list(F.struct("field", "gone"))).alias("gone"),
        F.max((F.col("field") == 0) & (F.get("gone", F.lit(0)) == 0)).alias("dropped"),
        F.sum(F.size("gone")).alias("erased"),
    )
    head = F.regexp_extract("line", "^﻿?[\\x00-\\x20]*", 0)
    tail = F.substr(F.col("line"), F.length(head) + F.length(_core()) + 1)
    left = F.transform(F.split(_core(), "\t", -1), lambda text, i: _without(text, F.try_element_at("gone", i)))
    line = F.when(F.col("gone").isNull(), F.col("line")).otherwise(F.concat(head, F.array_join(left, "\t"), tail))
    return rows.join(by_row, "row", "left").select(
        "line_id", "source_file", line.alias("line"), F.coalesce("dropped", F.lit(False)).alias("dropped"), F.coalesce("erased", F.lit(0)).alias("erased")
    )
