"""Accounts of one person in spite of typing differences.

Two accounts match if they have the same birth date and their names and addresses
are at most two edits apart. Of three parts of a text, two edits leave one as it is,
and move it by no more than the edits beside it. So each text is indexed by its three
parts and looked up by the pieces of texts of like length, in one equi-join. Only
those that share a part are compared, and equal texts count as one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinship.operators.traversal import component_roots
from kinship.session import stage, tidy

EDITS = 2


def account_text():
    """Name, street and city in lower case, with one space for each run of characters up to U+0020."""
    parts = F.concat_ws(" ", *(F.coalesce(F.col(c), F.lit("")) for c in ("name", "street", "city")))
    return F.trim(F.lower(F.regexp_replace(parts, r"[\x00-\x20]+", " ")))


def _part(number: int, size: Column, shift: int = 0) -> Column:
    """Part ``number`` of a text of ``size`` characters, or what stands there in another one ``shift`` further on."""
    start, end = (F.floor(size * n / (EDITS + 1)).cast("int") for n in (number, number + 1))
    inside = start + shift >= 0
    text = F.when(inside, F.substring("text", start + shift + 1, end - start))
    return F.when(inside, F.xxhash64(size, F.lit(number), text))


def matches(texts: DataFrame) -> DataFrame:
    """``a, b``: ids of different ``texts`` (``id, dob, text``) of one birth date at most ``EDITS`` edits apart."""
    size = F.length("text")
    own = [_part(n, size) for n in range(EDITS + 1)]
    # The other text is no longer than this one. Edits before a part move it, and those behind make up the rest.
    pieces = [
        _part(n, size - shorter, shift)
        for shorter in range(EDITS + 1)
        for shift in range(-EDITS, EDITS + 1)
        if abs(shift) + abs(shorter - shift) <= EDITS
        for n in range(EDITS + 1)
    ]
    index = texts.select("dob", F.explode(F.array(*own)).alias("part"), F.col("id").alias("a"), F.col("text").alias("text_a"))
    lookups = texts.select("dob", F.explode(F.array_distinct(F.array(*pieces))).alias("part"), F.col("id").alias("b"), F.col("text").alias("text_b"))
    near = index.join(lookups, ["dob", "part"]).where("a != b")
    return near.where(F.levenshtein("text_a", "text_b", EDITS) >= 0).select("a", "b").distinct()


@tidy
def duplicate_accounts(accounts: DataFrame) -> DataFrame:
    """``user_id, person_id`` of every account that matches another one.

    ``accounts`` has ``user_id, name, street, city, dob``; those without a birth date match nobody.
    ``person_id`` is the smallest id that a chain of matches leads to, the account's own included.
    """
    written = stage(accounts.where("dob is not null").select("user_id", "dob", account_text().alias("text")))
    texts = stage(written.groupBy("dob", "text").agg(F.min("user_id").alias("id"), F.count("*").alias("accounts")))
    roots = stage(component_roots(matches(texts)))
    linked = roots.unionByName(roots.select(F.col("root").alias("node"), "root")).distinct()
    named = texts.join(linked, F.col("id") == F.col("node"), "left").where("accounts > 1 or root is not null")
    people = named.select("dob", "text", F.coalesce("root", "id").alias("person_id"))
    return written.join(people, ["dob", "text"]).select("user_id", "person_id")
