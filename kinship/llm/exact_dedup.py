"""Exact duplicates by progressive refinement, in built-in expressions only.

Two texts are equal when they are the same without their white space. Texts are
grouped by length, within a length by a hash of their first characters, and only
those that still share both are hashed whole. Which of them share both stands in
a table of bits of bounded size that every task holds, so no text is ever moved.
A bit may be set by chance. That costs one more hash and changes no result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinship.session import stage, tidy

BLANKS = " \t\n\x0b\f\r"
PREFIX_CHARS = 64
# Words of 64 bits in the table that every task holds: 8 MB of bits.
BIT_WORDS = 1 << 20


def without_blanks(text: Column) -> Column:
    """The text without its white space; a null text is an empty one."""
    return reduce(lambda kept, blank: F.replace(kept, F.lit(blank), F.lit("")), BLANKS, F.coalesce(text, F.lit("")))


@tidy
def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", digest: str | None = None) -> DataFrame:
    """``key``, ``keep_id``, ``group_size`` and ``kept`` of every row of ``docs``.

    Of equal texts, the row with the longest original text stays, then the one
    with the smallest key; ``keep_id`` is its key. A null key comes last. Of
    repeated rows that tie in all of this, one stays. Null, empty and blank texts
    are all equal. ``digest`` names a further column with the SHA-256 of each text
    without white space; then every text is hashed whole, copy or not.
    """
    bits = BIT_WORDS * 64
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.length(text), F.lit(0)).alias("chars"), without_blanks(F.col(text)).alias("letters"))
    place = F.pmod(F.xxhash64(F.length("letters"), F.left("letters", F.lit(PREFIX_CHARS))), F.lit(bits))
    starts = rows.select(F.length("letters").alias("length"), F.xxhash64(F.left("letters", F.lit(PREFIX_CHARS))).alias("start"), place.alias("place"))
    shared = starts.groupBy("length", "start").agg(F.count("*").alias("n"), F.min("place").alias("place")).where("n > 1")
    table = shared.groupBy(F.expr("place div 64").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, int(place % 64))")).alias("bits"))

    whole = F.sha2("letters", 256)
    met = rows.withColumn("place", place).withColumn("word", F.expr("place div 64")).join(F.broadcast(stage(table)), "word", "left")
    suspect = F.coalesce(F.getbit("bits", F.expr("int(place % 64)")), F.lit(0)) == 1
    more = [] if digest is None else [whole.alias(digest)]
    hashed = stage(met.select("key", "chars", F.when(suspect, F.unhex(whole)).alias("hash"), F.monotonically_increasing_id().alias("row"), *more))

    best = F.min(F.struct(-F.col("chars"), F.col("key").isNull(), "key", "row"))
    groups = hashed.where("hash is not null").groupBy("hash").agg(best.alias("best"), F.count("*").alias("group_size"))
    columns = [F.col("key").alias(key), "keep_id", "group_size", "kept", *([] if digest is None else [digest])]
    alone = hashed.where("hash is null").withColumns({"keep_id": F.col("key"), "group_size": F.lit(1).cast("long"), "kept": F.lit(True)})
    together = hashed.join(groups, "hash").withColumns({"keep_id": F.col("best.key"), "kept": F.col("best.row") == F.col("row")})
    return alone.select(*columns).unionByName(together.select(*columns))
