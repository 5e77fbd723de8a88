"""A Merkle tree over the rows of a dataset, and each row's proof of belonging to it.

Every row is hashed into a leaf. The leaves of a group, in order of their key, are
hashed three by three into parents until one node is left, and those of all groups
likewise into the root. Whoever holds only the root can check any single row with
the siblings on its way up.

Levels are built one after another. In a level, columns at fixed distances before
and behind each node (lag and lead) are its siblings, as far as its slot and the
length of its run allow; the first node of each run hashes the parent. Windows span
a bounded block of neighbours, so a group with most of the rows is spread as well.
On the way back down, each node hands the steps above it to its children.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinship.session import stage, tidy

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 3
# Nodes that one window sorts together: a multiple of FANOUT, so that no run is cut.
BLOCK = FANOUT**8


def leaf_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 over the values in order, each with its length in bytes before it; a null is a dash."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def with_places(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Add ``place``, from 0 in ``order`` within the ``group``, and the group's ``size``.

    Groups of any size are sorted in ranges, each range in a task of its own.
    """
    ranged = stage(rows.repartitionByRange(group, *order).withColumn("part", F.spark_partition_id()))
    runs = ranged.groupBy("part", group).agg(F.count("*").alias("n"))
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("part", group, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("skipped"), F.sum("n").over(Window.partitionBy(group)).alias("size"))
    own = F.row_number().over(Window.partitionBy("part", group).orderBy(*order)) - 1
    return ranged.withColumn("own", own).join(runs, ["part", group]).withColumn("place", F.col("skipped") + F.col("own")).drop("part", "own", "skipped")


def level_of(nodes: DataFrame) -> DataFrame:
    """Add ``before`` and ``behind``, the joined digests of each node's siblings; null where a group is down to one node."""
    window = Window.partitionBy("group", F.expr(f"place div {BLOCK}")).orderBy("place")
    slot = F.col("place") % FANOUT
    run = F.least(F.lit(FANOUT), F.col("size") - F.col("place") + slot)
    near = range(1, FANOUT)
    before = F.concat(*(F.when(slot >= i, F.lag("digest", i).over(window)).otherwise("") for i in reversed(near)))
    behind = F.concat(*(F.when(slot + i < run, F.lead("digest", i).over(window)).otherwise("") for i in near))
    return nodes.withColumns({"before": F.when(F.col("size") > 1, before), "behind": F.when(F.col("size") > 1, behind)})


def parents_of(level: DataFrame) -> DataFrame:
    """The nodes above a level, hashed by the first node of each run; a group's last node stays as it is."""
    digest = F.when(F.col("size") > 1, F.sha2(F.concat("digest", "behind"), 256)).otherwise(F.col("digest"))
    up = level.where(F.col("place") % FANOUT == 0)
    return up.select("group", F.expr(f"place div {FANOUT}").alias("place"), F.ceil(F.col("size") / FANOUT).alias("size"), digest.alias("digest"))


def climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels until each group has one node, from the lowest up, and those last nodes."""
    levels, most = [], nodes.agg(F.max("size")).first()[0] or 0
    while most > 1 or not levels:
        levels.append(stage(level_of(nodes)))
        nodes, most = parents_of(levels[-1]), -(-most // FANOUT)
    return levels, nodes


def descend(levels: list[DataFrame], top: DataFrame) -> DataFrame:
    """The lowest level's nodes with the ``steps`` (siblings before and behind) from each to the root.

    ``top`` has the steps from each group's last node on; its other columns are handed down too.
    """
    for level in reversed(levels):
        own = F.when(F.col("before").isNotNull(), F.array(F.struct("before", "behind"))).otherwise(F.array())
        above = top.withColumnsRenamed({"place": "up", "steps": "above"})
        nodes = level.withColumn("up", F.expr(f"place div {FANOUT}")).join(above, ["group", "up"])
        top = nodes.withColumn("steps", F.concat(own, "above")).drop("up", "above", "before", "behind", "size", "digest")
    return top


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf leads to with the siblings on its way up."""
    return F.aggregate(steps, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["behind"]), 256))


@tidy
def manifest(docs: DataFrame, columns: Sequence[str] = COLUMNS, key: str = "doc_id", group: str = "source", received: Column | None = None) -> DataFrame:
    """Each row's ``leaf``, its group's ``subroot``, the ``root``, and the digest of the proof that leads there.

    ``proof_sha256`` is the hash of the siblings in order. ``received`` is the leaf
    digest of the row as it arrived elsewhere (by default the row's own);
    ``folded_root`` is what it leads to, and ``verified`` whether that is the root.
    A null group comes first, and a null key is the first of its group. Rows with
    one key are ordered by their digest; repeated rows have a leaf each. An empty
    table has no root and gives no rows.
    """
    own = leaf_digest([F.col(c) for c in columns])
    name = F.coalesce(F.concat(F.lit("+"), F.col(group).cast("string")), F.lit(""))
    leaves = docs.select(F.col(key).alias("key"), name.alias("group"), own.alias("leaf"), (own if received is None else received).alias("received"))
    levels, last = climb(stage(with_places(stage(leaves), "group", ["key", "leaf"]).withColumn("digest", F.col("leaf"))))

    subroots = last.select(F.lit("").alias("group"), F.col("group").alias("of"), "digest", F.col("digest").alias("subroot"))
    upper, root = climb(stage(with_places(subroots, "group", ["of"])))
    no_steps = F.array().cast("array<struct<before:string,behind:string>>")
    tops = descend(upper, root.select("group", "place", F.col("digest").alias("root"), no_steps.alias("steps")))
    rows = descend(levels, tops.select(F.col("of").alias("group"), F.lit(0).cast("long").alias("place"), "subroot", "root", "steps"))

    siblings = F.array_join(F.transform("steps", lambda step: F.concat(step["before"], step["behind"])), "")
    folded = rows.withColumns({"proof_sha256": F.sha2(siblings, 256), "folded_root": fold(F.col("received"), F.col("steps"))})
    return folded.select(F.col("key").alias(key), "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
