"""Text files in and out: the line-oriented form the jobs exchange.

Readers turn a folder of text files into a landing-style lines frame
(``line_id, source_file, line``) that every parser in ``kinship.sources``
accepts, so text and Parquet landings share one code path. Writers emit one
line per row into a new folder and fail if it already exists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinship.operators.ranking import pair_key_text
from kinship.plans.reports import line_layouts
from kinship.sources import saved
from kinship.sources.adjacency import load_friend_graph, loose_listings
from kinship.sources.profiles import load_profiles


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` with ``line_id`` and ``source_file``.

    ``line_id`` is unique but carries no order, like the landing tables'.
    Spark's file listing skips names starting with ``_`` or ``.``, so the
    uncommitted ``_temporary`` output of a stopped run is never read.
    """
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    return raw.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.input_file_name().alias("source_file"),
        F.col("value").alias("line"),
    )


def write_lines(
    df: DataFrame, line: str, path: str, order: Sequence[str] = (), single_file: bool = False
) -> None:
    """Write ``line`` (a SQL expression over ``df``) as text to a new folder.

    Rows are globally sorted by ``order`` first (a range-partitioned sort, so
    part files concatenate in order). ``single_file`` merges the output into
    one part for small results such as top-k reports. Fails if ``path``
    exists.
    """
    out = df
    if order:
        out = out.orderBy(*order)
    out = out.select(F.expr(line).alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").text(path)


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """Friend-list text files, strictly read: one pooled friend list per user."""
    return load_friend_graph(read_lines(spark, path))


def read_adjacency_loose(spark: SparkSession, path: str) -> DataFrame:
    """Friend-list text files in the loose dialect: one row per listing."""
    return loose_listings(read_lines(spark, path))


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Profile text files: one typed profile per user id."""
    return load_profiles(read_lines(spark, path))


def read_results(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Saved results of a first job step, from committed files under ``path``.

    ``layout`` is ``pair_counts`` (``A,B<TAB>N<TAB>ids``) or ``friend_ages``
    (``USER<TAB>AGE``).
    """
    lines = read_lines(spark, path)
    if layout == "pair_counts":
        return saved.read_saved_pair_counts(lines)
    if layout == "friend_ages":
        return saved.read_saved_friend_ages(lines)
    raise ValueError(f"unknown layout {layout!r}")


def write_results(df: DataFrame, path: str, layout: str, single_file: bool = False) -> None:
    """Write a report's rows as text in that report's line layout.

    ``layout`` names one of the four reports (``mutual_friends``,
    ``top_mutual_pairs``, ``mutual_friend_details``, ``lowest_avg_friend_age``).
    Fails if ``path`` exists.
    """
    order, line = line_layouts()[layout]
    if "key_text" in order and "key_text" not in df.columns:
        df = df.withColumn("key_text", pair_key_text())
    write_lines(df, line, path, order, single_file)
