"""Readers for the raw landing tables.

A landing table holds one row per text line of a landed file, plus its
metadata (``line_id``, ``source_file``, ``ingested_at`` or ``written_at``).
The tables are Parquet, so Spark prunes columns and pushes filters into the
scan; the readers below only select and never collect.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinship.functions.parsing import is_committed

ADJACENCY = "adjacency_lines"
PRIOR_ADJACENCY = "prior_adjacency_lines"
PROFILES = "profile_lines"
SAVED_PAIR_COUNTS = "saved_pair_counts"
SAVED_FRIEND_AGES = "saved_friend_ages"


# Most lines that one task parses: their ids are held in memory to drop repeats.
TASK_LINES = 1_000_000
# Partitions of so few lines are parsed as they are.
LEAST_LINES = 100_000


def table_path(base: str, name: str) -> str:
    """Location of landing table ``name`` under the folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, spread: bool = True) -> DataFrame:
    """Read one landing table from ``base``.

    With ``spread`` (the default), a table that a few tasks would parse is spread
    round-robin over the default parallelism first, or over as many partitions as
    it takes for at most ``TASK_LINES`` lines in each. Lines are counted in each
    partition: a large row group is read by one task, however many share its file.
    """
    df = spark.read.parquet(table_path(base, name))
    if spread:
        each = df.groupBy(F.spark_partition_id()).count()
        lines, most = each.agg(F.sum("count"), F.max("count")).first()
        wanted = max(spark.sparkContext.defaultParallelism, ceil((lines or 0) / TASK_LINES))
        if df.rdd.getNumPartitions() < wanted or most > max(2 * lines / wanted, LEAST_LINES):
            df = df.repartition(wanted)
    return df


def read_adjacency_lines(spark: SparkSession, base: str) -> DataFrame:
    """Friend-list lines."""
    return read_table(spark, base, ADJACENCY)


def read_profile_lines(spark: SparkSession, base: str) -> DataFrame:
    """Profile lines."""
    return read_table(spark, base, PROFILES)


def committed_lines(lines: DataFrame) -> DataFrame:
    """Keep the lines of committed files only.

    A stopped run leaves partial output under ``_temporary/`` (or other
    ``_``/``.``-prefixed folders); those lines may be cut off or repeat
    committed lines, so restarts must ignore them.
    """
    return lines.filter(is_committed(lines.source_file))
