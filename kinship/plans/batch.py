"""Entry points that run the four reports from input paths to text folders.

All take the friend-list and profile inputs by path, an output root and the day
ages are computed on. They check that none of the output folders exists before
anything is written, and write each report as text in its own line layout.

* ``run_reports`` reads landing tables and returns the number of lines of each report.
* ``run_text_reports`` reads text files and returns every line written.
* ``run_strict_reports`` refuses a report whose input has a bad id.

Tables staged on the way are deleted at the end. Two more write text files of another kind, also to new folders only:

* ``run_export`` writes friend lists and profiles for programs that read 32-bit ids.
* ``run_erasure`` writes archived friend lists without the accounts closed since.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinship.operators.erasure import closed_accounts, erase_accounts
from kinship.operators.export import numbered_lines, numbered_users, people_with_birth_dates
from kinship.plans import reports
from kinship.session import stage, tidy
from kinship.sources import strict
from kinship.sources.text import read_lines, write_lines, write_results

REPORTS = ["mutual_friends", "top_mutual_pairs", "mutual_friend_details", "lowest_avg_friend_age"]
EXPORTS = ["friends", "profiles"]
TOP_LISTS = ["top_mutual_pairs", "lowest_avg_friend_age"]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def new_folders(spark: SparkSession, output_root: str, names: list[str] = REPORTS) -> dict[str, str]:
    """The folder of each of ``names`` under ``output_root``; fails if one of them exists."""
    targets = {name: f"{output_root.rstrip('/')}/{name}" for name in names}
    if taken := [path for path in targets.values() if _exists(spark, path)]:
        raise FileExistsError(f"output folders already exist: {taken}")
    return targets


def write_reports(adjacency_lines: DataFrame, profile_lines: DataFrame, targets: dict[str, str], as_of: str) -> None:
    """Write the reports that ``targets`` names to its folders."""
    by_age = "lowest_avg_friend_age"
    found = reports.shared_friend_reports(adjacency_lines, profile_lines) if set(targets) - {by_age} else {}
    if by_age in targets:
        found[by_age] = reports.lowest_avg_friend_age(adjacency_lines, profile_lines, as_of)
    for name, path in targets.items():
        write_results(found[name], path, name, single_file=name in TOP_LISTS)


def report_lines(spark: SparkSession, targets: dict[str, str]) -> DataFrame:
    """``report, line``: every line in the folders of ``targets``. Only a line feed ends a line."""
    read = spark.read.option("lineSep", "\n")
    each = [read.text(path).select(F.lit(name).alias("report"), F.col("value").alias("line")) for name, path in targets.items()]
    return reduce(DataFrame.unionByName, each)


def _row_counts(spark: SparkSession, targets: dict[str, str]) -> dict[str, int]:
    counted = report_lines(spark, targets).groupBy("report").count().collect() if targets else []
    return dict.fromkeys(targets, 0) | {r["report"]: r["count"] for r in counted}


@tidy
def run_reports(
    spark: SparkSession, adjacency_path: str, profile_path: str, output_root: str, as_of: str = reports.AS_OF
) -> DataFrame:
    """Write the four reports over landing tables under ``output_root``; return ``report, rows``."""
    targets = new_folders(spark, output_root)
    write_reports(spark.read.parquet(adjacency_path), spark.read.parquet(profile_path), targets, as_of)
    return spark.createDataFrame(list(_row_counts(spark, targets).items()), "report string, rows bigint")


@tidy
def _write_text_reports(spark: SparkSession, friends_path: str, profiles_path: str, targets: dict[str, str], as_of: str) -> DataFrame:
    """Write the reports that ``targets`` names over folders of text files; return ``report, path``."""
    write_reports(read_lines(spark, friends_path), read_lines(spark, profiles_path), targets, as_of)
    return spark.createDataFrame(list(targets.items()), "report string, path string")


def run_text_reports(
    spark: SparkSession, friends_path: str, profiles_path: str, output_root: str, as_of: str = reports.AS_OF
) -> DataFrame:
    """Write the four reports over folders of text files under ``output_root``; return ``report, line``.

    The lines are read from the new folders, and are not stored a second time.
    """
    targets = new_folders(spark, output_root)
    _write_text_reports(spark, friends_path, profiles_path, targets, as_of)
    return report_lines(spark, targets)


@tidy
def run_strict_reports(
    spark: SparkSession, adjacency_path: str, profile_path: str, output_root: str, as_of: str = reports.AS_OF
) -> DataFrame:
    """Write those reports whose input has no bad id; return ``report, bad_lines, rows`` of all four.

    One pass over each input counts the lines with a bad id under either reading,
    before any report runs. A refused report writes no folder and has null ``rows``.
    """
    targets = new_folders(spark, output_root)
    friends, people = spark.read.parquet(adjacency_path), spark.read.parquet(profile_path)
    pairs, loose = friends.agg(F.count_if(strict.bad_pair_list("line")), F.count_if(strict.bad_loose_list("line"))).first()
    (profiles,) = people.agg(F.count_if(strict.bad_profile("line"))).first()
    bad = {name: loose + profiles if name == "lowest_avg_friend_age" else pairs for name in REPORTS}
    accepted = {name: path for name, path in targets.items() if not bad[name]}
    write_reports(friends, people, accepted, as_of)
    rows = _row_counts(spark, accepted)
    return spark.createDataFrame([(name, bad[name], rows.get(name)) for name in REPORTS], "report string, bad_lines bigint, rows bigint")


@tidy
def run_export(friendships: DataFrame, profiles: DataFrame, output_root: str) -> DataFrame:
    """Write friend lists and profiles with users numbered from 1; return ``file, user_id, line``.

    ``friends`` and ``profiles`` under ``output_root`` get the lines as text, and ``numbers`` the
    table of ``position`` and ``user_id``. Only friends who both have a birth date are exported.
    """
    spark = friendships.sparkSession
    targets = new_folders(spark, output_root, [*EXPORTS, "numbers"])
    pairs, people = people_with_birth_dates(friendships, profiles)
    pairs = stage(pairs)
    numbered_users(pairs).write.parquet(targets["numbers"])
    lines = stage(numbered_lines(pairs, people, spark.read.parquet(targets["numbers"])))
    for name in EXPORTS:
        write_lines(lines.where(F.col("file") == name), "line", targets[name])
    return lines


@tidy
def run_erasure(archive: DataFrame, lines: DataFrame, profiles: DataFrame, output_root: str) -> DataFrame:
    """Write the ``archive`` of friend-list lines without closed accounts; return ``line_id, source_file, line``.

    The lines go to ``lines`` under ``output_root``, in one folder for each source file. ``counts``
    gets one row: how many ``accounts``, whole ``lines`` and single ``listings`` were erased.
    """
    targets = new_folders(archive.sparkSession, output_root, ["lines", "counts"])
    closed = stage(closed_accounts(archive, lines, profiles))
    rows = stage(erase_accounts(archive, closed))
    lines_gone, listings_gone = rows.agg(F.count_if("dropped"), F.sum(F.when(F.col("dropped"), 0).otherwise(F.col("erased")))).first()
    counts = [(closed.count(), lines_gone, listings_gone or 0)]
    archive.sparkSession.createDataFrame(counts, "accounts bigint, lines bigint, listings bigint").write.parquet(targets["counts"])
    left = rows.where(~F.col("dropped")).select("line_id", "source_file", "line")
    # Lines of one file go together to few tasks, but a large file is split.
    left.select("source_file", "line").hint("rebalance", "source_file").write.partitionBy("source_file").text(targets["lines"])
    return left
