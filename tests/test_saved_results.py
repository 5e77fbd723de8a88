"""Reading a stopped run's saved output: committed files only, typed rows,
restarts and the audit of leftovers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T
from kinship.plans import resume

SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)
DONE = "runs/x/top_pairs_temp/part-r-00000"
LEFT = "runs/x/top_pairs_temp/_temporary/0/_temporary/attempt_1/part-r-00000"


def _saved(spark, rows):
    when = dt.datetime(2023, 1, 31, 22, 0)
    return spark.createDataFrame([(i + 1, f, when, line) for i, (f, line) in enumerate(rows)], SCHEMA)


# Made-up saved pair counts: a good line, a count that disagrees with its
# ids, a repeated pair with a larger count, a line cut off in an attempt
# folder, a broken key, and a pair with no ids listed.
PAIRS = [
    (DONE, "1,2\t2\t5,7"),
    (DONE, "3,4\t3\t8,9"),
    (DONE, "1,2\t4\t5,7,9,11"),
    (LEFT, "5,6\t9\t1,2,3"),
    (DONE, "x,2\t1\t3"),
    (DONE, " 7,8\t1 "),
]

# Made-up saved friend ages: two identical lines, an empty age, a broken user
# and a cut-off attempt line.
AGES = [
    ("runs/x/avg_age_temp/part-r-00000", "1\t30"),
    ("runs/x/avg_age_temp/part-r-00000", "1\t30"),
    ("runs/x/avg_age_temp/part-r-00000", "1\t41"),
    ("runs/x/avg_age_temp/part-r-00000", "2\t"),
    ("runs/x/avg_age_temp/part-r-00000", "y\t20"),
    ("runs/x/avg_age_temp/_temporary/part-r-00000", "3\t1"),
]


def test_top_pairs_resume(spark):
    rows = [tuple(r) for r in resume.top_pairs_resume(_saved(spark, PAIRS)).orderBy("position").collect()]
    assert rows == [(1, 1, 2, 4, "5,7,9,11"), (2, 3, 4, 3, "8,9"), (3, 7, 8, 1, "")]
