"""Positions in a global order keep every row, however adaptive execution merges partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from kinship.functions import parsing
from kinship.operators import traversal


def test_long_chain_is_one_component(spark):
    chain = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    roots = traversal.component_roots(chain).collect()
    assert {(r.node, r.root) for r in roots} == {(i, 0) for i in range(1, 201)}


def test_line_separators_do_not_end_an_id(spark):
    # Deliberately corrupted ids, made up for the test.
    tokens = spark.createDataFrame([("7\u0085",), ("7\u2028",), ("7\n",), ("7",)], "t string")
    got = tokens.select(parsing.padded_id(F.col("t")), parsing.strict_id(F.col("t"))).collect()
    assert [tuple(r) for r in got] == [(None, None), (None, None), (7, None), (7, 7)]
