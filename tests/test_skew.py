"""With sort-merge joins forced and skew splitting made aggressive, the hub's
partitions are split and the results do not change."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tests.inputs import make_lines
from tests.test_graph_properties import brute, random_lines

from kinship.operators import graph, people, social
from kinship.plans import reports
from kinship.session import SMALL_TASKS_CONF, small_tasks
from kinship.sources import adjacency, landing

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_hub_split_keeps_results(spark):
    lines, friends = random_lines(5, users=120)
    clean = {u: {f for f in fs if f != u} for u, fs in friends.items()}
    _, shared, _, _ = brute(clean)
    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    try:
        for k, v in SKEW_CONF.items():
            spark.conf.set(k, v)
        df = reports.mutual_friends(make_lines(spark, lines))
        got = {(r.user_a, r.user_b): r.mutual_friends for r in df.collect()}
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert got == {p: ",".join(map(str, m)) for p, m in shared.items() if m}
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert "skew=true" in plan


def joins(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {kind for kind in ("ShuffledHashJoin", "SortMergeJoin", "BroadcastHashJoin") if kind in plan}


def test_pairs_of_a_hub_are_not_sorted_for_their_degrees(spark):
    edges = spark.createDataFrame([(1, 2), (2, 1), (1, 3), (4, 1), (4, 3)], "user_id long, friend_id long")
    summary = graph.pair_summary(edges)
    assert joins(summary) == {"ShuffledHashJoin"}
    assert sorted(map(tuple, summary.collect())) == [(1, 2, True, 2, 1, 2), (1, 3, False, 2, None, 2), (1, 4, False, None, 2, 2), (3, 4, False, None, 2, 2)]


def test_listings_of_a_hub_are_not_sorted_for_their_ages(spark):
    listings = spark.createDataFrame([(2, 1), (3, 1), (3, 1), (3, 9)], "user_id long, friend_id long")
    rows = people.friend_ages(listings, spark.createDataFrame([(1, 40)], "user_id long, age long"))
    assert joins(rows) == {"ShuffledHashJoin"}
    assert sorted(map(tuple, rows.collect())) == [(2, 1, 40), (3, 1, 40), (3, 1, 40)]


def test_friendships_of_a_hub_are_not_sorted_for_their_cities(spark):
    friendships = spark.createDataFrame([(1, 2), (1, 3)], "user_a long, user_b long")
    shares = social.same_city_friend_share(friendships, spark.createDataFrame([(1, "Rome"), (2, "rome"), (3, "Bonn")], "user_id long, city string"))
    assert joins(shares) == {"ShuffledHashJoin"}
    assert sorted(map(tuple, shares.collect())) == [(1, 2, 1, 0.5), (2, 1, 1, 1.0), (3, 1, 0, 0.0)]


def test_no_task_parses_too_many_lines(spark, tmp_path, monkeypatch):
    spark.range(1000).selectExpr("string(id) line").write.parquet(f"{tmp_path}/adjacency_lines.parquet")
    monkeypatch.setattr(landing, "TASK_LINES", 50)
    lines = landing.read_adjacency_lines(spark, str(tmp_path))
    assert lines.rdd.getNumPartitions() == 20 and lines.distinct().count() == 1000


def test_lists_of_a_hub_are_not_sorted_to_find_shared_friends(spark):
    edges = spark.createDataFrame([(1, 2), (2, 1), (1, 3), (3, 1), (2, 3)], "user_id long, friend_id long")
    pairs = spark.createDataFrame([(1, 2, 2, 2), (1, 3, 2, 1)], "user_a long, user_b long, deg_a long, deg_b long")
    shared = graph.shared_listings(pairs, edges)
    assert "ShuffledHashJoin" in joins(shared)
    assert sorted(map(tuple, shared.collect())) == [(1, 2, 3)]


def test_a_large_row_group_is_spread(spark, tmp_path, monkeypatch):
    spark.range(0, 1000, 1, 1).selectExpr("string(id) line").write.parquet(f"{tmp_path}/adjacency_lines.parquet")
    monkeypatch.setattr(landing, "LEAST_LINES", 100)
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64")
    try:
        lines = landing.read_adjacency_lines(spark, str(tmp_path))
        each = lines.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set(size, before)
    assert sum(r["count"] for r in each) == 1000 and max(r["count"] for r in each) < 500


def test_shared_friends_of_a_whole_graph(spark):
    # 9 is listed by everyone and lists 1 only; 3 does not list 2 back.
    listed = {1: [2, 3, 9], 2: [1, 3, 9], 3: [1, 9], 9: [1]}
    edges = spark.createDataFrame([(u, f) for u, friends in listed.items() for f in friends], "user_id long, friend_id long")
    shared = graph.shared_neighbours(graph.pair_summary(edges))
    assert sorted(map(tuple, shared.collect())) == [(1, 2, 3), (1, 2, 9), (1, 3, 9)]


def test_the_task_that_parses_a_hub_line_does_not_hold_its_ids(spark):
    edges = adjacency.friend_edges(make_lines(spark, ["1\t2,3,2,1", "1\t3", "2\t1"]))
    plan = edges._jdf.queryExecution().executedPlan().toString()
    # Plans are printed last step first: nothing is grouped before the ids are dealt out.
    assert plan.rindex("HashAggregate") < plan.index("Exchange hashpartitioning")
    assert sorted(map(tuple, edges.collect())) == [(1, 2), (1, 3), (2, 1)]


def test_small_tasks_read_little_each_and_settings_return(spark, tmp_path):
    spark.range(0, 4_000_000, 1, 1).selectExpr("xxhash64(id) id").write.parquet(f"{tmp_path}/ids")
    before = {key: spark.conf.get(key) for key in SMALL_TASKS_CONF}

    def scan_tasks(session):
        return session.read.parquet(f"{tmp_path}/ids").rdd.getNumPartitions(), {key: session.conf.get(key) for key in SMALL_TASKS_CONF}

    tasks, settings = small_tasks(scan_tasks)(spark)
    assert tasks >= 4 and settings == SMALL_TASKS_CONF
    with pytest.raises(ZeroDivisionError):
        small_tasks(lambda session: 1 / 0)(spark)
    assert {key: spark.conf.get(key) for key in SMALL_TASKS_CONF} == before
