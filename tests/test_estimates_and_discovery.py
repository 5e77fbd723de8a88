"""Estimates and discovery jobs against brute force or held-out accuracy."""

from __future__ import annotations

import itertools
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from kinship.operators import estimate, graph
from kinship.plans import catalog
from kinship.session import new_subfolder
from kinship.sources import adjacency
from tests.inputs import make_lines
from tests.test_graph_properties import brute, random_lines


@pytest.fixture(scope="module")
def random_case(spark):
    lines, friends = random_lines(3, users=90)
    clean = {u: {f for f in fs if f != u} for u, fs in friends.items()}
    edges = adjacency.friend_edges(make_lines(spark, lines))
    return clean, edges, brute(clean)


def test_restarts_store_what_they_leave_out(spark, data_dir, monkeypatch):
    made = []
    monkeypatch.setattr(catalog, "new_subfolder", lambda spark, name: made.append(new_subfolder(spark, name)) or made[-1])
    folder = os.path.join(data_dir, "sf0.001")
    pairs = catalog.top_pairs_resume(spark, folder).orderBy("position").collect()
    ages = catalog.lowest_avg_age_resume(spark, folder).orderBy("position").collect()
    rejected, pair_text, skipped, age_text = made
    assert spark.read.parquet(rejected).columns[0] == "line_id"
    assert spark.read.parquet(skipped).first().skipped >= 0
    lines = [r.value for r in spark.read.text(pair_text).collect()]
    assert lines == [f"{r.user_a},{r.user_b}\t{r.mutual_count}\t{r.mutual_friends}" for r in pairs]
    assert [r.value for r in spark.read.text(age_text).collect()] == [f"{r.user_id}\t{r.address}, {r.avg_age}" for r in ages]


def test_approx_top_pairs_exact_when_small(spark, random_case):
    _, edges, (_, shared, _, _) = random_case
    got = [(r.user_a, r.user_b, r.mutual_count) for r in estimate.approx_top_mutual_pairs(edges).orderBy("position").collect()]
    want = sorted(((len(m), p) for p, m in shared.items() if m), key=lambda x: (-x[0], x[1]))[:10]
    assert got == [(p[0], p[1], n) for n, p in want]


def test_approx_median_positions(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    ages = catalog.friend_ages(spark, folder).groupBy("user_id").agg(F.sort_array(F.collect_list("age")).alias("ages"))
    medians = catalog.approx_median_friend_age(spark, folder)
    for r in ages.join(medians, "user_id").collect():
        n = len(r.ages)
        target = math.ceil(n / 2)
        slack = max(1, n / 100)
        positions = [i + 1 for i, a in enumerate(r.ages) if a == r.median_age]
        assert positions and min(abs(p - target) for p in positions) <= slack


def test_age_imputation_beats_median(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    ages = catalog.user_ages(spark, folder)
    train_median = ages.filter(F.col("user_id") % 10 != 0).agg(F.percentile("age", 0.5)).first()[0]
    held = ages.filter(F.col("user_id") % 10 == 0).join(catalog.age_imputation(spark, folder), "user_id")
    row = held.agg(
        F.avg(F.abs(F.col("age") - F.col("predicted_age"))).alias("model"),
        F.avg(F.abs(F.col("age") - F.lit(train_median))).alias("baseline"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert row.n > 0 and row.model <= 0.85 * row.baseline


def test_triangle_estimate_is_exact(spark, random_case):
    _, edges, (_, _, _, triangles) = random_case
    assert estimate.approx_triangle_count(edges).first().triangles == len(triangles)
