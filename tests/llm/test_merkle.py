"""The manifest against a tree built in plain Python, and damaged rows that it must find."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from kinship.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, place int, digest string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree(nodes):
    """The root over the nodes, and for each of them the siblings before and behind on every level."""
    under, steps = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 3)
        for a in runs:
            for k, leaves in enumerate(under[a : a + 3]):
                for i in leaves:
                    steps[i].append((nodes[a : a + k], nodes[a + k + 1 : a + 3]))
        nodes, under = [sha("".join(nodes[a : a + 3])) for a in runs], [sum(under[a : a + 3], []) for a in runs]
    return nodes[0], steps


def made_up_rows(sizes):
    names = [None, "", "a", "b", "ä", "z"]
    return [(10 * i + n, names[n], None if i % 3 else "en", i, None if i % 5 == 4 else f"text {i}\nü", 7, "clash") for n, size in enumerate(sizes) for i in range(size)]


@pytest.mark.parametrize("sizes", [[1], [3, 0, 1], [1, 2, 4, 9, 10, 28]])
def test_manifest(spark, monkeypatch, sizes):
    monkeypatch.setattr(merkle, "BLOCK", 9)
    rows = made_up_rows(sizes)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = {r.doc_id: r for r in merkle.manifest(docs).collect()}
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0])):
        groups.setdefault(row[1], []).append(row)
    trees = [tree([leaf_of(r) for r in group]) for group in groups.values()]
    root, upper = tree([t[0] for t in trees])
    assert len(got) == len(rows)
    for group, (subroot, steps), more in zip(groups.values(), trees, upper):
        for row, own in zip(group, steps):
            proof = sha("".join("".join(a + b) for a, b in own + more))
            assert tuple(got[row[0]]) == (row[0], leaf_of(row), subroot, root, proof, root, True)


def test_damaged_rows_are_found(spark):
    docs = spark.createDataFrame(made_up_rows([5, 1, 13]), SCHEMA)
    text = F.when(F.col("doc_id") % 20 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    received = merkle.leaf_digest([text if c == "text" else F.col(c) for c in merkle.COLUMNS])
    wrong = {r.doc_id for r in merkle.manifest(docs, received=received).where("not verified").collect()}
    assert wrong == {r.doc_id for r in docs.where("doc_id % 20 = 0 and text is not null").collect()}


def test_repeated_rows_null_keys_and_no_rows(spark):
    rows = [(None, "a", None, None, None, 0, ""), (1, "a", "en", 1, "x", 0, ""), (1, "a", "en", 1, "x", 0, ""), (1, "a", "en", 1, "y", 0, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = merkle.manifest(docs).collect()
    assert len(found) == 4 and all(r.verified for r in found)
    assert merkle.manifest(docs.where("false")).collect() == []
