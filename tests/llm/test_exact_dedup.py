"""Exact duplicates against a plain grouping of the texts, with odd rows."""

from __future__ import annotations

import hashlib
import re

import pytest

from kinship.llm import exact_dedup

# Made-up texts: copies that differ in white space, ties, other white space that counts, blanks.
TEXTS = ["one two", "one  two\n", "onetwo", "one two", "one two ", None, "", " \t\r\n\x0b\f", "x" * 5000, "x" * 4999 + " x", "x" * 5001, "Ünï", "Ü nï", "\x1fone two"]


def expected(rows):
    letters = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t in rows}
    out = set()
    for i, _ in rows:
        group = [(-len(t or ""), k) for k, t in rows if letters[k] == letters[i]]
        keep = min(group)[1]
        out.add((i, keep, len(group), keep == i, hashlib.sha256(letters[i].encode()).hexdigest()))
    return out


@pytest.mark.parametrize("words", [exact_dedup.BIT_WORDS, 1])
def test_groups_of_equal_texts(spark, monkeypatch, words):
    """Also with so few bits that most of them are set by chance."""
    monkeypatch.setattr(exact_dedup, "BIT_WORDS", words)
    rows = [(100 - i, t) for i, t in enumerate(TEXTS + [f"alone {i}" for i in range(80)])]
    docs = spark.createDataFrame([(i, t, 1, "clash") for i, t in rows], "doc_id long, text string, row int, hash string").repartition(4)
    assert {tuple(r) for r in exact_dedup.exact_duplicates(docs, digest="digest").collect()} == expected(rows)


def test_repeated_rows_and_null_keys(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (None, "c")], "doc_id long, text string")
    rows = exact_dedup.exact_duplicates(docs).collect()
    assert sorted((r.group_size, r.keep_id) for r in rows if r.keep_id) == [(3, 1)] * 3
    assert sum(r.kept for r in rows) == 2


def test_text_keys_and_no_rows(spark):
    docs = spark.createDataFrame([("b", "x"), ("a", "x ")], "doc_id string, text string")
    assert {(r.doc_id, r.keep_id) for r in exact_dedup.exact_duplicates(docs).collect()} == {("a", "a"), ("b", "a")}
    assert exact_dedup.exact_duplicates(docs.where("false")).collect() == []
