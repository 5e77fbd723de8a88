"""Near words against the definition, over all pairs of an invented vocabulary."""

from __future__ import annotations

import random

from kinship.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def invented_words() -> dict[str, int]:
    """Words over few letters, so that many are near, with runs of one letter and very long words."""
    pick = random.Random(3)
    words = {"".join(pick.choices("abé", k=pick.randint(7, 9))) for _ in range(700)}
    words |= {"a" * n for n in range(7, 12)} | {"x" * 2999, "x" * 3000, "x" * 1500 + "y" + "x" * 1499}
    return {w: pick.randint(2, 9) * 10 ** pick.randint(0, 3) for w in words}


def test_near_words(spark, monkeypatch):
    words = invented_words()
    vocabulary = spark.createDataFrame(list(words.items()), "word string, n long")
    want = {(a, b, words[b]) for a in words for b in words if near(a, b)}
    for size in (spelling.BLOCK_WORDS, 500):
        monkeypatch.setattr(spelling, "BLOCK_WORDS", size)
        rows = [tuple(r) for r in spelling.near_words(vocabulary).collect()]
        assert len(rows) == len(set(rows)) and set(rows) == want


def test_forms_and_roots(spark):
    texts = ["receive " * 300, "RECEIVE, recieve_receve " * 2 + "receve " * 20, "reçeive Reçeive", "seldomly", None, "", "1234567 a b"]
    docs = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n int")
    rows = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(docs.repartition(3)).collect()}
    assert rows == {
        "receive": (None, "receive", 302, 1, None),
        "recieve": (None, "recieve", 2, 0, None),
        "reçeive": ("receive", "receive", 2, 1, 302),
    }


def test_chains_of_forms(spark):
    counts = {"aaaaaaa": 5000, "aaaaaab": 400, "aaaaabb": 30, "aaaabbb": 2}
    docs = spark.createDataFrame([(" ".join([w] * n),) for w, n in counts.items()], "text string")
    rows = {r.word: (r.form, r.root) for r in spelling.spelling_variants(docs).collect()}
    assert rows["aaaabbb"] == ("aaaaabb", "aaaaaaa") and rows["aaaaaaa"] == (None, "aaaaaaa")
    assert spelling.spelling_variants(docs.where("false")).collect() == []
