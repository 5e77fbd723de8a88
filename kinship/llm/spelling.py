"""Spelling variants of the words of a corpus, found with FM-indexes over its vocabulary.

Two words are near if one inserted, deleted or replaced character turns one into
the other. Then one half of the first word stands unchanged at the same end of the
second. So each word is searched for from both ends: the half at that end must
match exactly, and the other may hold the one error. A search narrows an interval
of suffix ranks character by character; the rank that is left names the word found.

Words are dealt into blocks by the halves that a match must share, so each block
has a small index of its own, and no pair of words is compared outright.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinship.session import discard, stage, tidy

LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHORTEST = 7
SEEN = 2
# A word is a variant of a near word that is this many times as frequent.
FREQUENCY = 10
# Entries of one index, about.
BLOCK_WORDS = 50_000


class SuffixRanks:
    """An FM-index over words, each between delimiters, that are matched from their first character on.

    Characters are small numbers from 1 on; 0 is the delimiter. The text holds the
    words backwards, as an FM-index extends a match to the left.
    """

    def __init__(self, words: list[np.ndarray]):
        text = np.concatenate([np.concatenate([[0], w[::-1]]) for w in words] + [[0]]).astype(np.int64)
        self.size = n = len(text)
        rank, width = text, 1
        while True:
            follows = np.zeros(n, np.int64)
            follows[: n - width] = rank[width:] + 1 if width < n else 0
            order = np.argsort(rank * (n + 2) + follows, kind="stable")
            pair = (rank * (n + 2) + follows)[order]
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.concatenate([[0], pair[1:] != pair[:-1]]))
            width *= 2
            if rank[order[-1]] == n - 1:
                break
        self.before = text[order - 1]
        # Rows in order of the character before them: a place in this list is a rank one step on.
        self.steps = np.sort(self.before * (n + 1) + np.arange(n))
        self.word_at = (np.cumsum(text == 0) - 1)[order]

    def step(self, character: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of ranks after one more character."""
        at = character * (self.size + 1)
        return np.searchsorted(self.steps, at + low), np.searchsorted(self.steps, at + high)


def search(words: list[np.ndarray], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j) of words where one error behind the first ``exact[i]`` characters turns word i into word j.

    ``exact`` is negative for words that are only searched in. All searches go on in step.
    """
    index = SuffixRanks(words)
    length = np.array([len(w) for w in words])
    start = np.concatenate([[0], np.cumsum(length + 1)])[:-1]
    flat = np.concatenate([np.concatenate([w, [0]]) for w in words]).astype(np.int64)
    delimiters, letters = len(words) + 1, int(flat.max())

    who = np.flatnonzero(exact >= 0)
    at, low, high = np.zeros(len(who), np.int64), np.zeros(len(who), np.int64), np.full(len(who), delimiters)
    spent: list[tuple[np.ndarray, ...]] = []
    while len(who):
        free = at >= exact[who]
        w, a, lo, hi = (x[free] for x in (who, at, low, high))
        # Only characters that stand before the interval can follow; for a wide one, try them all.
        count = np.minimum(hi - lo, letters)
        each = np.repeat(np.arange(len(w)), count)
        nth = np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
        character = np.where((hi - lo)[each] > letters, nth + 1, index.before[lo[each] + nth])
        each, character = np.divmod(np.unique(each * (letters + 1) + character), letters + 1)
        own = flat[start[w] + a]
        other = (character != own[each]) & (character != 0)
        each, character = each[other], character[other]
        new_low, new_high = index.step(character, lo[each], hi[each])
        inside = a[each] < length[w[each]]
        spent.append((w[each], a[each], new_low, new_high))
        spent.append((w[each][inside], a[each][inside] + 1, new_low[inside], new_high[inside]))
        # Of equal characters in a row, only the last one is left out.
        skip = (a < length[w]) & (flat[np.minimum(start[w] + a + 1, len(flat) - 1)] != own)
        spent.append((w[skip], a[skip] + 1, lo[skip], hi[skip]))

        more = at < length[who]
        who, at, low, high = (x[more] for x in (who, at, low, high))
        low, high = index.step(flat[start[who] + at], low, high)
        who, at, low, high = (x[high > low] for x in (who, at + 1, low, high))

    who, at, low, high = (np.concatenate([s[i] for s in spent]) if spent else np.zeros(0, np.int64) for i in range(4))
    found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    while len(who):
        ended = at == length[who]
        low, high = index.step(flat[start[who] + at], low, high)
        hit = ended & (high > low)
        # The rank is that of the delimiter before a word that was matched whole.
        found.append((who[hit], index.word_at[low[hit]]))
        left = ~ended & (high > low)
        who, at, low, high = (x[left] for x in (who, at + 1, low, high))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _near_words(rows: pa.Table) -> pa.Table:
    """The near words that share a half, within one block."""
    frame = rows.to_pandas().sort_values("exact", ascending=False).drop_duplicates(["word", "backwards"])
    made = []
    for backwards, side in frame.groupby("backwards"):
        words = side["word"].tolist()
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        letters, codes = np.unique(codes, return_inverse=True)
        cut = np.split(codes + 1, np.cumsum([len(w) for w in words])[:-1])
        i, j = search([w[::-1] for w in cut] if backwards else cut, side["exact"].to_numpy())
        names, n = np.array(words, object), side["n"].to_numpy()
        made.append(pa.table({"word": pa.array(names[i], pa.string()), "near": pa.array(names[j], pa.string()), "near_n": n[j]}))
    return pa.concat_tables(made)


def count_words(docs: DataFrame, text: str = "text", shortest: int = SHORTEST, seen: int = SEEN) -> DataFrame:
    """``word`` and ``n`` of the runs of letters with A to Z in lower case, of at least ``shortest`` letters and ``seen`` times."""
    runs = F.regexp_extract_all(text, F.lit(f"(?<![{LETTERS}])[{LETTERS}]{{{shortest},}}"), F.lit(0))
    counted = docs.select(F.explode(runs).alias("run")).groupBy("run").agg(F.count("*").alias("n"))
    return counted.groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= seen)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all pairs of near words of ``vocabulary`` (``word``, ``n``), both ways."""
    blocks = 1 + 6 * vocabulary.count() // BLOCK_WORDS
    length = F.length("word")
    # A word is searched for by its own half, and found by the halves that words of up to one character more or less have.
    half = {False: lambda size: F.floor(size / 2), True: lambda size: F.ceil(size / 2)}
    entries = []
    for backwards, of in half.items():
        end = (lambda size: F.right("word", size)) if backwards else (lambda size: F.left("word", size))
        for change in (-1, 0, 1):
            size = of(length + change).cast("int")
            exact = size if change == 0 else F.when(size != of(length), -1)
            entries.append(F.struct(F.lit(backwards).alias("backwards"), exact.cast("int").alias("exact"), end(size).alias("half")))
    dealt = vocabulary.select("word", "n", F.explode(F.array(*entries)).alias("e")).where("e.exact is not null")
    block = F.pmod(F.xxhash64("e.backwards", "e.half"), F.lit(blocks))
    found = dealt.select("word", "n", "e.backwards", "e.exact", block.alias("block")).groupBy("block").applyInArrow(_near_words, "word string, near string, near_n long")
    return found.groupBy("word", "near").agg(F.first("near_n").alias("near_n"))


@tidy
def spelling_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every frequent enough ``word`` with the ``form`` that it is a variant of and the ``root`` that forms lead to.

    ``n`` is how often the word occurs and ``n_near`` how many words are near. The
    form is the most frequent near word (ties: the first in code-point order) if it
    is at least ten times as frequent, else null. Null and empty texts have no
    words; repeated rows count again.
    """
    vocabulary = stage(count_words(docs, text))
    best = F.min(F.struct(-F.col("near_n"), "near"))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.col1") >= FREQUENCY * F.col("n")
    words = stage(
        vocabulary.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.col1")).alias("form_n")
        )
    )
    # Forms are ever more frequent, so there are no circles, and each round doubles the steps taken.
    roots = stage(words.where("form is not null").select("word", F.col("form").alias("root")))
    while not (further := roots.join(roots.toDF("root", "next"), "root")).isEmpty():
        longer = roots.join(further.select("word", "next"), "word", "left").select("word", F.coalesce("next", "root").alias("root"))
        roots = stage(longer)
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
