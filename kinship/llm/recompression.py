"""Removal of word passages that an earlier document has as well, by recompression.

A text is a sequence of words. Each round names every run of equal symbols and
then every pair of a left-class and a right-class symbol, so the sequence
shrinks. A name is a hash of what it stands for and a symbol's class is a bit of
its name, so all tasks agree on both without a dictionary, and equal
passages get equal symbols in their interior. Symbols that several documents
share reveal passages to look at; equal windows of 50 words verify them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinship.llm.shared_windows import group_count, shared_anchors, sliding_min, with_anchors, with_copies
from kinship.llm.texts import mix, slices

LENGTH = 50
ROUNDS = 4
# Fewest words of a symbol that serves as an anchor; shorter ones stand in too many texts.
FEWEST = 3
# Longest stretch of words that may have decided about a symbol that serves as an anchor.
REACH = 25
REMEMBERED_WORDS = 1_000_000
BASE = 0x9E3779B97F4A7C15
NONE = np.uint64(2**64 - 1)


class WordNames(dict):
    """The first name of each word: the hash of its bytes."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        name = self[word] = xxhash.xxh64_intdigest(word)
        return name


NAMES = WordNames()


def symbols(names: np.ndarray, low: np.ndarray, high: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Names after some rounds, how many first names each one stands for, and the range of places that decided about it.

    ``low`` and ``high`` bound the places that decide about each first name. A
    symbol that another neighbour could have joined depends on its neighbours
    too, so the sequence has to begin and end with a symbol that does not count.
    """
    size = np.ones(len(names), np.int64)
    for number in range(1, rounds + 1):
        at = np.flatnonzero(np.r_[True, names[1:] != names[:-1]])
        count = np.diff(np.r_[at, len(names)])
        low, high = low[np.maximum(at - 1, 0)], high[np.minimum(at + count, len(high) - 1)]
        size = np.add.reduceat(size, at)
        names = np.where(count > 1, mix(names[at] + count.astype(np.uint64) * np.uint64(BASE)), names[at])
        left = (mix(names + np.uint64(number)) & np.uint64(1)).astype(bool)
        joins = np.r_[left[:-1] & ~left[1:], False]
        after = np.r_[False, joins[:-1]]
        # A left symbol knows from the next one whether they join, a right symbol from the last one.
        low, high = np.where(left, low, np.minimum(low, np.r_[low[:1], low[:-1]])), np.where(left, np.maximum(high, np.r_[high[1:], high[-1:]]), high)
        names = np.where(joins, mix(names * np.uint64(BASE) + np.r_[names[1:], names[:1]]), names)
        size = np.where(joins, size + np.r_[size[1:], 0], size)
        names, size, low, high = names[~after], size[~after], low[~after], high[~after]
    return names, size, low, high


def window_hashes(names: np.ndarray) -> np.ndarray:
    """A hash of each 50 consecutive names, from sums that all windows share."""
    n = len(names)
    powers = np.cumprod(np.r_[np.uint64(1), np.full(n, BASE, np.uint64)])
    undo = np.cumprod(np.r_[np.uint64(1), np.full(n - LENGTH, pow(BASE, -1, 2**64), np.uint64)])
    sums = np.r_[np.uint64(0), np.cumsum(names * powers[:-1])]
    return mix((sums[LENGTH:] - sums[:-LENGTH]) * undo)


def windows_and_anchors(texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text, the hash and the anchor of every window of 50 words.

    The anchor is the least symbol that the window's words alone decide, or the
    window's hash where there is none, as inside a long run of one word. All
    texts are worked on as one sequence, with a mark of its own between two.
    """
    names, sizes = [0], []
    for number, text in enumerate(texts, 1):
        words = text.split()
        names += map(NAMES.__getitem__, words)
        names.append(number)
        sizes.append(len(words))
    names += range(len(texts) + 1, len(texts) + 1 + LENGTH)
    first = np.array(names, np.uint64)
    marks = np.r_[0, np.cumsum(np.array(sizes, int) + 1)]
    low, high = np.arange(len(first)), np.arange(1, len(first) + 1)
    low[marks], high[marks] = -len(first), 2 * len(first)
    low[marks[-1] :], high[marks[-1] :] = -len(first), 2 * len(first)
    symbol, size, low, high = symbols(first, low, high)
    usable = (high - low <= REACH) & (size >= FEWEST)
    at = np.full(len(first), NONE)
    np.minimum.at(at, low[usable], symbol[usable])
    hashes = window_hashes(first)
    least = sliding_min(at, LENGTH - REACH + 1)[: len(hashes)]
    anchors = np.where(least == NONE, hashes, least)
    places = [slice(a + 1, max(a + 1, a + 2 + n - LENGTH)) for a, n in zip(marks.tolist(), sizes)]
    return [(hashes[p], anchors[p]) for p in places]


def window_anchors(texts: list[bytes]) -> list[np.ndarray]:
    return [anchors for _, anchors in windows_and_anchors(texts)]


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """What is left of every document without the passages of 50 words or more that an earlier one has.

    Earlier means a smaller ``key``, a whole number. Returns ``key``,
    ``n_words``, ``n_removed``, ``kept`` (the words left, joined by spaces) and
    ``kept_sha256``. Null texts have no words. Rows with a null key stay whole
    and remove nothing; rows that share a key lose what is found for any of them.
    """
    source = with_copies(docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, "text"):
            hashes, places = [np.zeros(0, np.uint64)], []
            for shared, (hashed, anchors) in zip(rows.column("anchors"), windows_and_anchors(texts)):
                wanted = np.isin(anchors, shared.values.to_numpy().view(np.uint64)) if shared.is_valid else np.zeros(len(anchors), bool)
                places.append(np.flatnonzero(wanted))
                hashes.append(hashed[wanted])
            owner = np.repeat(rows.column("doc").fill_null(0).to_numpy(), [len(p) for p in places])
            yield pa.RecordBatch.from_pydict({"doc": owner, "place": np.concatenate(places).astype(np.int32), "window": np.concatenate(hashes).view(np.int64)})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, "text"):
            out: dict[str, list] = {name: [] for name in ("n_words", "n_removed", "kept", "kept_sha256")}
            for t, places, copy in zip(texts, rows.column("places").to_pylist(), rows.column("copy").to_pylist()):
                words = t.split()
                places = range(len(words)) if copy else places
                gone = np.zeros(len(words) + 1, np.int32)
                places = np.array([p for p in places or () if p + LENGTH <= len(words)], int)
                gone[places] += 1
                gone[places + LENGTH] -= 1
                kept = [w for w, g in zip(words, np.cumsum(gone).tolist()) if not g]
                line = b" ".join(kept)
                for name, value in zip(out, (len(words), len(words) - len(kept), line.decode(), hashlib.sha256(line).hexdigest())):
                    out[name].append(value)
            yield pa.RecordBatch.from_arrays([rows.column("doc"), *map(pa.array, out.values())], [key, *out])

    shared = shared_anchors(source, window_anchors, group_count(docs, text))
    found = with_anchors(source, shared).mapInArrow(windows, "doc long, place int, window long")
    first = found.groupBy("window").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    places = found.join(first, "window").where("doc > first").groupBy("doc").agg(F.collect_set("place").alias("places"))
    joined = source.join(places, "doc", "left").select("doc", "text", "copy", "places")
    return joined.mapInArrow(cut, f"`{key}` long, n_words long, n_removed long, kept string, kept_sha256 string")
