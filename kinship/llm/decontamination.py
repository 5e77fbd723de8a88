"""Benchmark items that leaked into documents, found by edit distance.

CGK embeds a string by a random walk that copies a character until a coin for
(step, character) moves on. Strings a few edits apart give embeddings with a
small Hamming distance, so sampling the same positions of both often gives the
same bits. Item-sized windows of a document and the items are embedded and
hashed several times; windows that meet an item are verified exactly.

Windows start at words, and at every character where no spaces tell words
apart. Only those that can still match are embedded: k edits destroy at most 8k
of an item's 8-byte pieces, so a match keeps the others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinship.llm.texts import keep_texts, slices

# Edits allowed for each character of an item.
MAX_EDITS = 0.05
PIECE = 8
# Below this many bytes no edit is allowed, and items are looked up as they are.
SHORTEST = 20
# Scripts from here on are mostly written without spaces between words.
UNSPACED = "\u0e00"
SPREAD = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS = 20
WORD_BYTES = np.array([chr(b).isalnum() for b in range(128)] + [True] * 128)
# Random walks, and samples of positions for each walk. Together they find over 99 % of windows at the limit.
WALKS, SAMPLES, POSITIONS = 6, 8, 5
BLOCK_BYTES = 4 << 20


def normal(text: bytes) -> bytes:
    """Lower-cased A-Z, with one space for each run of white space."""
    return b" ".join(text.lower().split())


def edits_within(item: bytes, text: bytes) -> int:
    """Fewest edits that turn ``item`` into some part of ``text`` (a bit for each row of the edit table)."""
    m = len(item)
    masks: dict[int, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << m) - 1, 1 << (m - 1)
    up, down, score, best = full, 0, m, m
    for c in text:
        match = masks.get(c, 0)
        same = (((match & up) + up) ^ up) | match | down
        rise, fall = down | (full & ~(same | up)), up & same
        score += bool(rise & top) - bool(fall & top)
        best = min(best, score)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | (full & ~(match | down | rise)), rise & (match | down)
    return best


def window_starts(text: bytes) -> np.ndarray:
    """Where an item may start in a normal text.

    That is after a space or ASCII punctuation, on both sides of each character
    of three bytes or more (as in Chinese, Japanese and Thai), and at every
    character of a stretch without spaces that is long enough for an item.
    """
    codes = np.frombuffer(text, np.uint8)
    before = np.r_[np.uint8(32), codes[:-1]]
    starts = (before < 128) & ~WORD_BYTES[before] | (codes >= 0xE0)
    for least, size in ((0xE0, 3), (0xF0, 4)):
        after = np.flatnonzero(codes >= least) + size
        starts[after[after < len(codes)]] = True
    edges = np.r_[-1, np.flatnonzero(codes == 32), len(codes)]
    starts |= np.repeat(np.diff(edges) > SHORTEST, np.diff(edges))[: len(codes)]
    return np.flatnonzero(starts & (codes & 0xC0 != 0x80))


def pieces_of(text: bytes) -> np.ndarray:
    """Each 8 consecutive bytes of the text as a number."""
    return np.ndarray((len(text) - PIECE + 1,), "<u8", text, 0, (1,))


def may_hold(pieces: list[int], text: bytes, edits: int) -> bool:
    """Whether the text has enough of an item's ``pieces`` to hold it within ``edits``: each edit destroys at most 8."""
    if len(text) < len(pieces) + PIECE - 1 - edits:
        return False
    there = set(pieces_of(text).tolist())
    return sum(map(there.__contains__, pieces)) >= len(pieces) - PIECE * edits


def stands_alone(text: str, start: int, end: int) -> bool:
    """Whether no word goes on over an edge of ``text[start:end]``."""
    return not any(0 < edge < len(text) and all(c.isalnum() and c < UNSPACED for c in text[edge - 1 : edge + 1]) for edge in (start, end))


class LeakFinder:
    """Looks for a block of benchmark items in texts."""

    def __init__(self, items: list[tuple[int, str]]):
        random = np.random.default_rng(7)
        texts = [(i, normal(t.encode())) for i, t in items if t]
        self.pieces = np.zeros(1 << FILTER_BITS, bool)
        sizes: dict[int, list[tuple[int, bytes]]] = {}
        short: dict[str, list[int]] = {}
        for i, t in texts:
            if 0 < len(t) < SHORTEST:
                short.setdefault(t.decode(), []).append(i)
            elif t:
                self.pieces[self._piece_names(t)] = True
                sizes.setdefault(int(math.log2(len(t) / SHORTEST) * 2), []).append((i, t))
        self.short = ahocorasick.Automaton()
        for t, numbers in short.items():
            self.short.add_word(t, (len(t), numbers))
        self.short.make_automaton()
        # Items of like length share a window as long as the shortest of them.
        self.classes = []
        for group in sizes.values():
            width = min(len(t) for _, t in group)
            walks = random.integers(0, 2, (WALKS, 3 * width, 256), np.uint8)
            samples = random.integers(0, 2 * width, (WALKS, SAMPLES, POSITIONS))
            heads = np.array([np.frombuffer(t[:width], np.uint8) for _, t in group])
            tables = [{} for _ in range(WALKS * SAMPLES)]
            for table, column in zip(tables, self._hashes(heads, walks, samples)):
                for number, value in enumerate(column.tolist()):
                    table.setdefault(value, []).append(number)
            self.classes.append((width, max(len(t) for _, t in group), group, walks, samples, tables))

    @staticmethod
    def _piece_names(text: bytes) -> np.ndarray:
        return ((pieces_of(text) * SPREAD) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)

    @staticmethod
    def _hashes(windows: np.ndarray, walks: np.ndarray, samples: np.ndarray) -> list[np.ndarray]:
        """For each walk and sample, one value for every window."""
        n, width = windows.shape
        padded = np.concatenate([windows, np.zeros((n, 1), np.uint8)], axis=1).ravel()
        base, out = np.arange(n) * (width + 1), []
        for coins, sample in zip(walks, samples):
            at, seen = np.zeros(n, np.int64), np.empty((sample.max() + 1, n), np.uint8)
            for step in range(len(seen)):
                seen[step] = padded[base + at]
                at = np.minimum(at + coins[step][seen[step]], width)
            for positions in sample:
                value = np.zeros(n, np.uint64)
                for p in positions:
                    value = value << np.uint64(8) | seen[p]
                out.append(value)
        return out

    def find(self, texts: list[bytes]) -> list[dict[int, int]]:
        """The items in each text, each with its fewest edits."""
        texts = [normal(t) for t in texts]
        found: list[dict[int, int]] = [{} for _ in texts]
        for row, t in enumerate(texts if len(self.short) else ()):
            characters = t.decode()
            for last, (size, numbers) in self.short.iter(characters):
                if stands_alone(characters, last + 1 - size, last + 1):
                    found[row] |= dict.fromkeys(numbers, 0)
        long = [(row, t) for row, t in enumerate(texts) if len(t) >= SHORTEST]
        hits = {row: np.cumsum(np.r_[0, self.pieces[self._piece_names(t)]]) for row, t in long}
        begins = {row: window_starts(t) for row, t in long}
        for width, longest, group, walks, samples, tables in self.classes:
            reach, slack = int(width * (1 + MAX_EDITS)), int(MAX_EDITS * longest)
            least = max(width - PIECE + 1 - PIECE * int(MAX_EDITS * width), 1)
            windows, places = [], []
            for row, t in long:
                n = len(hits[row])
                starts = begins[row][begins[row] < n]
                starts = starts[hits[row][np.minimum(starts + reach, n - 1)] - hits[row][starts] >= least]
                if len(starts):
                    windows.append(sliding_window_view(np.frombuffer(t + bytes(width), np.uint8), width)[starts])
                    places += [(row, start) for start in starts.tolist()]
            if not places:
                continue
            near: dict[tuple[int, int], set[int]] = {}
            for table, column in zip(tables, self._hashes(np.concatenate(windows), walks, samples)):
                for k in np.flatnonzero(np.isin(column, np.fromiter(table, np.uint64, len(table)))).tolist():
                    for number in table[int(column[k])]:
                        near.setdefault((places[k][0], number), set()).add(places[k][1])
            for (row, number), starts in near.items():
                item, words = group[number]
                pieces, most, end = pieces_of(words).tolist(), int(MAX_EDITS * len(words)), -1
                for start in sorted(starts):
                    if start > end:  # one look serves all windows that start close by
                        end = start + slack
                        part = texts[row][max(0, start - slack) : end + len(words) + slack]
                        if may_hold(pieces, part, most) and (edits := edits_within(words, part)) <= most:
                            found[row][item] = min(edits, found[row].get(item, edits))
        return found


def finders(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> Iterator[LeakFinder]:
    """The benchmark in blocks of bounded size, each ready to be sent to the tasks."""
    items = benchmark.select(F.col(item).alias("item"), F.col(text).alias("text")).where("item is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    for block in range(blocks):
        yield LeakFinder([tuple(r) for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()])


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``item_id`` and ``edits`` for every benchmark item in a document.

    An item is found when at most a twentieth of its characters differ, case and
    white space aside. Items too short for an edit must stand there word for word.
    Null and empty texts have no leaks, and null, empty and blank items are none.
    """
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    parts = []
    for finder in finders(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(finder)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for rows, texts in slices(batches, "text"):
                found = [(row, item, edits) for row, items in enumerate(shared.value.find(texts)) for item, edits in items.items()]
                row, item, edits = zip(*found) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays([rows.column("key").take(pa.array(row, pa.int64())), pa.array(item, pa.int64()), pa.array(edits, pa.int64())], [key, "item_id", "edits"])

        parts.append(source.mapInArrow(run, f"`{key}` {kind}, item_id long, edits long"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents in which no benchmark item is found, with all their columns."""
    for finder in finders(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(finder)
        docs = keep_texts(docs, lambda texts, shared=shared: [not items for items in shared.value.find(texts)], text)
    return docs
