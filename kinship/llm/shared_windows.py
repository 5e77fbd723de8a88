"""Search for passages that several documents share, without comparing documents.

Every window of a text names one anchor, a short piece inside it chosen by its
content alone. Equal windows therefore name equal anchors, and only windows
whose anchor stands in more than one document can be repeats.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinship.llm.texts import slices

# Text bytes whose anchors or windows meet in one group.
GROUP_BYTES = 4 << 20


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of each ``width`` neighbours, by doubling the reach."""
    out, reach = values, 1
    while reach < width:
        step = min(reach, width - reach)
        out = np.minimum(out[:-step], out[step:])
        reach += step
    return out


def group_count(docs: DataFrame, text: str) -> int:
    """Groups over which the anchors of all texts are spread, in proportion to the texts' total size."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(1, math.ceil(size / GROUP_BYTES))


def shared_anchors(docs: DataFrame, anchors: Callable[[list[bytes]], list[np.ndarray]], groups: int) -> DataFrame:
    """``doc`` and the ``anchors`` of its windows that other documents have as well.

    ``docs`` comes from ``with_copies``, and copies have no anchors; ``anchors``
    gives the anchor of every window of each text. Each task settles the anchors
    that meet among its own documents and asks only once for each anchor, so an
    anchor of a third of all documents reaches its group as one question for
    each slice of text. A document may have several rows.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, "text"):
            texts = [b"" if copy or doc is None else t for t, copy, doc in zip(texts, rows.column("copy").to_pylist(), rows.column("doc").to_pylist())]
            found = [np.unique(a) for a in anchors(texts)]
            owner = np.repeat(rows.column("doc").fill_null(0).to_numpy(), [len(f) for f in found])
            keys = np.concatenate(found)
            order = np.lexsort((owner, keys))
            owner, keys = owner[order], keys[order]
            first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
            last = np.r_[first[1:], len(keys)] - 1 if len(keys) else first
            met = np.repeat(owner[first] != owner[last], last - first + 1)
            once = np.zeros(len(keys), bool)
            once[first] = True
            # Questions go to the anchor's group; what is settled goes to a group of its own kind, spread by document.
            group = np.concatenate([(keys[once] % np.uint64(groups)).astype(np.int64), -1 - owner[met] % groups])
            known = np.concatenate([met[once], np.ones(met.sum(), bool)])
            keys, owner = np.concatenate([keys[once], keys[met]]).view(np.int64), np.concatenate([owner[once], owner[met]])
            order = np.lexsort((owner, group))
            cuts = np.flatnonzero(np.diff(group[order])) + 1
            parts = [part for part in np.split(order, cuts) if len(part)]
            yield pa.RecordBatch.from_pydict(
                {
                    "group": pa.array([int(group[p[0]]) for p in parts], pa.int64()),
                    "docs": pa.array([owner[p] for p in parts], pa.list_(pa.int64())),
                    "anchors": pa.array([keys[p] for p in parts], pa.list_(pa.int64())),
                    "known": pa.array([np.packbits(known[p]).tobytes() for p in parts], pa.binary()),
                }
            )

    def answer(asked: pa.Table) -> pa.Table:
        owner, keys = (asked.column(c).combine_chunks().flatten().to_numpy() for c in ("docs", "anchors"))
        if asked.column("group")[0].as_py() >= 0:
            sizes = [len(x) for x in asked.column("docs").to_pylist()]
            known = np.concatenate([np.unpackbits(np.frombuffer(k, np.uint8), count=n) for k, n in zip(asked.column("known").to_pylist(), sizes)]).astype(bool)
            _, name = np.unique(keys, return_inverse=True)
            low, high = np.full(name.max() + 1, 2**63 - 1), np.full(name.max() + 1, -(2**63))
            np.minimum.at(low, name, owner)
            np.maximum.at(high, name, owner)
            told = np.bincount(name[known], minlength=len(low)) > 0
            keep = ((low != high) | told)[name] & ~known
            owner, keys = owner[keep], keys[keep]
        order = np.argsort(owner, kind="stable")
        cuts = np.flatnonzero(np.diff(owner[order])) + 1
        parts = [part for part in np.split(order, cuts) if len(part)]
        return pa.table({"doc": pa.array([int(owner[p[0]]) for p in parts], pa.int64()), "anchors": pa.array([keys[p] for p in parts], pa.list_(pa.int64()))})

    asked = docs.mapInArrow(ask, "group long, docs array<long>, anchors array<long>, known binary")
    return asked.groupBy("group").applyInArrow(answer, "doc long, anchors array<long>")


def with_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with ``copy``: true where an earlier document has exactly the same text, else null.

    Such a document repeats all that it has, so no search needs to look at it.
    """
    digests = docs.where("doc is not null").select("doc", F.md5("text").alias("digest"))
    originals = digests.groupBy("digest").agg(F.min("doc").alias("first"))
    copies = digests.join(originals, "digest").where("doc > first").groupBy("doc").agg(F.lit(True).alias("copy"))
    return docs.join(copies, "doc", "left")


def with_anchors(docs: DataFrame, shared: DataFrame) -> DataFrame:
    """``docs`` with all shared ``anchors`` of each document, null where it has none.

    No document is dropped before the join, so a later join of the same
    documents by ``doc`` can read the same shuffled rows.
    """
    return docs.join(shared.groupBy("doc").agg(F.flatten(F.collect_list("anchors")).alias("anchors")), "doc", "left")


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of each run of true values."""
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False].astype(np.int8)))
    return edges[::2], edges[1::2]


def windows_of(segments: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every window of ``length`` bytes of the segments, with its segment's number and its place there."""
    sizes = np.array([len(s) for s in segments])
    counts = sizes - length + 1
    number = np.repeat(np.arange(len(segments)), counts)
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = (np.cumsum(sizes) - sizes)[number] + place
    view = sliding_window_view(np.frombuffer(b"".join(segments), np.uint8), length)[starts]
    return np.ascontiguousarray(view).view(f"S{length}").ravel(), number, place
