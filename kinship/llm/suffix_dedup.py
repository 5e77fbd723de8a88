"""Removal of byte passages that an earlier document has as well.

Every 50-byte string is compared with the first document that has it. Later
copies go, the first one stays. To find equal strings, the strings of a group
are sorted, those of earlier documents first.

No sort spans all texts: stretches of text around the same anchor meet in one
group, and equal strings have equal anchors. Anchors with too many stretches for
one group, as in a notice that a third of all documents carry, are counted out
by stretch and string instead, so no task gets all of their documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinship.llm.shared_windows import group_count, runs, shared_anchors, sliding_min, windows_of, with_anchors, with_copies
from kinship.llm.texts import mix, slices
from kinship.session import stage

LENGTH = 50
# Long enough to be rare in texts that share no passage.
ANCHOR_BYTES = 20
# Stretches of one anchor that may still meet in one group.
CROWD = 10_000
ODD = [np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)]


def window_anchors(texts: list[bytes]) -> list[np.ndarray]:
    """For each 50-byte string of each text, the least hash among its 20-byte pieces."""
    out = []
    for text in texts:
        n = len(text) - ANCHOR_BYTES + 1
        if len(text) < LENGTH:
            out.append(np.zeros(0, np.uint64))
            continue
        # Three overlapping numbers of 8 bytes cover a piece.
        parts = (np.ndarray((n,), "<u8", text, offset, (1,)) * odd for offset, odd in zip((0, 8, 12), ODD))
        out.append(sliding_min(mix(sum(parts)), LENGTH - ANCHOR_BYTES + 1))
    return out


def crowded_spans(met: DataFrame) -> DataFrame:
    """``doc``, ``start`` and ``end`` of what earlier documents have, for stretches of any number.

    Equal stretches are reduced to their first document, then the 50-byte strings
    of the distinct ones. All but the first document's copies of a stretch are
    repeats from end to end; the first one's hold those strings that an earlier
    document has in another stretch. Both results are written before they are
    joined, as Spark splits a key with many rows only between plain tables.
    """
    firsts = met.groupBy("stretch").agg(F.min("doc").alias("first"))
    places = firsts.select("stretch", "first", F.explode(F.expr(f"sequence(0, length(stretch) - {LENGTH})")).alias("at"))
    strings = places.withColumn("string", F.expr(f"substring(stretch, at + 1, {LENGTH})"))
    earliest = stage(strings.groupBy("string").agg(F.min("first").alias("earliest")))
    older = strings.join(earliest, "string").where("earliest < first").groupBy("stretch").agg(F.collect_list("at").alias("older"))
    known = stage(firsts.join(older, "stretch", "left"))
    whole = "array(struct(start, start + length(stretch) as end))"
    parts = f"transform(older, at -> struct(start + at as start, start + at + {LENGTH} as end))"
    return met.join(known, "stretch").select("doc", F.expr(f"inline(if(doc > first, {whole}, {parts}))"))


def repeated_spans(docs: DataFrame, groups: int) -> DataFrame:
    """``doc`` and ``spans``: the byte ranges (start, end) covered by 50-byte strings of an earlier document.

    ``docs`` comes from ``with_copies``; copies have no spans of their own.
    """

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, "text"):
            out: dict[str, list] = {"anchor": [], "doc": [], "start": [], "stretch": []}
            for doc, shared, text, anchors in zip(rows.column("doc").to_pylist(), rows.column("anchors"), texts, window_anchors(texts)):
                if not shared.is_valid or not len(anchors):
                    continue
                cuts = np.r_[0, np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, len(anchors)]
                names = anchors[cuts[:-1]]
                wanted = np.isin(names, shared.values.to_numpy().view(np.uint64))
                for a, b, name in zip(cuts[:-1][wanted].tolist(), cuts[1:][wanted].tolist(), names[wanted].view(np.int64).tolist()):
                    out["anchor"].append(name)
                    out["doc"].append(doc)
                    out["start"].append(a)
                    out["stretch"].append(text[a : b + LENGTH - 1])
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema({"anchor": pa.int64(), "doc": pa.int64(), "start": pa.int64(), "stretch": pa.binary()}))

    def earlier(met: pa.Table) -> pa.Table:
        met = met.sort_by([("doc", "ascending"), ("start", "ascending")])
        suffixes, number, place = windows_of(met.column("stretch").to_pylist(), LENGTH)
        doc = met.column("doc").to_numpy()[number]
        order = np.argsort(suffixes, kind="stable")  # equal suffixes stay in document order
        head = np.r_[True, suffixes[order[1:]] != suffixes[order[:-1]]]
        first = doc[order[np.flatnonzero(head)]][np.cumsum(head) - 1]
        repeated = np.zeros(len(doc), bool)
        repeated[order] = first < doc[order]
        start = met.column("start").to_numpy()[number] + place
        # A run ends where the next place is no neighbour in the same document.
        joined = np.r_[False, (np.diff(start) == 1) & (doc[1:] == doc[:-1]) & repeated[1:] & repeated[:-1]]
        a = np.flatnonzero(repeated & ~joined)
        b = np.flatnonzero(repeated & ~np.r_[joined[1:], False])
        return pa.table({"doc": doc[a], "start": start[a], "end": start[b] + LENGTH})

    found = with_anchors(docs, shared_anchors(docs, window_anchors, groups))
    met = stage(found.mapInArrow(stretches, "anchor long, doc long, start long, stretch binary"))
    crowded = stage(met.groupBy("anchor").count().where(F.col("count") > CROWD).select("anchor"))
    few = met.join(crowded, "anchor", "left_anti").select(F.pmod("anchor", F.lit(groups)).alias("group"), "doc", "start", "stretch")
    spans = few.groupBy("group").applyInArrow(earlier, "doc long, start long, end long")
    if not crowded.isEmpty():
        spans = spans.unionByName(crowded_spans(met.join(crowded, "anchor", "left_semi")))
    return spans.groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def covered(length: int, spans: list[dict]) -> np.ndarray:
    """Which of ``length`` places lie in one of the spans."""
    steps = np.zeros(length + 1, np.int32)
    for span in spans:
        steps[span["start"]] += 1
        steps[span["end"]] -= 1
    return np.cumsum(steps[:-1]) > 0


def left_over(text: bytes, spans: list[dict] | None, copy: bool | None) -> tuple[bytes, int]:
    """The text without the spans, or without anything for a copy, and how many runs were removed."""
    if copy and len(text) >= LENGTH:
        return b"", 1
    if spans is None or not len(spans):
        return text, 0
    size = max(len(text), max(s["end"] for s in spans))
    starts, ends = runs(covered(size, spans)[: len(text)])
    return b"".join(text[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(text)])), len(starts)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """What is left of every document without the passages of 50 bytes or more that an earlier one has.

    Earlier means a smaller ``key``, a whole number. Returns ``key``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs), ``kept`` (the bytes
    left, which may cut a character) and ``kept_sha256``. Null texts count as
    empty. Rows with a null key stay whole and remove nothing; rows that share
    a key lose what is found for any of them.
    """
    source = with_copies(docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, "text"):
            out: dict[str, list] = {name: [] for name in ("n_bytes", "n_removed", "n_spans", "kept", "kept_sha256")}
            for t, spans, copy in zip(texts, rows.column("spans").to_pylist(), rows.column("copy").to_pylist()):
                kept, n = left_over(t, spans, copy)
                for name, value in zip(out, (len(t), len(t) - len(kept), n, kept, hashlib.sha256(kept).hexdigest())):
                    out[name].append(value)
            yield pa.RecordBatch.from_arrays([rows.column("doc"), *map(pa.array, out.values())], [key, *out])

    joined = source.join(repeated_spans(source, group_count(docs, text)), "doc", "left").select("doc", "text", "copy", "spans")
    return joined.mapInArrow(cut, f"`{key}` long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")


def cut_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with all its columns, its texts cut as in ``remove_repeats``; rows with nothing but white space left go.

    Where a cut falls inside a character, the rest of that character goes too.
    """
    row = F.struct(*(F.col(c) for c in docs.columns if c != text))
    source = with_copies(docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"), row.alias("row")))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series, copies: pd.Series) -> pd.Series:
        rows = zip(texts, spans, copies.eq(True))
        return pd.Series([None if t is None else left_over(t.encode(), s, c)[0].decode(errors="ignore") for t, s, c in rows], dtype=object)

    joined = source.join(repeated_spans(source, group_count(docs, text)), "doc", "left").select("row", cut("text", "spans", "copy").alias("left"))
    columns = [F.col("left").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns]
    return joined.where(F.col("left").rlike(r"\S")).select(*columns)
