"""Whole-text helpers shared by the text operators.

Texts travel as UTF-8 bytes in Arrow batches. A batch is worked on in slices
of bounded size, so memory depends on the longest text, not on the number of
rows in a batch. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SLICE_BYTES = 4 << 20


def slices(batches: Iterable[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut batches into row ranges of about ``limit`` text bytes, each with its texts as bytes."""
    for batch in batches:
        texts = [t or b"" for t in batch.column(text).cast(pa.binary()).to_pylist()]
        start = size = 0
        for i, t in enumerate(texts):
            size += len(t)
            if size >= limit or i + 1 == len(texts):
                yield batch.slice(start, i + 1 - start), texts[start : i + 1]
                start, size = i + 1, 0
    # Workers live on after a task: leave what Arrow has put by to the next one's neighbours.
    pa.default_memory_pool().release_unused()


def map_texts(
    docs: DataFrame,
    describe: Callable[..., dict[str, list | np.ndarray]],
    schema: dict[str, str],
    key: str = "doc_id",
    text: str = "text",
    beside: str | None = None,
) -> DataFrame:
    """One row per document: ``key`` and the columns that ``describe`` makes from the texts.

    ``schema`` names the type of each of those columns. ``describe`` also gets
    the values of the column ``beside``, if one is named. No others are read, so
    other columns of ``docs`` may have any name and type.
    """
    more = {} if beside is None else {"beside": beside}
    source = docs.select(*(F.col(of).alias(name) for name, of in {"key": key, "text": text, **more}.items()))
    kind = source.schema["key"].dataType.simpleString()
    ddl = ", ".join(f"`{name}` {of}" for name, of in {key: kind, **schema}.items())
    arrow = to_arrow_schema(T.StructType.fromDDL(ddl))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, "text"):
            columns = describe(texts, *(rows.column(name).to_pylist() for name in more))
            made = [pa.array(columns[name], arrow.field(name).type) for name in schema]
            yield pa.RecordBatch.from_arrays([rows.column("key"), *made], [key, *schema])

    return source.mapInArrow(run, ddl)


def keep_texts(docs: DataFrame, keep: Callable[..., list[bool]], text: str = "text", beside: str | None = None) -> DataFrame:
    """The rows of ``docs`` whose text ``keep`` accepts, with all their columns.

    ``keep`` also gets the values of the column ``beside``, if one is named.
    """
    more = [] if beside is None else [beside]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, text):
            yield rows.filter(pa.array(keep(texts, *(rows.column(c).to_pylist() for c in more)), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit changes about half of the output bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))
