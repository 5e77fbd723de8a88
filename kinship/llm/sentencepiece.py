"""SentencePiece encoding and decoding with a merge (BPE) piece table.

A word's lattice holds every substring that is a piece of the table. Encoding
folds the lattice: as long as two neighbours span an edge, the best edge
(highest score, then leftmost) joins them. Words repeat, so a task folds each
distinct word once and looks the others up.
"""

from __future__ import annotations

import heapq
import re
from array import array

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from kinship.llm.texts import map_texts

SPACE = "▁"
# No piece crosses from a letter to a following space mark, so such stretches encode alone.
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
REMEMBERED_WORDS = 250_000


class PieceTable(dict):
    """Encodes words to piece ids; the dictionary holds the ids of the words met so far, as bytes."""

    def __init__(self, path: str):
        super().__init__()
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.edges = {model.id_to_piece(i): (-model.get_score(i), i) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        plain = {i: piece.replace(SPACE, " ").encode() for piece, (_, i) in self.edges.items()}
        written = plain | {i: bytes([b]) for b, i in self.bytes.items()}
        self.written = [written.get(i, b"") for i in ids]

    def __missing__(self, word: str) -> bytes:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        edges, n = self.edges, len(word)
        end = list(range(1, n + 1))  # where the node that starts here ends; 0 for a swallowed one
        before = list(range(-1, n - 1))
        heap = [(*edge, s, s + 1, s + 2) for s in range(n - 1) if (edge := edges.get(word[s : s + 2]))]
        heap = [(cost, s, m, e) for cost, _, s, m, e in heap]
        heapq.heapify(heap)
        while heap:
            _, start, middle, stop = heapq.heappop(heap)
            if end[start] != middle or middle >= n or end[middle] != stop:
                continue
            end[start], end[middle] = stop, 0
            if stop < n:
                before[stop] = start
            for s, m, e in ((before[start], start, stop), (start, stop, end[stop] if stop < n else 0)):
                if s >= 0 and e and (edge := edges.get(word[s:e])):
                    heapq.heappush(heap, (edge[0], s, m, e))
        found, at = [], 0
        while at < n:
            edge = edges.get(word[at : end[at]])
            found += [edge[1]] if edge else [self.bytes[b] for b in word[at : end[at]].encode()]
            at = end[at]
        self[word] = packed = array("i", found).tobytes()
        return packed

    def encode(self, text: str) -> np.ndarray:
        words = WORD.findall(SPACE + text.replace(" ", SPACE)) if text else ()
        return np.frombuffer(b"".join(map(self.__getitem__, words)), np.int32)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.written.__getitem__, ids)).decode(errors="replace").removeprefix(" ")


def encode_texts(docs: DataFrame, table: PieceTable, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_tokens`` and ``token_ids`` of every document, without begin and end marks.

    Null and empty texts have no tokens. Repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def describe(texts: list[bytes]) -> dict[str, list]:
        ids = [shared.value.encode(t.decode()) for t in texts]
        return {"n_tokens": [len(i) for i in ids], "token_ids": ids}

    return map_texts(docs, describe, {"n_tokens": "long", "token_ids": "array<int>"}, key, text)


def decode_tokens(tokens: DataFrame, table: PieceTable, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add the text that the piece ids stand for; null ids give a null text."""
    shared = tokens.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("string")
    def decode(column):
        return column.map(lambda found: None if found is None else shared.value.decode(found))

    return tokens.withColumn(into, decode(ids))
