"""Language identification with string kernels.

Two texts are as alike as the share of byte n-grams (one to three letters)
that both hold, counted once each: a blended-spectrum presence kernel. The
kernel is approximated with landmark texts (Nyström), and one ridge regression
for each language separates it from the rest. Because the kernel is a scalar
product of n-gram presences, landmarks and regression fold into one weight for
each n-gram and language, and a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinship.llm.texts import map_texts

BUCKETS = 1 << 15
# Texts of each language that the classifier learns from, and how many of them serve as landmarks.
SAMPLE_PER_LANGUAGE = 200
LANDMARKS_PER_LANGUAGE = 40
RIDGE = 1e-3
UNKNOWN = "und"
LETTER = re.compile(rb"[A-Za-z]")


def presences(texts: list[bytes]) -> np.ndarray:
    """For each text, which n-gram buckets it holds, scaled to length one."""
    out = np.zeros((len(texts), BUCKETS), np.float32)
    for row, text in zip(out, texts):
        b = np.frombuffer(b" " + text.lower() + b" ", np.uint8).astype(np.uint32)
        code = b
        row[code] = 1
        for n in (1, 2):
            code = (code[:-1] << np.uint32(8)) | b[n:]
            row[(code * np.uint32(2654435761) + np.uint32(n)) >> np.uint32(17)] = 1
        row /= np.sqrt(row.sum())
    return out


def has_letter(text: bytes) -> bool:
    return bool(LETTER.search(text)) or (not text.isascii() and any(map(str.isalpha, text.decode())))


def training_sample(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", size: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """At most ``size`` labelled texts of each language, picked by a hash of the key."""
    rows = docs.select(F.xxhash64(key).alias("pick"), F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    order = Window.partitionBy("lang").orderBy("pick", "text")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size).select("lang", "text")


def fit(rows: list[tuple[str, str]]) -> tuple[list[str], np.ndarray]:
    """Languages in order, and the weight of each n-gram bucket for each of them."""
    rows = sorted((lang, text.encode()) for lang, text in rows if has_letter(text.encode()))
    langs = sorted({lang for lang, _ in rows})
    if not rows:
        return [], np.zeros((BUCKETS, 0), np.float32)
    x = presences([text for _, text in rows])
    seen: dict[str, int] = {}
    landmarks = []
    for i, (lang, _) in enumerate(rows):
        seen[lang] = seen.get(lang, 0) + 1
        if seen[lang] <= LANDMARKS_PER_LANGUAGE:
            landmarks.append(i)
    targets = np.array([[1.0 if lang == code else -1.0 for code in langs] for lang, _ in rows])
    balance = np.array([1 / sum(lang == other for other, _ in rows) for lang, _ in rows])[:, None]
    marks = x[landmarks]
    k_nm, k_mm = (x @ marks.T).astype(float), (marks @ marks.T).astype(float)
    dual = np.linalg.solve(k_nm.T @ (balance * k_nm) + RIDGE * k_mm + 1e-6 * np.eye(len(marks)), k_nm.T @ (balance * targets))
    return langs, (marks.T @ dual).astype(np.float32)


def predict_language(docs: DataFrame, model: tuple[list[str], np.ndarray], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``lang_pred`` and ``score`` (0 to 1) of every document.

    A text without any letter, null and empty ones included, is ``und`` with
    score 0, and so is every text when nothing was learned.
    """
    langs, _ = model
    shared = docs.sparkSession.sparkContext.broadcast(model[1])

    def describe(texts: list[bytes]) -> dict[str, list]:
        preds, scores = [], []
        for start in range(0, len(texts), 256):
            part = texts[start : start + 256]
            margins = presences(part) @ shared.value if langs else np.zeros((len(part), 1))
            odds = np.exp(4 * (margins - margins.max(axis=1, keepdims=True)))
            odds /= odds.sum(axis=1, keepdims=True)
            for t, row in zip(part, odds):
                known = bool(langs) and has_letter(t)
                preds.append(langs[int(row.argmax())] if known else UNKNOWN)
                scores.append(float(row.max()) if known else 0.0)
        return {"lang_pred": preds, "score": scores}

    return map_texts(docs, describe, {"lang_pred": "string", "score": "double"}, key, text)
