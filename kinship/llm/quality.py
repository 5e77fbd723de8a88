"""Quality rules: text statistics and divergence from the look of a language.

Each document gives two histograms: classes of characters, and the common
words of the languages whose common words are listed. The reference of a
language is the mean of the histograms of all its documents. Symbol soup,
shouting, tables and word salad lie far from the references in Jensen-Shannon
distance. A text is held only against what is known of its own language, so a
language without a list of common words is judged by its characters alone.
Short texts give noisy histograms, so each comparison has a minimum length
below which it does not count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinship.llm.texts import keep_texts, map_texts, slices

# Frequent function words of some languages.
COMMON_WORDS = {
    "en": "the of and to in a is that for it as was with be by on not at are this from or an which have",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce avec",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero",
}
VOCABULARY = {code: [w.encode() for w in words.split()] for code, words in COMMON_WORDS.items()}

# Classes of bytes. Continuation bytes belong to no class, so a character counts once.
CLASSES = [
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\r\x0b\x0c",
    b"\n",
    b".,;:'\"?()-",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(0xC0, 0x100)),
]
SPACES = b" \t\n\r\x0b\x0c"
CONTINUATION = bytes(range(0x80, 0xC0))
SYMBOLS = b"#*$%&|<>"
TO_SPACE = bytes(32 if chr(b) in "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~" else b for b in range(256))

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_CHARS_FOR_CLASSES = 100
MIN_WORDS_FOR_COMMON = 200
MAX_CLASS_DISTANCE = 0.25
MAX_COMMON_DISTANCE = 0.25


def class_histogram(text: bytes) -> np.ndarray:
    """Share of each class among the characters; zeros for an empty text."""
    counts = np.array([len(text) - len(text.translate(None, c)) for c in CLASSES], float)
    return counts / max(counts.sum(), 1)


def common_histograms(text: bytes, codes: Iterable[str]) -> list[np.ndarray]:
    """For each language of ``codes``, the shares of its common words and, last, of all other words."""
    words = text.lower().translate(TO_SPACE).split()
    counts = Counter(words)
    out = []
    for code in codes:
        known = [counts[w] for w in VOCABULARY[code]]
        out.append(np.array([*known, len(words) - sum(known)], float) / max(len(words), 1))
    return out


def js_distance(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance with base 2: 0 for equal distributions, 1 for disjoint ones."""
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / m), 0).sum() + np.where(q > 0, q * np.log2(q / m), 0).sum()
    return float(np.sqrt(max(parts, 0) / 2))


def language_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Mean class and common-word histogram over all documents of each language.

    The second is empty for a language without listed common words. Documents
    without a language, or too short for a histogram, do not take part. Only the
    sums travel: one row for each language and task.
    """

    def sums(batches):
        total: dict[str, np.ndarray] = {}
        for rows, texts in slices(batches, "text"):
            for code, t in zip(rows.column("lang").to_pylist(), texts):
                if len(t) >= MIN_CHARS_FOR_CLASSES:
                    row = np.concatenate([[1], class_histogram(t), *common_histograms(t, VOCABULARY.keys() & {code})])
                    total[code] = total.get(code, 0) + row
        yield pa.RecordBatch.from_pydict({"lang": pa.array(total, pa.string()), "sums": pa.array([list(v) for v in total.values()], pa.list_(pa.float64()))})

    source = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null")
    parts = source.mapInArrow(sums, "lang string, sums array<double>")
    rows = parts.select("lang", F.posexplode("sums")).groupBy("lang", "pos").agg(F.sum("col").alias("total")).collect()
    out = {}
    for code in {r.lang for r in rows}:
        n, *shares = (r.total for r in sorted((r for r in rows if r.lang == code), key=lambda r: r.pos))
        out[code] = (np.array(shares[: len(CLASSES)]) / n, np.array(shares[len(CLASSES) :]) / n)
    return out


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts, n, end = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            n += i + 3 - max(i, end)
            end = i + 3
    return n


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def judge(text: bytes, lang: str | None, references: dict[str, tuple[np.ndarray, np.ndarray]]) -> tuple:
    """The values of ``SCHEMA`` for one text in the language ``lang``.

    The nearest of its own reference and those with listed common words counts,
    as texts may quote or be labelled wrongly.
    """
    words = text.split()
    n, repeats = len(words), repeated_words(words)
    failed = n < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * n
    classes = common = 0.0
    listed = [code for code in VOCABULARY if code in references]
    if lang in references and len(text) >= MIN_CHARS_FOR_CLASSES:
        shares = class_histogram(text)
        classes = min(js_distance(shares, references[code][0]) for code in {lang, *listed})
    if lang in listed and n >= MIN_WORDS_FOR_COMMON:
        common = min(js_distance(shares, references[code][1]) for shares, code in zip(common_histograms(text, listed), listed))
    kept = not failed and classes <= MAX_CLASS_DISTANCE and common <= MAX_COMMON_DISTANCE
    word_chars = len(text.translate(None, SPACES + CONTINUATION))
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))
    return n, word_chars, n_symbols, repeated_lines(text), repeats, failed, kept, classes, common


def score_quality(docs: DataFrame, references: dict[str, tuple[np.ndarray, np.ndarray]], key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Text statistics and the verdict ``kept`` of every document.

    ``base_failed`` marks texts under 50 words or with over half of their words
    in repeated windows. Others are kept when their nearest reference is near
    enough in both histograms. Where the text's language is null or has no
    reference, only the base rules decide. A null or empty text has no words and
    fails. Repeated rows stay.
    """

    def describe(texts: list[bytes], langs: list[str | None]) -> dict[str, list]:
        return dict(zip(SCHEMA, zip(*(judge(t, code, references) for t, code in zip(texts, langs)))))

    return map_texts(docs, describe, SCHEMA, key, text, lang)


def keep_good(docs: DataFrame, references: dict[str, tuple[np.ndarray, np.ndarray]], text: str = "text", lang: str = "lang") -> DataFrame:
    """The documents that ``score_quality`` keeps, with all their columns."""
    verdict = list(SCHEMA).index("kept")
    return keep_texts(docs, lambda texts, langs: [judge(t, code, references)[verdict] for t, code in zip(texts, langs)], text, lang)


SCHEMA = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "base_failed": "boolean",
    "kept": "boolean",
    "class_distance": "double",
    "common_distance": "double",
}
