"""Corpus preparation: from raw documents to token ids.

Each stage gets what the stage before it kept, as a Parquet table in the
session's shared folder, and all but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinship.llm import queries
from kinship.llm.decontamination import without_leaks
from kinship.llm.quality import keep_good, language_references
from kinship.llm.sentencepiece import PieceTable, decode_tokens, encode_texts
from kinship.llm.simhash import near_duplicates
from kinship.llm.suffix_dedup import cut_repeats
from kinship.session import stage


def good_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return keep_good(docs, language_references(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id."""
    first = near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first.hint("merge"), "doc_id", "left_semi")  # as many ids as texts: no broadcast


def without_repeats(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut the passages that an earlier document has; a document with nothing left goes.

    A cut may fall inside a character. What is left of that character goes too.
    """
    return cut_repeats(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return without_leaks(docs, queries.read(spark, base, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Encode the texts to piece ids, and decode them again as proof."""
    table = PieceTable(queries.tokenizer_file("piece_bpe_32k.model"))
    return decode_tokens(encode_texts(docs, table), table)


STAGES = [
    ("quality rules", good_texts),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeats),
    ("benchmark decontamination", without_benchmark),
    ("piece encoding", tokens),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents of the folder ``base``."""
    docs = queries.read(spark, base, "documents")
    for _, step in STAGES:
        docs = stage(step(spark, docs, base))
    return docs
