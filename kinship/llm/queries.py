"""Corpus jobs over the folder of tables, one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinship.llm import language_id
from kinship.llm.decontamination import find_leaks
from kinship.llm.exact_dedup import exact_duplicates
from kinship.llm.html_text import extract_text
from kinship.llm.licenses import scan_licenses
from kinship.llm.quality import language_references, score_quality
from kinship.llm.recompression import remove_repeated_passages
from kinship.llm.sentencepiece import PieceTable, decode_tokens, encode_texts
from kinship.llm.simhash import near_duplicates
from kinship.llm.suffix_dedup import remove_repeats
from kinship.llm.token_count import count_tokens

CONTEXT_TOKENS = 2048


def read(spark: SparkSession, base: str, table: str) -> DataFrame:
    """The table ``table`` of the folder ``base``."""
    return spark.read.parquet(f"{base}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it overflows the context window."""
    return count_tokens(read(spark, base, "documents"), tokenizer_file("word_bpe_49k.json"), CONTEXT_TOKENS)


def license_scan(spark: SparkSession, base: str) -> DataFrame:
    """License statements of every document."""
    return scan_licenses(read(spark, base, "documents"))


def quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Text statistics of every document, and whether it reads like a text of its language."""
    docs = read(spark, base, "documents")
    return score_quality(docs, language_references(docs))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from four fifths of them; ``held_out`` marks the others."""
    docs = read(spark, base, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language_id.fit([tuple(row) for row in language_id.training_sample(docs.where(~held_out)).collect()])
    found = language_id.predict_language(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(read(spark, base, "pages"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """The SimHash fingerprint of every document and its group of near copies."""
    found = near_duplicates(read(spark, base, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_bytes(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document repeats an earlier one, byte by byte, and the digest of the rest."""
    return remove_repeats(read(spark, base, "documents")).drop("kept")


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document repeat passages of an earlier one, and the digest of the rest."""
    return remove_repeated_passages(read(spark, base, "documents")).drop("kept")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Every benchmark item that stands in a document, with the number of edits."""
    return find_leaks(read(spark, base, "documents"), read(spark, base, "benchmark"))


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """The piece ids of every document, and the text that they decode to."""
    table = PieceTable(tokenizer_file("piece_bpe_32k.model"))
    return decode_tokens(encode_texts(read(spark, base, "documents"), table), table)


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Which documents are equal but for white space, and which one of each group stays."""
    return exact_duplicates(read(spark, base, "documents"), digest="text_sha256")
