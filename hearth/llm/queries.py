"""The corpus jobs over stored tables, each a function of (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.decontamination import contaminated
from hearth.llm.fill_middle import fill_in_middle_digests
from hearth.llm.language_id import identify_languages
from hearth.llm.licenses import scan_licenses
from hearth.llm.line_dedup import dedup_lines
from hearth.llm.packing import pack, read_tokenizer
from hearth.llm.repetition import text_quality
from hearth.llm.secrets import secret_digests
from hearth.llm.sharding import shard_documents
from hearth.llm.simhash import near_duplicates
from hearth.llm.token_counts import sentencepiece_vocabulary, token_counts
from hearth.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the vocabulary in the folder that TOKENIZER_DIR names."""
    vocabulary = sentencepiece_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    return token_counts(read_table(spark, folder, "documents"), vocabulary)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition and symbol measures of every document, and whether it is kept."""
    return text_quality(read_table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier one has, and how many it lost."""
    return dedup_lines(read_table(spark, folder, "documents")).select("doc_id", "text", "n_lines", "n_removed")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of them, chosen by their ids, is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return identify_languages(read_table(spark, folder, "documents"), held_out)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence that each document is, and those that its lines name."""
    return scan_licenses(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it belongs to."""
    return near_duplicates(read_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 16 shards of near equal bytes."""
    placed = shard_documents(read_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens placed in sequences of 2,048."""
    return pack(read_table(spark, folder, "documents"), read_tokenizer())


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and random strings in every document."""
    return secret_digests(read_table(spark, folder, "documents"))


def document_fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle text, and what restoring it gives."""
    return fill_in_middle_digests(read_table(spark, folder, "documents"))
