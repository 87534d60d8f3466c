"""Corpus jobs over the tables of a folder: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from setpoint.llm import (alignment, byte_dedup, decontamination, language, likelihood, near_documents, packing, pieces, sharding,
                          token_counts, vectors, word_dedup)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return decontamination.contaminated(spark, documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes, with equal texts in one shard."""
    return sharding.shard_by_bytes(spark, documents(spark, folder))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, proven to decode to its text."""
    return pieces.encode_documents(spark, documents(spark, folder))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without any 200-byte string that occurs twice."""
    return byte_dedup.remove_repeated_bytes(spark, documents(spark, folder)).drop("kept")


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 20-word passages that occurred earlier."""
    return word_dedup.remove_repeated_words(spark, documents(spark, folder)).drop("kept_text")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a network trained on all of them."""
    return likelihood.score_documents(spark, documents(spark, folder))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles."""
    return near_documents.near_duplicates(spark, documents(spark, folder), size=4)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with one label and a cosine of 0.98 or more."""
    return vectors.near_duplicate_vectors(spark, spark.read.parquet(f"{folder}/embeddings.parquet"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-pair tokens of every document, and which exceed a context of 2048."""
    return token_counts.count_tokens(spark, documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from those that are not held out."""
    return language.identify(spark, documents(spark, folder))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How two vocabularies' tokens of every document line up, and how common its links are."""
    return alignment.align_documents(spark, documents(spark, folder))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of 1024 tokens and of nearly equal cost that hold all documents."""
    return packing.pack_documents(spark, documents(spark, folder)).drop("ids")
