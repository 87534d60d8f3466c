"""Clean a corpus of documents for training and encode it, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns the documents that the next
one works on, with the columns of the documents table; the last returns their
encoded texts. Documents with null texts leave with the first stage, which finds no
language in them.

A document is known by its doc_id. Rows without one can't be traced and leave with the
first stage. Of rows that share one, the row whose text sorts first stays, whatever
the order in which they are read. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setpoint.llm import decontamination, language, near_documents, pieces, word_dedup
from setpoint.sources.workspace import write_and_reload

#: Posterior probability that a language needs to be believed.
LEAST_LANGUAGE_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose text is in one of the languages that the labels teach."""
    found = language.identify(spark, docs).where(
        (F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_semi")


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates, and one row of each document."""
    found = near_documents.near_duplicates(spark, docs)
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    kept = docs.join(found.where("kept").select("doc_id").distinct(), "doc_id", "left_semi")
    first = kept.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(
        F.min_by(F.struct(*docs.columns), F.struct("text", F.xxhash64(*docs.columns))).alias("row"))
    return kept.join(repeated, "doc_id", "left_anti").union(first.select("row.*"))


def new_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has, and count the characters anew."""
    kept = word_dedup.remove_repeated_words(spark, docs).select("doc_id", "kept_text")
    return docs.join(kept, "doc_id").withColumns(
        {"text": F.col("kept_text"), "n_chars": F.char_length("kept_text").cast("long")}).select(docs.columns)


def unleaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    leaks = decontamination.contaminated(spark, docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts into pieces and check that they decode to the same texts."""
    return pieces.encode_documents(spark, docs)


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each_group),
    ("passage deduplication", new_passages),
    ("benchmark decontamination", unleaked),
    ("piece encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table, writing and rereading each stage's result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, folder), spark, name.replace(" ", "-"))
    return docs
