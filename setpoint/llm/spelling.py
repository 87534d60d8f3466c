"""Group the spelling variants of a corpus: each rare word with the common word that is one edit away.

Two words are near if one code point was inserted, deleted or replaced. A word is cut
into two halves, its chunks, and one edit leaves one of them whole. In the other word
that chunk stands where it was, or one place further on if a code point was inserted
before it. So the shorter word of a pair gives its two chunks, the other gives the
grams of the same sizes at those places, and Spark joins them on the gram. Chunks are
as long as half a word, which keeps the words that share one few, and each pair is
verified inside the join, which Spark splits where one chunk is very common.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from setpoint.llm.textbytes import LOWER, text_chunks
from setpoint.sources.workspace import cut_lineage, write_and_reload

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LENGTH, LEAST_COUNT = 6, 5
#: A word is taken for a variant of one that is at least so many times as frequent.
DOMINANCE = 5


def count_words(docs: DataFrame, least_length: int) -> DataFrame:
    """How often each run of at least so many letters occurs, with A-Z in lower case."""
    runs, lower = re.compile(f"[{LETTERS}]{{{least_length},}}"), LOWER.tobytes()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            words = Counter()
            for text in chunk.texts():
                words.update(runs.findall(text.encode().translate(lower).decode()))
            yield pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()), "n": pa.array(words.values(), pa.int64())})

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """Both directions of every pair of words one edit apart: ``word``, ``other`` and ``other_n``."""
    def gram(at: Column | int, size: Column, length: Column, last: bool) -> Column:
        return F.struct(length.alias("length"), F.lit(last).alias("last"),
                        F.substring("word", F.lit(at) + 1 if isinstance(at, int) else at + 1, size).alias("gram"))

    length = F.char_length("word")
    half = F.floor(length / 2).cast("int")
    chunks = words.select(F.col("word").alias("short"), F.col("n").alias("short_n"), F.inline(F.array(
        gram(0, half, length, False), gram(half, length - half, length, True))))
    shorter = length - 1
    shorter_half = F.floor(shorter / 2).cast("int")
    grams = words.select(F.col("word").alias("long"), F.col("n").alias("long_n"), F.inline(F.array(
        gram(0, half, length, False), gram(half, length - half, length, True),
        gram(0, shorter_half, shorter, False), gram(shorter_half + 1, shorter - shorter_half, shorter, True))))
    first_half = F.floor(F.col("length") / 2).cast("int")
    pairs = chunks.join(grams, ["length", "last", "gram"]).where(
        ((F.char_length("long") > F.col("length")) | (F.col("short") < F.col("long")))
        & (~F.col("last") | (F.substring("short", F.lit(1), first_half) != F.substring("long", F.lit(1), first_half)))
        & (F.levenshtein("short", "long", 1) == 1))

    def side(word: str, other: str) -> Column:
        return F.struct(F.col(word).alias("word"), F.col(other).alias("other"), F.col(f"{other}_n").alias("other_n"))

    return pairs.select(F.inline(F.array(side("short", "long"), side("long", "short"))))


def follow(spark: SparkSession, forms: DataFrame, steps: int) -> DataFrame:
    """Replace each word's form by the last one that ``steps`` forms in a row lead to."""
    reach = 1
    while reach < steps:
        forms = cut_lineage(forms, spark)
        after = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        forms = forms.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        reach *= 2
    return forms


def spelling_variants(spark: SparkSession, docs: DataFrame, least_length: int = LEAST_LENGTH,
                      least_count: int = LEAST_COUNT, dominance: int = DOMINANCE) -> DataFrame:
    """One row per word with the more common word it is a variant of, if any.

    Words are the longest runs of the letters A-Z, a-z and U+00C0 to U+00FF in whole
    texts, with only A-Z put in lower case, of at least ``least_length`` (4 or more) code
    points and ``least_count`` occurrences. ``form`` is the most frequent of the near
    words, the first in code-point order where several tie, if it occurs at least
    ``dominance`` (2 or more) times as often as the word; else it is null. ``root`` is
    where following forms ends, the word itself without one. ``n``, ``n_near`` and
    ``form_n`` are the word's occurrences, its near words and the form's occurrences.
    Null and empty texts have no words, repeated rows count each, very long texts are
    read whole, and an empty table gives an empty result. Only ``text`` is read, so
    further columns may have any name.
    """
    words = write_and_reload(count_words(docs, least_length).where(F.col("n") >= least_count), spark, "word-counts")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other"))).alias("best"))
    accepted = -F.col("best.less") >= dominance * F.col("n")
    found = write_and_reload(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(accepted, F.col("best.other")).alias("form"),
        F.when(accepted, -F.col("best.less")).alias("form_n")), spark, "word-forms")
    most = found.agg(F.max("n")).first()[0] or 1
    roots = follow(spark, found.where("form is not null").select("word", F.col("form").alias("root")),
                   int(math.log(most, dominance)) + 1)
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
