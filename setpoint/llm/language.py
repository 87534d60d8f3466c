"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased, and every stretch without letters becomes a word border.
Each run of one, two and three characters falls into one of ``BUCKETS`` buckets.
Training counts buckets by language in each task and adds the counts up in Spark.
Scoring looks the n-grams of a whole batch up in the matrix of log-probabilities
and sums them by text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from setpoint.llm.textbytes import text_chunks

BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
ORDERS = (1, 2, 3)
UNDETERMINED = "und"

_letters: list[np.ndarray] = []


def letter_table() -> np.ndarray:
    """For every code point, whether it is a letter; built once in each process."""
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool))
    return _letters[0]


def ngram_buckets(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram order, the bucket of every n-gram and each text's first n-gram."""
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer("".join(f" {t} " for t in lowered).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    bounds = np.concatenate([[0], np.cumsum([len(t) + 2 for t in lowered])])
    letters = letter_table()[codes]
    keep = letters.copy()
    keep[:-1] |= letters[1:]
    codes = np.where(letters, codes, np.uint32(0))[keep]
    letters = codes > 0
    bounds = np.concatenate([[0], np.cumsum(keep)])[bounds]
    mixed = np.zeros(len(codes), dtype=np.uint32)
    for order in ORDERS:
        mixed = mixed[:len(codes) - order + 1] * np.uint32(0x01000193) + codes[order - 1:] + np.uint32(order)
        spread = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x9E3779B1)
        here = letters[:len(mixed)] if order < 3 else letters[1:len(mixed) + 1]
        yield (spread >> np.uint32(32 - BUCKET_BITS))[here], np.concatenate([[0], np.cumsum(here)])[
            np.minimum(bounds, len(mixed))]


@dataclass
class LanguageModel:
    languages: list[str]
    log_probs: np.ndarray
    priors: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and its posterior probability; ``und`` and 0 for a text without letters."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        totals = np.tile(self.priors, (len(texts), 1))
        known = np.zeros(len(texts), dtype=bool)
        for buckets, bounds in ngram_buckets(texts):
            filled = np.flatnonzero(np.diff(bounds))
            if len(filled):
                known[filled] = True
                totals[filled] += np.add.reduceat(self.log_probs[buckets], bounds[filled], axis=0, dtype=np.float64)
        best = totals.argmax(axis=1)
        scores = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        return [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known)], np.where(known, scores, 0.0)


def train(labelled: DataFrame) -> LanguageModel:
    """Fit the model on all rows of ``labelled`` that have a text and a ``lang``.

    The driver receives one row per language and bucket, whatever the number of rows.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        texts_of: dict[str, int] = {}
        for chunk in text_chunks(batches):
            langs = np.array(chunk.rows.column("lang").to_pylist(), dtype=object)
            texts = np.array(chunk.texts(), dtype=object)
            for lang in set(langs):
                own = list(texts[langs == lang])
                total = counts.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
                texts_of[lang] = texts_of.get(lang, 0) + len(own)
                for buckets, _ in ngram_buckets(own):
                    total += np.bincount(buckets, minlength=BUCKETS)
        for lang, total in counts.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({
                "lang": [lang] * (len(seen) + 1), "bucket": np.append(seen, -1),
                "n": np.append(total[seen], texts_of[lang])})

    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    counted = rows.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = counted.toPandas()
    languages = sorted(table["lang"].unique())
    counts, texts = np.ones((BUCKETS, len(languages))), np.ones(len(languages))
    for k, lang in enumerate(languages):
        own = table[table["lang"] == lang]
        grams = own[own["bucket"] >= 0]
        counts[grams["bucket"], k] += grams["n"]
        texts[k] = own["n"][own["bucket"] < 0].sum()
    logs = np.log(counts / counts.sum(axis=0, keepdims=True)).astype(np.float32)
    return LanguageModel(languages, logs, np.log(texts / texts.sum()))


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """A fixed quarter of the documents that never takes part in training."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 4 == 2


def identify(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Predict the language of every document from its text alone.

    The model learns from the documents with a text and a language that are not
    held out. Texts that are null, empty or without letters get ``und`` with score
    0, as do all texts if nothing can be learned. Repeated rows are predicted each;
    an empty table gives an empty result; only ``doc_id``, ``text`` and ``lang``
    are read. A missing ``doc_id`` counts as not held out.
    """
    marked = docs.select("doc_id", "text", "lang", F.coalesce(held_out(), F.lit(False)).alias("held_out"))
    model = spark.sparkContext.broadcast(train(marked.where("not held_out")))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            langs, scores = model.value.predict(chunk.texts())
            yield pa.RecordBatch.from_pydict({
                "doc_id": chunk.rows.column("doc_id"), "held_out": chunk.rows.column("held_out"),
                "lang_pred": pa.array(langs, pa.string()), "score": scores})

    return marked.select("doc_id", "text", "held_out").mapInArrow(
        predict, "doc_id long, held_out boolean, lang_pred string, score double")
