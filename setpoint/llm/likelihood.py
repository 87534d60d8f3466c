"""Score documents by masked pseudo-likelihood under a small bidirectional network.

The network sees the two words on each side of a hidden word and predicts its symbol.
The most frequent words of the corpus each have their own symbol, all others share
symbols by their last letters. Every task trains on its own documents from the same
start; the weights are averaged in Spark, and the next pass goes on from there.

The probability of a word is that of its symbol times the word's share of all
occurrences of the symbol, from the counts of all words of the corpus. A document's
score is the sum of the log-probabilities of all its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setpoint.llm.textbytes import TextChunk, mix, split_words, text_chunks
from setpoint.sources.workspace import write_and_reload

SYMBOLS, OWN_SYMBOLS = 256, 128
SHARED_SYMBOLS = SYMBOLS - OWN_SYMBOLS
#: Every task holds the counts of words that make up at least one in so many; those of rarer words are joined.
RARE = 1 << 18
WIDTH = 24
OFFSETS = (-2, -1, 1, 2)
#: Passes over the corpus; each trains on its own share of the words, and together they train on every word.
PASSES = 2
BATCH, RATE = 1024, 0.5


def word_keys(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
    """Key of every word of a chunk, and where each text starts.

    A key is the word's hash, with the number of the symbol that its last letters share in the low bits.
    """
    words = split_words(chunk)
    last = chunk.data[words.ends - 1].astype(np.uint64)
    before = np.where(words.ends - words.starts > 1, chunk.data[np.maximum(words.ends - 2, 0)], 0).astype(np.uint64)
    shared = mix(last * np.uint64(256) + before) % np.uint64(SHARED_SYMBOLS)
    return words.hashes // np.uint64(SHARED_SYMBOLS) * np.uint64(SHARED_SYMBOLS) + shared, words.bounds


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word, by its key, occurs in all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            words, n = np.unique(word_keys(chunk)[0], return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": words.view(np.int64), "n": n})

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def look_up(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key stands in a sorted table, and whether it is there at all."""
    if not len(table):
        return np.zeros(len(keys), dtype=np.int64), np.zeros(len(keys), dtype=bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def symbols_of(keys: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Symbol of every word; ``own`` holds the sorted keys of the words that have their own."""
    at, found = look_up(own, keys)
    return np.where(found, at, OWN_SYMBOLS + (keys % np.uint64(SHARED_SYMBOLS)).astype(np.int64))


def symbol_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Every batch with the symbols of all its texts, end to end, and where each text starts."""
    for batch in batches:
        column = batch.column("symbols").cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
        data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
        yield batch, data[bounds[0]:bounds[-1]].astype(np.int16), bounds - bounds[0]


def contexts(symbols: np.ndarray, bounds: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Symbols around each place; beyond the ends of a text stands one of its own."""
    text = np.searchsorted(bounds, places, "right") - 1
    around = places[:, None] + np.array(OFFSETS)
    inside = (around >= bounds[text][:, None]) & (around < bounds[text + 1][:, None])
    return np.where(inside, symbols[np.clip(around, 0, len(symbols) - 1)], SYMBOLS)


class Network:
    """Embeddings by side and distance, one hidden layer, and a softmax over all symbols."""

    def __init__(self):
        rng = np.random.default_rng(11)
        self.into = rng.normal(0, 0.1, (len(OFFSETS), SYMBOLS + 1, WIDTH)).astype(np.float32)
        self.out = rng.normal(0, 0.1, (WIDTH + 1, SYMBOLS)).astype(np.float32)

    def flat(self) -> np.ndarray:
        return np.concatenate([self.into.ravel(), self.out.ravel()])

    def load(self, weights: np.ndarray) -> Network:
        cut = self.into.size
        self.into = weights[:cut].astype(np.float32).reshape(self.into.shape)
        self.out = weights[cut:].astype(np.float32).reshape(self.out.shape)
        return self

    def forward(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hidden layer with a constant, and the logits of all symbols, at most 0."""
        hidden = np.ones((len(around), WIDTH + 1), dtype=np.float32)
        np.tanh(sum(self.into[k][around[:, k]] for k in range(len(OFFSETS))), out=hidden[:, :WIDTH])
        logits = hidden @ self.out
        logits -= logits.max(axis=1, keepdims=True)
        return hidden, logits

    def step(self, around: np.ndarray, target: np.ndarray) -> None:
        """One step of gradient descent on the mean log-loss."""
        hidden, error = self.forward(around)
        np.exp(error, out=error)
        rate = np.float32(RATE / len(target))
        error *= rate / error.sum(axis=1, keepdims=True)
        error[np.arange(len(target)), target] -= rate
        back = (error @ self.out[:WIDTH].T) * (1 - hidden[:, :WIDTH] ** 2) * 4
        self.out -= hidden.T @ error
        for k in range(len(OFFSETS)):
            order = np.argsort(around[:, k], kind="stable")
            symbols = around[order, k]
            first = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
            self.into[k][symbols[first]] -= np.add.reduceat(back[order], first, axis=0)

    def log_probabilities(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Log-probability of every symbol given its neighbours."""
        out = np.empty(len(symbols))
        for at in range(0, len(symbols), BATCH):
            places = np.arange(at, min(at + BATCH, len(symbols)))
            _, logits = self.forward(contexts(symbols, bounds, places))
            out[places] = logits[np.arange(len(places)), symbols[places]]
            out[places] -= np.log(np.exp(logits, out=logits).sum(axis=1))
        return out


def train(spark: SparkSession, encoded: DataFrame) -> Network:
    """Average the networks that the tasks trained on the ``symbols`` of their documents, pass after pass."""
    network = Network()
    for number in range(PASSES):
        start = spark.sparkContext.broadcast(network.flat())

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            local, seen = Network().load(start.value), 0
            for _, symbols, bounds in symbol_chunks(batches):
                places = np.random.default_rng(len(symbols)).permutation(len(symbols))[number::PASSES]
                for at in range(0, len(places), BATCH):
                    part = places[at:at + BATCH]
                    local.step(contexts(symbols, bounds, part), symbols[part])
                seen += len(places)
            if seen:
                weights = local.flat().astype(np.float64) * seen
                yield pa.RecordBatch.from_pydict({
                    "place": np.arange(-1, len(weights)), "weight": np.append(float(seen), weights)})

        sums = encoded.select("symbols").mapInArrow(learn, "place long, weight double").groupBy("place").agg(
            F.sum("weight").alias("weight"))
        table = sums.toPandas().sort_values("place")["weight"].to_numpy()
        if len(table):
            network.load(table[1:] / table[0])
    return network


def score_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Summed and mean log-probability of the words of every document.

    Returns doc_id, n_words, log_probability and mean_log_probability. Null texts and
    texts without words score 0 with a null mean. Repeated rows are scored each and
    train the network each; an empty table gives an empty result. The driver receives
    the averaged weights, the counts of the symbols and those of at most ``RARE``
    words; all other words' counts stay in Spark, however many words there are.
    """
    counts = write_and_reload(count_words(docs), spark, "word-counts")
    top = counts.orderBy(F.desc("n"), "word").limit(OWN_SYMBOLS).toPandas()
    top = top.assign(word=top["word"].to_numpy(dtype=np.int64).view(np.uint64)).sort_values("word")
    own = top["word"].to_numpy()
    shared = counts.groupBy(F.pmod("word", F.lit(SHARED_SYMBOLS)).alias("symbol")).agg(F.sum("n").alias("n")).toPandas()
    of_symbol = np.zeros(SYMBOLS)
    of_symbol[OWN_SYMBOLS + shared["symbol"].to_numpy(dtype=np.int64)] = shared["n"]
    total = int(of_symbol.sum())
    np.subtract.at(of_symbol, symbols_of(own, own[:0]), top["n"].to_numpy(dtype=np.float64))
    of_symbol[:len(own)] = top["n"]

    is_rare = F.col("n") < total / RARE
    frequent = counts.where(~is_rare).toPandas()
    keys = frequent["word"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(keys)
    tables = spark.sparkContext.broadcast((
        np.log(np.maximum(of_symbol, 1)), keys[order], np.log(frequent["n"].to_numpy(dtype=np.float64))[order]))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbol_logs, known, known_logs = tables.value
        for chunk in text_chunks(batches):
            keys, bounds = word_keys(chunk)
            symbols = symbols_of(keys, own)
            at, found = look_up(known, keys)
            shares = -symbol_logs[symbols]
            shares[found] += known_logs[at[found]]
            sums = np.concatenate([[0.0], np.cumsum(shares)])
            rare = np.concatenate([[0], np.cumsum(~found)])[bounds]
            data = symbols.astype(np.uint8).tobytes()
            yield pa.RecordBatch.from_pydict({
                "row": chunk.rows.column("row"), "doc_id": chunk.rows.column("doc_id"),
                "symbols": pa.array([data[a:b] for a, b in zip(bounds, bounds[1:])], pa.binary()),
                "known": sums[bounds[1:]] - sums[bounds[:-1]],
                "rare": pa.ListArray.from_arrays(rare.astype(np.int32), keys[~found].view(np.int64))})

    encoded = write_and_reload(
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
            encode, "row long, doc_id long, symbols binary, known double, rare array<long>"), spark, "word-symbols")
    network = spark.sparkContext.broadcast(train(spark, encoded))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, symbols, bounds in symbol_chunks(batches):
            sums = np.concatenate([[0.0], np.cumsum(network.value.log_probabilities(symbols, bounds))])
            yield pa.RecordBatch.from_pydict({
                "row": batch.column("row"), "doc_id": batch.column("doc_id"), "n_words": np.diff(bounds),
                "known": batch.column("known").to_numpy() + sums[bounds[1:]] - sums[bounds[:-1]]})

    scored = encoded.select("row", "doc_id", "symbols", "known").mapInArrow(
        score, "row long, doc_id long, n_words long, known double")
    joined = (encoded.select("row", F.explode("rare").alias("word")).join(counts.where(is_rare), "word")
              .groupBy("row").agg(F.sum(F.log("n")).alias("joined")))
    log_probability = F.col("known") + F.coalesce("joined", F.lit(0.0))
    return scored.join(joined, "row", "left").select(
        "doc_id", "n_words", log_probability.alias("log_probability"),
        F.when(F.col("n_words") > 0, log_probability / F.col("n_words")).alias("mean_log_probability"))
