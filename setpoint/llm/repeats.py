"""Find repeated windows of bytes or words across all documents, in a few bounded steps.

A window is ``window`` consecutive bytes or words of one text. Its key is the
smallest hash among its short grams, so equal windows always have equal keys, and
neighbouring windows mostly share theirs. Windows in a row with one key make a run.

1. Whole runs are counted over the corpus. Equal runs repeat all their windows.
2. Only keys with several different runs can hide further repeats, and runs in which
   the gram of the key stands more than once, as in periodic text. Those runs are
   cut out of one text each and dealt into blocks by key; a solver, given by the
   caller, finds the equal windows inside each block.
3. A key with very many different runs would overfill a block. Its windows are
   counted one by one instead, by hash, which Spark can spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from setpoint.llm.textbytes import BYTE_CODES, TextChunk, prefix_hashes, run_hashes, split_words, text_chunks
from setpoint.sources.workspace import write_and_reload

#: Symbols that one block holds: sorting suffixes is faster in blocks that fit in a processor's cache.
BLOCK_SYMBOLS = {"bytes": 30_000, "words": 1_000_000}
#: Different runs of one key that go into a block.
KEY_RUNS = 5_000


@dataclass(frozen=True)
class Windows:
    """What a window is made of, its size, and the size of the grams that give its key."""

    unit: str
    size: int
    gram: int

    def symbols(self, chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of a chunk, and where each text starts among them."""
        if self.unit == "bytes":
            return chunk.data, chunk.bounds
        words = split_words(chunk)
        return words.hashes, words.bounds

    @property
    def kind(self) -> np.dtype:
        return np.dtype(np.uint8 if self.unit == "bytes" else np.uint64)

    def sums(self, symbols: np.ndarray) -> np.ndarray:
        return prefix_hashes(BYTE_CODES[symbols] if self.unit == "bytes" else symbols)


def sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Minimum or maximum of each ``width`` neighbouring values."""
    done = 1
    while done * 2 <= width:
        values, done = pick(values[:-done], values[done:]), done * 2
    return pick(values[:len(values) - (width - done)], values[width - done:]) if done < width else values


def window_runs(windows: Windows, sums: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, first window, number of windows, key, hash and a mark of every run.

    The mark says that the run may hold one window twice.
    """
    n = len(sums) - 1
    if n < windows.size:
        return tuple(np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64, bool))
    at, width = np.arange(n - windows.gram + 1), windows.size - windows.gram + 1
    grams = run_hashes(sums, at, at + windows.gram)
    keys = sliding(np.minimum, grams, width)
    whole = np.arange(len(keys)) + windows.size <= np.repeat(bounds[1:], np.diff(bounds))[:len(keys)]
    first = np.ones(len(keys), dtype=bool)
    first[1:] = (keys[1:] != keys[:-1]) | (whole[1:] != whole[:-1])
    first[bounds[bounds < len(keys)]] = True
    starts = np.flatnonzero(first)
    counts = np.diff(np.append(starts, len(keys)))
    starts, counts = starts[whole[starts]], counts[whole[starts]]
    text = np.searchsorted(bounds, starts, "right") - 1

    padded = np.concatenate([np.zeros(width - 1, np.uint64), keys, np.zeros(width - 1, np.uint64)])
    smallest = np.flatnonzero(grams == sliding(np.maximum, padded, width))
    pairs = np.concatenate([[0, 0], np.cumsum(grams[smallest[1:]] == grams[smallest[:-1]])])
    low = np.searchsorted(smallest, starts)
    high = np.searchsorted(smallest, starts + counts + width - 2, "right")
    again = pairs[high] > pairs[low + 1]
    return (text, starts - bounds[text], counts, keys[starts],
            run_hashes(sums, starts, starts + counts + windows.size - 1), again)


def scan_runs(docs: DataFrame, windows: Windows, combine: bool) -> DataFrame:
    """One row per run; with ``combine``, equal runs of a batch make one row that counts them."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            symbols, bounds = windows.symbols(chunk)
            text, at, n, key, run, again = window_runs(windows, windows.sums(symbols), bounds)
            doc = chunk.rows.column("doc_id").to_numpy(zero_copy_only=False)[text] if len(text) else np.zeros(0, np.int64)
            copies = np.ones(len(run), dtype=np.int64)
            if combine and len(run):
                order = np.lexsort((at, doc, run))
                first = np.flatnonzero(np.append(True, np.diff(run[order]) != 0))
                copies = np.diff(np.append(first, len(run)))
                doc, at, n, key, run, again = (x[order[first]] for x in (doc, at, n, key, run, again))
            yield pa.RecordBatch.from_pydict({
                "doc_id": doc.astype(np.int64), "at": at.astype(np.int32), "n": n.astype(np.int32),
                "key": key.view(np.int64), "run": run.view(np.int64), "copies": copies, "again": again})

    return docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(
        scan, "doc_id long, at int, n int, key long, run long, copies long, again boolean")


def cut_runs(docs: DataFrame, runs: DataFrame, windows: Windows) -> DataFrame:
    """Add to each run the symbols that its windows cover."""
    wanted = runs.groupBy("doc_id").agg(F.collect_list(F.struct("at", "n", "key", "copies", "variants")).alias("runs"))
    fields = ["at", "n", "key", "copies", "variants"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            symbols, bounds = windows.symbols(chunk)
            lists = chunk.rows.column("runs")
            sizes = np.diff(lists.offsets.to_numpy())
            flat = pa.Table.from_batches([pa.RecordBatch.from_struct_array(lists.flatten())]).select(fields)
            text = np.repeat(np.arange(len(sizes)), sizes)
            starts = bounds[text] + flat["at"].to_numpy()
            ends = starts + flat["n"].to_numpy() + windows.size - 1
            raw, width = symbols.tobytes(), windows.kind.itemsize
            columns = {c: flat[c].combine_chunks() for c in fields}
            yield pa.RecordBatch.from_pydict({
                "doc_id": chunk.rows.column("doc_id").take(pa.array(text)), **columns,
                "symbols": pa.array([raw[a * width:b * width] for a, b in zip(starts, ends)], pa.binary())})

    return docs.select("doc_id", "text").join(wanted, "doc_id").select("doc_id", "text", "runs").mapInArrow(
        cut, "doc_id long, at int, n int, key long, copies long, variants long, symbols binary")


def count_windows(runs: DataFrame, windows: Windows) -> DataFrame:
    """Every window of the given runs with how often it occurs and where first."""
    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                run = batch.slice(row, 1).to_pylist()[0]
                sums = windows.sums(np.frombuffer(run["symbols"], dtype=windows.kind))
                at = np.arange(run["n"])
                yield pa.RecordBatch.from_pydict({
                    "window": run_hashes(sums, at, at + windows.size).view(np.int64),
                    "doc_id": np.full(len(at), run["doc_id"]), "at": (at + run["at"]).astype(np.int32),
                    "copies": np.full(len(at), run["copies"])})

    found = runs.mapInArrow(hash_windows, "window long, doc_id long, at int, copies long")
    total = found.groupBy("window").agg(F.sum("copies").alias("total"), F.min(F.struct("doc_id", "at")).alias("first"))
    return found.join(total.where("total > 1"), "window")


Solver = Callable[[pa.Table], pa.Table]


def repeated_windows(spark: SparkSession, docs: DataFrame, windows: Windows, solve: Solver, keep_first: bool) -> DataFrame:
    """Stretches of windows to remove: doc_id, at (first window) and n (windows).

    With ``keep_first`` the earliest occurrence of each window stays, by doc_id and
    position; else all occurrences of a repeated window are listed. ``solve`` gets a
    block of runs (doc_id, at, n, copies, symbols) and returns stretches like these.
    """
    by_key = Window.partitionBy("key")
    runs = (scan_runs(docs, windows, combine=True).repartition("key")
            .groupBy("key", "run", "n")
            .agg(F.sum("copies").alias("copies"), F.min(F.struct("doc_id", "at")).alias("first"), F.max("again").alias("again"))
            .withColumn("variants", F.count("*").over(by_key) + F.col("again").cast("long")))
    runs = write_and_reload(runs.where("copies > 1 or variants > 1"), spark, "repeated-runs")
    again = scan_runs(docs, windows, combine=False).select("run", "doc_id", "at", "n").join(
        runs.where("copies > 1").select("run", "first"), "run")
    if keep_first:
        again = again.where("struct(doc_id, at) != first")
    stretches = again.select("doc_id", "at", "n")

    unsolved = runs.where("variants > 1").select("first.*", "n", "key", "copies", "variants")
    symbols = unsolved.agg(F.sum(F.col("n") + windows.size)).first()[0] or 0
    if not symbols:
        return stretches
    pieces = write_and_reload(cut_runs(docs, unsolved, windows), spark, "runs-with-symbols")
    blocks = -(-symbols // BLOCK_SYMBOLS[windows.unit])
    solved = (pieces.where(F.col("variants") <= KEY_RUNS)
              .withColumn("block", F.pmod(F.xxhash64("key"), F.lit(blocks)))
              .select("block", "doc_id", "at", "n", "copies", "symbols")
              .groupBy("block").applyInArrow(solve, "doc_id long, at int, n int"))
    counted = count_windows(pieces.where(F.col("variants") > KEY_RUNS), windows)
    counted = counted.where("struct(doc_id, at) != first") if keep_first else counted
    return stretches.union(solved).union(counted.select("doc_id", "at", F.lit(1)))


def with_covered(docs: DataFrame, stretches: DataFrame, windows: Windows) -> DataFrame:
    """Documents with the spans of symbols that removed windows cover, as arrays ``froms`` and ``tos``."""
    spans = stretches.groupBy("doc_id").agg(F.collect_list("at").alias("froms"), F.collect_list(
        F.col("at") + F.col("n") + windows.size - 1).alias("tos"))
    return docs.join(spans, "doc_id", "left")


def covered_mask(n: int, bounds: np.ndarray, froms: pa.ListArray, tos: pa.ListArray) -> np.ndarray:
    """Marks the symbols of a chunk that lie in one of the spans."""
    edges = np.zeros(n + 1, dtype=np.int64)
    filled = froms.fill_null([]) if froms.null_count else froms
    text = np.repeat(np.arange(len(filled)), np.diff(filled.offsets.to_numpy()))
    np.add.at(edges, bounds[text] + filled.flatten().to_numpy(), 1)
    ends = (tos.fill_null([]) if tos.null_count else tos).flatten().to_numpy()
    np.add.at(edges, bounds[text] + ends, -1)
    return np.cumsum(edges[:-1]) > 0
