"""Remove every byte that lies in a 200-byte string occurring more than once.

Texts that may hold such strings are gathered in blocks (see ``repeats``). Each
block gets a suffix array, in which equal strings stand side by side.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from setpoint.llm.repeats import Windows, covered_mask, repeated_windows, with_covered
from setpoint.llm.suffixes import suffix_array
from setpoint.llm.textbytes import run_hashes, text_chunks

REPEATED_BYTES = 200
GRAM_BYTES = 100


def stretches_of(marked: np.ndarray, start: int = 0) -> list[tuple[int, int]]:
    """First place and length of each stretch of marks."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marked.astype(np.int8), [0]])))
    return [(int(a) + start, int(b - a)) for a, b in zip(edges[::2], edges[1::2])]


def solve_with_suffixes(windows: Windows):
    """A solver that marks equal neighbours in the suffix array of a block."""
    def solve(block: pa.Table) -> pa.Table:
        rows = block.to_pylist()
        texts = [np.frombuffer(r["symbols"], dtype=np.uint8).astype(np.int16) + 1 for r in rows]
        gap = np.zeros(1, dtype=np.int16)
        joined = np.concatenate([x for t in texts for x in (t, gap)])
        starts = np.cumsum([0] + [len(t) + 1 for t in texts])
        valid = np.zeros(len(joined), dtype=bool)
        copied = np.zeros(len(joined), dtype=bool)
        for start, row in zip(starts, rows):
            valid[start:start + row["n"]] = True
            copied[start:start + row["n"]] = row["copies"] > 1
        order = suffix_array(joined)
        order = order[valid[order]]
        sums = windows.sums(np.maximum(joined - 1, 0).astype(np.uint8))
        strings = run_hashes(sums, order, order + windows.size)
        same = np.flatnonzero(strings[1:] == strings[:-1])
        repeated = np.zeros(len(joined), dtype=bool)
        repeated[order[same]] = repeated[order[same + 1]] = True
        repeated &= ~copied
        found = [(r["doc_id"], at, n) for s, r in zip(starts, rows)
                 for at, n in stretches_of(repeated[s:s + r["n"]], r["at"])]
        doc_id, at, n = zip(*found) if found else ((), (), ())
        return pa.table({"doc_id": pa.array(doc_id, pa.int64()), "at": pa.array(at, pa.int32()), "n": pa.array(n, pa.int32())})

    return solve


def remove_repeated_bytes(spark: SparkSession, docs: DataFrame, size: int = REPEATED_BYTES) -> DataFrame:
    """What is left of each document without its repeated ``size``-byte strings.

    Returns doc_id, n_bytes, n_removed, n_spans (removed stretches), kept_sha256 (of
    the other bytes, joined) and kept (those bytes). A string counts as repeated if it
    starts at any other place, in the same text or another; strings do not run across
    texts. Null and empty texts have no bytes. Repeated rows repeat their text, so
    long ones lose all of it. Rows that share a doc_id but not a text are cut alike.
    Rows without a doc_id are not compared. An empty table gives an empty result.
    """
    windows = Windows("bytes", size, max(1, min(GRAM_BYTES, size // 2)))
    stretches = repeated_windows(spark, docs, windows, solve_with_suffixes(windows), keep_first=False)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            removed = covered_mask(len(chunk.data), chunk.bounds, chunk.rows.column("froms"), chunk.rows.column("tos"))
            parts = [(removed[a:b], chunk.data[a:b]) for a, b in zip(chunk.bounds, chunk.bounds[1:])]
            kept = [data[~gone].tobytes() if gone.any() else data.tobytes() for gone, data in parts]
            yield pa.RecordBatch.from_pydict({
                "doc_id": chunk.rows.column("doc_id"), "n_bytes": np.diff(chunk.bounds),
                "n_removed": np.array([gone.sum() for gone, _ in parts], dtype=np.int64),
                "n_spans": np.array([np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) > 0) for gone, _ in parts], dtype=np.int64),
                "kept_sha256": [hashlib.sha256(k).hexdigest() for k in kept], "kept": pa.array(kept, pa.binary())})

    return with_covered(docs.select("doc_id", "text"), stretches, windows).mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
