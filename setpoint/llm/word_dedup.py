"""Remove words that repeat an earlier passage, by relative Lempel-Ziv parsing.

The reference text, which is the corpus itself, lies in blocks (see ``repeats``).
Each passage is factored against the passages before it in its block: from the
left, the longest match with the reference becomes a factor. Factors of at least
20 words are duplicate spans. A match that begins inside one factor and ends in
the next is found by looking up the windows across each factor's end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from setpoint.llm.byte_dedup import stretches_of
from setpoint.llm.repeats import Windows, covered_mask, repeated_windows, with_covered
from setpoint.llm.textbytes import run_hashes, split_words, text_chunks

REPEATED_WORDS = 20
GRAM_WORDS = 10


class Reference:
    """Words of the passages seen so far, None after each, and a place of every window of ``size`` words."""

    def __init__(self, size: int):
        self.size, self.words, self.places = size, [], {}

    def factor(self, words: list[int], windows: list[int]) -> np.ndarray:
        """Mark the windows of a passage that the reference holds, then add the passage to it.

        ``windows`` are the hashes of the passage's windows. Earlier windows of the
        passage count as reference too.
        """
        base, reference, places, size = len(self.words), self.words, self.places, self.size
        reference.extend(words)
        reference.append(None)
        end = base + len(words)
        marked, at = np.zeros(len(windows), dtype=bool), 0
        while at < len(windows):
            source = places.setdefault(windows[at], base + at)
            if source == base + at:
                at += 1
                continue
            here, there = base + at + size, source + size
            while here < end and reference[here] == reference[there]:
                here, there = here + 1, there + 1
            after = min(here - base - size + 1, len(windows))
            marked[at:after] = True
            at = after
        return marked


def solve_by_factoring(windows: Windows):
    """A solver that factors the runs of a block in the order of their documents."""
    def solve(block: pa.Table) -> pa.Table:
        reference, found = Reference(windows.size), []
        for row in block.sort_by([("doc_id", "ascending"), ("at", "ascending")]).to_pylist():
            words = np.frombuffer(row["symbols"], dtype=np.uint64)
            at = np.arange(row["n"])
            hashes = run_hashes(windows.sums(words), at, at + windows.size)
            marked = reference.factor(words.tolist(), hashes.tolist())
            found += [(row["doc_id"], *s) for s in stretches_of(marked, row["at"])]
        doc_id, at, n = zip(*found) if found else ((), (), ())
        return pa.table({"doc_id": pa.array(doc_id, pa.int64()), "at": pa.array(at, pa.int32()), "n": pa.array(n, pa.int32())})

    return solve


def remove_repeated_words(spark: SparkSession, docs: DataFrame, size: int = REPEATED_WORDS) -> DataFrame:
    """Documents without the words of ``size``-word passages that occurred earlier.

    Returns doc_id, n_words, n_removed, kept_sha256 (of the other words, joined by
    single spaces) and kept_text (the text with only removed words and the space
    after them cut out; null for a null text). A passage counts as earlier by smaller
    doc_id, or by position in one text. Null and empty texts have no words. Rows that
    share a doc_id are cut alike. Rows without a doc_id are not compared. An empty
    table gives an empty result.
    """
    windows = Windows("words", size, max(1, min(GRAM_WORDS, size // 2)))
    stretches = repeated_windows(spark, docs, windows, solve_by_factoring(windows), keep_first=True)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            words = split_words(chunk)
            removed = covered_mask(len(words.starts), words.bounds, chunk.rows.column("froms"), chunk.rows.column("tos"))
            digests, kept, counts = [], [], []
            nexts = np.append(words.starts[1:], len(chunk.data))
            for text, (a, b) in enumerate(zip(words.bounds, words.bounds[1:])):
                low, high = chunk.bounds[text], chunk.bounds[text + 1]
                raw, gone = chunk.data[low:high].tobytes(), removed[a:b]
                if gone.any():
                    keep = np.ones(len(raw), dtype=bool)
                    for first, n in stretches_of(gone, int(a)):
                        keep[words.starts[first] - low:min(nexts[first + n - 1], high) - low] = False
                    raw = np.frombuffer(raw, dtype=np.uint8)[keep].tobytes()
                counts.append(int(gone.sum()))
                kept.append(raw.decode("utf-8"))
                digests.append(hashlib.sha256(b" ".join(raw.split())).hexdigest())
            texts = pa.array(kept, pa.string())
            nulls = chunk.rows.column("text").is_null()
            yield pa.RecordBatch.from_pydict({
                "doc_id": chunk.rows.column("doc_id"), "n_words": np.diff(words.bounds).astype(np.int64),
                "n_removed": np.array(counts, dtype=np.int64), "kept_sha256": digests,
                "kept_text": pa.compute.if_else(nulls, pa.scalar(None, pa.string()), texts)})

    return with_covered(docs.select("doc_id", "text"), stretches, windows).mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")
