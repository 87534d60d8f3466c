"""Hashes of words and word runs, computed with numpy on whole Arrow batches of text.

Words are the longest runs of bytes other than space and ``\\t \\n \\v \\f \\r``.
Hashes are 64-bit polynomials: a prefix sum over the text gives the hash of any
run as one difference, so a batch costs a few array operations, however many
words it holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20
MASK = (1 << 64) - 1
BASE = 0x9E3779B97F4A7C15
SEPARATORS = np.zeros(256, dtype=bool)
SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes of lower-cased text: A-Z become a-z, all others stay.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all input bits."""
    out = values ^ (values >> np.uint64(30))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(31)
    return out


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def powers(n: int, kind: str) -> np.ndarray:
    """The first ``n`` powers of the hash base (``up``) or of its inverse (``down``)."""
    have = _powers[kind]
    if len(have) < n:
        step = BASE if kind == "up" else pow(BASE, -1, 1 << 64)
        size = 1 << (n - 1).bit_length()
        have = np.full(size, step, dtype=np.uint64)
        have[0] = 1
        _powers[kind] = have = np.cumprod(have, dtype=np.uint64)
    return have[:n]


def prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Running polynomial sums of ``codes``; one longer than the input."""
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * powers(len(codes), "up"), out=sums[1:])
    return sums


def run_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of every run ``starts:ends``, the same wherever the run stands."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums), "down")[starts])


@dataclass
class TextChunk:
    """Some rows of a batch: their ids and the bytes of all their texts, end to end."""

    rows: pa.RecordBatch
    data: np.ndarray
    bounds: np.ndarray

    def texts(self, column: str = "text") -> list[str]:
        return ["" if t is None else t for t in self.rows.column(column).to_pylist()]


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = CHUNK_BYTES) -> Iterator[TextChunk]:
    """Cut batches into row slices of about ``max_bytes`` of text; a null text has no bytes.

    A text longer than that is a chunk of its own: texts are never cut.
    """
    for batch in batches:
        texts = batch.column(column)
        if batch.num_rows == 0:
            continue
        if texts.null_count:
            texts = texts.fill_null("")
        texts = texts.cast(pa.large_string())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + max_bytes, "right")) - 1)
            to = min(to, len(texts))
            yield TextChunk(batch.slice(at, to - at), data[bounds[at]:bounds[to]], bounds[at:to + 1] - bounds[at])
            at = to


@dataclass
class Words:
    """Words of a chunk: byte span and hash of each, and each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_words(chunk: TextChunk, separators: np.ndarray = SEPARATORS, lower: bool = False) -> Words:
    data = LOWER[chunk.data] if lower else chunk.data
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~separators[data]
    first = inside[1:] & ~inside[:-1]
    last = inside[:-1] & ~inside[1:]
    edges = chunk.bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    touching = edges[inside[edges] & inside[edges + 1]]
    first[touching] = True
    last[touching] = True
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    hashes = run_hashes(prefix_hashes(BYTE_CODES[data]), starts, ends)
    return Words(starts, ends, hashes, np.searchsorted(starts, chunk.bounds))


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's ``size``-word shingles, end to end, and where each set starts.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    sums, sets = prefix_hashes(words.hashes), []
    for a, b in zip(words.bounds, words.bounds[1:]):
        starts = np.arange(a, max(b - size, a) + 1) if b > a else np.zeros(0, dtype=np.int64)
        sets.append(np.unique(run_hashes(sums, starts, np.minimum(starts + size, b))))
    return (np.concatenate(sets) if sets else np.zeros(0, dtype=np.uint64),
            np.cumsum([0, *map(len, sets)]))


def minwise(hashes: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
    """``count`` MinHash values for each stretch of hashes that begins at ``starts`` (none empty)."""
    out = np.empty((len(starts), count), dtype=np.uint64)
    for i, factor in enumerate(mix(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)):
        out[:, i] = np.minimum.reduceat(hashes * factor, starts)
    return out
