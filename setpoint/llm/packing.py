"""Pack documents into training sequences of nearly equal cost, without padding.

A document's tokens are cut into pieces no longer than a sequence. Within a
sequence every piece attends to itself alone, so a piece costs a share that grows
with its length and one that grows with its square. Pieces, the costliest first,
each go to the sequence of lowest cost that has room for them. When none has, the
piece is cut where the cheapest open sequence is full.

Each task packs blocks of a bounded number of tokens as it reads them, so the
corpus is read once and nothing is shuffled. What is left over when a block is
divided into full sequences goes to sequences whose lengths are powers of two.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from setpoint.llm.textbytes import text_chunks
from setpoint.llm.word_ids import BytePairIds, cut_words

SEQUENCE_TOKENS = 1024
BLOCK_SEQUENCES = 2048
END_ID = 0
#: Length of a piece at which attention costs as much as all other work on it.
EVEN_LENGTH = 24_576
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long, ids array<int>")


def sequence_lengths(tokens: int, longest: int) -> list[int]:
    """Lengths that add up to ``tokens``: full sequences, then falling powers of two."""
    full, rest = divmod(tokens, longest)
    return [longest] * full + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def assign(lengths: np.ndarray, longest: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Place pieces in sequences: piece, first token and number of tokens, sequence, offset there."""
    sizes = np.array(sequence_lengths(int(lengths.sum()), longest))
    room, cost = sizes.copy(), np.zeros(len(sizes))
    for piece in np.argsort(-lengths, kind="stable").tolist():
        start, left = 0, int(lengths[piece])
        while left:
            fits = room >= left
            at = int(np.where(fits if fits.any() else room > 0, cost, np.inf).argmin())
            n = min(left, int(room[at]))
            yield piece, start, n, at, int(sizes[at] - room[at])
            room[at] -= n
            cost[at] += n * (1 + n / EVEN_LENGTH)
            start, left = start + n, left - n


class Block:
    """Pieces that wait to be packed together, and the number of the next sequence."""

    def __init__(self, longest: int, first_sequence: int):
        self.longest, self.sequence = longest, first_sequence
        self.pieces, self.tokens = [], 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(ids), self.longest):
            piece = ids[start:start + self.longest]
            self.pieces.append((doc_id, start, len(ids), piece))
            self.tokens += len(piece)
            if self.tokens >= BLOCK_SEQUENCES * self.longest:
                yield from self.pack()

    def pack(self) -> Iterator[pa.RecordBatch]:
        if not self.pieces:
            return
        rows, used = [], 0
        for piece, start, n, sequence, offset in assign(np.array([len(p[3]) for p in self.pieces]), self.longest):
            doc_id, before, doc_tokens, ids = self.pieces[piece]
            ids = ids[start:start + n]
            rows.append((doc_id, before + start, n, zlib.crc32(ids), doc_tokens, self.sequence + sequence, offset, ids))
            used = max(used, sequence + 1)
        self.sequence += used
        self.pieces, self.tokens = [], 0
        *columns, ids = zip(*rows)
        bounds = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(c, pa.int64()) for c in columns), pa.ListArray.from_arrays(bounds, np.concatenate(ids))],
            [field.split()[0] for field in SCHEMA.split(", ")])


def pack_documents(spark: SparkSession, docs: DataFrame, vocabulary: str | None = None,
                   longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: where it stands in its document and in its sequence, and its ids.

    A document is its byte-pair ids and then id 0, so null and empty texts have that
    one id. ``vocabulary`` is the path of a byte-level vocabulary, by default
    ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``; the driver reads it once. Its
    special strings inside texts become their ids. Very long texts fill as many
    sequences as they need. Pieces of equal length keep the order of their rows,
    repeated rows are packed each, and an empty table gives an empty result. Only
    ``doc_id`` and ``text`` are read, so further columns may have any name.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = spark.sparkContext.broadcast(BytePairIds(Path(path).read_bytes(), special=True))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([END_ID], dtype=np.int32).tobytes()
        block = Block(longest, TaskContext.get().partitionId() << 32)
        for chunk in text_chunks(batches):
            for doc_id, text in zip(chunk.rows.column("doc_id").to_pylist(), chunk.texts()):
                ids = b"".join(encoder.value.look_up(cut_words(text))) + end
                yield from block.add(doc_id, np.frombuffer(ids, dtype=np.int32))
        yield from block.pack()

    return docs.select("doc_id", "text").mapInArrow(pack, SCHEMA)
