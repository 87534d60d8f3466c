"""Encode texts into the pieces of a SentencePiece vocabulary, and decode them.

Texts are cut into words before every space and at line ends, which no piece
crosses. The best segmentation of each distinct word is found with the Viterbi
algorithm, for all words of one length together: hashes of their substrings are
looked up in the sorted hashes of the pieces, and the best last piece at each
position becomes the back pointer. Characters outside the vocabulary become byte
pieces, so decoding gives every text back exactly.

Byte-pair vocabularies store merge ranks instead of log-probabilities. Their
ranks are turned into log-probabilities by Zipf's law, so the likeliest pieces
are chosen, which may differ from those that merging in order would give.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from setpoint.llm.textbytes import BASE, mix, text_chunks

REMEMBERED_WORDS = 500_000
WORDS = re.compile(r" +(?= )| ?[^ \n]+|[ \n]")
SPACE_MARK = "▁"
NORMAL, BYTE = 1, 6
BATCH_CHARACTERS = 1 << 15
#: Most substrings are no piece; a table over the first bits of the hashes spares their search.
FILTER_BITS = 20


def substring_hashes(codes: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """For each size from 1 to ``longest``, the hash of every substring in each row."""
    sums = np.zeros((len(codes), codes.shape[1]), dtype=np.uint64)
    for size in range(1, longest + 1):
        sums = sums[:, :codes.shape[1] - size + 1] * np.uint64(BASE) + codes[:, size - 1:]
        yield mix(sums)


def code_points(words: list[str]) -> np.ndarray:
    """Words of one length as rows of code points, counted from 1."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
    return codes.reshape(len(words), -1).astype(np.uint64) + np.uint64(1)


class PieceModel:
    """A vocabulary with its pieces sorted by hash, and the encodings of recent words."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        texts = [p.piece.replace(SPACE_MARK, " ") for p in spec.pieces]
        kinds = np.array([p.type for p in spec.pieces])
        self.pieces = [t.encode() if k == NORMAL else b"" for t, k in zip(texts, kinds)]
        self.byte_ids = np.flatnonzero(kinds == BYTE).astype(np.int32)
        for value, piece in enumerate(self.byte_ids):
            self.pieces[piece] = bytes([value])
        ids = np.flatnonzero(kinds == NORMAL)
        scores = np.array([spec.pieces[i].score for i in ids], dtype=np.float64)
        if spec.trainer_spec.model_type == spec.trainer_spec.BPE:
            scores = -np.log(2.0 - scores)
            scores -= np.log(np.exp(scores).sum())
        self.byte_score = scores.min() - 10.0
        self.longest = max(len(texts[i]) for i in ids)
        lengths = np.array([len(texts[i]) for i in ids])
        hashes = np.zeros(len(ids), dtype=np.uint64)
        for length in np.unique(lengths):
            own = np.flatnonzero(lengths == length)
            *_, whole = substring_hashes(code_points([texts[i] for i in ids[own]]), int(length))
            hashes[own] = whole[:, 0]
        order = np.argsort(hashes)
        self.keys, self.ids, self.scores = hashes[order], ids[order].astype(np.int32), scores[order]
        self.maybe = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.maybe[self.keys >> np.uint64(64 - FILTER_BITS)] = True
        self.known: dict[str, bytes] = {}

    def pieces_ending(self, codes: np.ndarray, start: int, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Id and score of the piece of each size up to ``width`` that ends at each place from ``start`` on."""
        n, length = codes.shape
        piece = np.full((n, length - start, width), -1, dtype=np.int32)
        score = np.full(piece.shape, -np.inf)
        for size, hashes in enumerate(substring_hashes(codes, min(width, length)), 1):
            row, end = np.nonzero(self.maybe[hashes >> np.uint64(64 - FILTER_BITS)])
            sought = hashes[row, end]
            at = np.minimum(np.searchsorted(self.keys, sought), len(self.keys) - 1)
            hit = (self.keys[at] == sought) & (end + size > start)
            row, end, at = row[hit], end[hit] + size - 1 - start, at[hit]
            piece[row, end, size - 1] = self.ids[at]
            score[row, end, size - 1] = self.scores[at]
        score[:, :, 0][piece[:, :, 0] < 0] = self.byte_score
        return piece, score

    def segment(self, words: list[str]) -> list[bytes]:
        """Best piece ids of words that all have one length, as 32-bit integers.

        Long words are taken in stretches, which pass on only the scores that pieces can
        reach back to, so memory stays at a few bytes for each character.
        """
        codes = code_points(words)
        n, length = codes.shape
        width = min(self.longest, length)
        best = np.full((n, width), -np.inf)
        best[:, -1] = 0.0
        last, back = np.empty((n, length), dtype=np.int32), np.empty((n, length), dtype=np.uint8)
        step = max(1, BATCH_CHARACTERS // n)
        for start in range(0, length, step):
            stop, first = min(start + step, length), max(start - width + 1, 0)
            piece, score = self.pieces_ending(codes[:, first:stop], start - first, width)
            best = np.concatenate([best, np.empty((n, stop - start))], axis=1)
            for end in range(stop - start):
                options = best[:, end:end + width][:, ::-1] + score[:, end]
                back[:, start + end] = size = options.argmax(axis=1)
                last[:, start + end] = piece[np.arange(n), end, size]
                best[:, width + end] = options.max(axis=1)
            best = best[:, -width:]
        chosen = np.full((n, length), -2, dtype=np.int32)
        at, rows = np.full(n, length), np.arange(n)
        while len(rows):
            chosen[rows, at[rows] - 1] = last[rows, at[rows] - 1]
            at[rows] -= back[rows, at[rows] - 1].astype(np.int64) + 1
            rows = rows[at[rows] > 0]
        kept = chosen[chosen != -2].astype("<i4")
        ends = np.cumsum((chosen != -2).sum(axis=1)) * 4
        raw = kept.tobytes()
        out = [raw[a:b] for a, b in zip([0, *ends[:-1]], ends)]
        for row in np.flatnonzero((chosen == -1).any(axis=1)):
            ids = (self.byte_ids[list(words[row][i].encode())] if p == -1 else [p]
                   for i, p in enumerate(chosen[row]) if p != -2)
            out[row] = np.concatenate(list(ids)).astype("<i4").tobytes()
        return out

    def learn(self, words: set[str]) -> None:
        """Encode words that are not remembered, those of equal length together."""
        by_length = defaultdict(list)
        for word in words:
            by_length[len(word)].append(word)
        for length, group in by_length.items():
            step = max(1, BATCH_CHARACTERS // length)
            for at in range(0, len(group), step):
                part = group[at:at + step]
                self.known.update(zip(part, self.segment(part)))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text; a non-empty text is encoded with a space before it."""
        cut = [WORDS.findall(f" {t}") if t else [] for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        self.learn(set().union(*cut).difference(self.known))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), dtype="<i4") for words in cut]

    def decode(self, ids: np.ndarray) -> str:
        """The text that was encoded."""
        return b"".join(map(self.pieces.__getitem__, ids.tolist())).decode()[1:]


def encode_documents(spark: SparkSession, docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Piece ids of every document, decoded again to prove that nothing was lost.

    ``vocabulary`` is the path of a SentencePiece model with byte pieces, by default
    ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``. The driver reads it once. Returns
    doc_id, n_pieces, pieces and restored (whether decoding gave the text back).
    Null and empty texts have no pieces; repeated rows are encoded each; an empty
    table gives an empty result. Only ``doc_id`` and ``text`` are read.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = spark.sparkContext.broadcast(PieceModel(Path(path).read_bytes()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            texts = chunk.texts()
            encoded = model.value.encode(texts)
            sizes = np.array([len(ids) for ids in encoded])
            bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "doc_id": chunk.rows.column("doc_id"), "n_pieces": sizes,
                "pieces": pa.ListArray.from_arrays(bounds, np.concatenate(encoded)),
                "restored": [model.value.decode(ids) == t for ids, t in zip(encoded, texts)]})

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, n_pieces long, pieces array<int>, restored boolean")
