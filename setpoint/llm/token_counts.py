"""Count byte-pair tokens of documents without building the tokens.

A word starts as one symbol per byte. The lowest-ranked adjacent pair is merged
again and again, taken from a heap, while a linked list keeps the neighbours of
each symbol. The count is the number of first symbols less the number of merges.
Words repeat, so each Python worker remembers the counts of recent ones.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from setpoint.llm.textbytes import text_chunks

TOKEN_LIMIT = 2048
REMEMBERED_WORDS = 1_000_000
#: White space to ``str.split`` but not to the vocabulary's split pattern.
CONTROL_SPACES = regex.compile("[\x1c-\x1f]")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {b: chr(b) for b in plain}
    others = (b for b in range(256) if b not in letters)
    return [letters[b] for b in sorted(letters | {b: letters.setdefault(b, chr(256 + i)) for i, b in enumerate(others)})]


class MergeCounter(dict):
    """Token counts of white-space-free words; a missing word is counted and remembered."""

    def __init__(self, vocabulary: str):
        super().__init__()
        spec = json.loads(vocabulary)
        model = spec["model"]
        ids, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        self.ranks, self.made = {}, []
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.ranks[ids[left], ids[right]] = rank
            self.made.append(ids[left + right])
        letters = byte_letters()
        self.inner = [ids[c] for c in letters]
        self.final = [ids[c + suffix] for c in letters]
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(pattern)
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")

    def __reduce__(self):
        return _restore, (self.__dict__,)

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        pieces = [word] if word.isalpha() else self.pieces.findall(word)
        self[word] = n = self.merge(word.encode()) if pieces == [word] else sum(map(self.__getitem__, pieces))
        return n

    def merge(self, piece: bytes) -> int:
        """Tokens of one piece; heap entries hold a pair's rank and the place of its left symbol."""
        n, rank_of = len(piece), self.ranks.get
        symbols = [self.inner[b] for b in piece]
        symbols[-1] = self.final[piece[-1]]
        heap = [rank * n + i for i, rank in enumerate(map(rank_of, zip(symbols, symbols[1:]))) if rank is not None]
        heapq.heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        count = n
        while heap:
            rank, i = divmod(heapq.heappop(heap), n)
            j = after[i]
            if j >= n or rank_of((symbols[i], symbols[j])) != rank:
                continue
            symbols[i], symbols[j] = made, _ = self.made[rank], None
            after[i] = k = after[j]
            count -= 1
            if k < n:
                before[k] = i
                if (found := rank_of((made, symbols[k]))) is not None:
                    heapq.heappush(heap, found * n + i)
            if (h := before[i]) >= 0 and (found := rank_of((symbols[h], made))) is not None:
                heapq.heappush(heap, found * n + h)
        return count

    def count(self, text: str) -> int:
        """Tokens of a text; the vocabulary's special strings count one each."""
        if "<" in text and self.special.search(text):
            return len(self.special.findall(text)) + sum(map(self.count, self.special.split(text)))
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        words = regex.split(r"\s+", text) if CONTROL_SPACES.search(text) else text.split()
        return sum(map(self.__getitem__, words))


def _restore(state: dict) -> MergeCounter:
    counter = MergeCounter.__new__(MergeCounter)
    counter.__dict__.update(state)
    return counter


def count_tokens(spark: SparkSession, docs: DataFrame, vocabulary: str | None = None,
                 limit: int = TOKEN_LIMIT) -> DataFrame:
    """UTF-8 bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    ``vocabulary`` is the path of a byte-pair vocabulary with word ends, by default
    ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``. The driver reads it once. Null and
    empty texts have no tokens; repeated rows are counted each; an empty table gives
    an empty result. Only ``doc_id`` and ``text`` are read.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counter = spark.sparkContext.broadcast(MergeCounter(Path(path).read_text(encoding="utf-8")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            tokens = np.fromiter(map(counter.value.count, chunk.texts()), dtype=np.int64)
            yield pa.RecordBatch.from_pydict({
                "doc_id": chunk.rows.column("doc_id"), "n_bytes": np.diff(chunk.bounds), "n_tokens": tokens,
                "over_limit": tokens > limit})

    return docs.select("doc_id", "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
