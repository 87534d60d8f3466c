"""Line up the tokens that two vocabularies make of the same texts.

Where a token of both ends at the same byte, the text is cut; what lies between two
cuts is a group, and all tokens in it are linked across the vocabularies. Most
groups hold one token each, of the same bytes. Their pairs are known beforehand, from
a table that gives each id of the first vocabulary its twin in the second, so their
documents are counted in one vector as long as the vocabulary. Only the other pairs
are shuffled to be counted.

Counts come back to the documents in the same way: the vector, and the counts of the
most frequent other pairs, go to every task; rare pairs are joined, and none of those
can be frequent enough to burden one task.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setpoint.llm.textbytes import text_chunks
from setpoint.llm.token_counts import byte_letters
from setpoint.llm.word_ids import BytePairIds, PieceIds, cut_words
from setpoint.sources.workspace import write_and_reload

#: Every task holds the counts of pairs that make up at least one in so many links of a document and a pair.
KNOWN_PAIRS = 1 << 18
#: Marks a space in pieces, which therefore can't stand for itself.
SPACE_MARK = "▁"
BYTE = 6
LINKED_SCHEMA = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                 "twins array<int>, twin_links array<long>, pairs array<long>, pair_links array<long>")


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``start, start + 1, ...`` of every stretch, end to end."""
    before = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) + np.repeat(starts - before, sizes)


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of the values of each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, dtype=np.int64)
    return keys[first], np.add.reduceat(values[order], first) if len(keys) else values


class Side:
    """One vocabulary: the bytes of its tokens, and an encoder."""

    def __init__(self, encoder: BytePairIds | PieceIds, tokens: list[bytes]):
        self.encoder, self.tokens = encoder, tokens
        self.sizes = np.array([len(t) for t in tokens])

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words end to end, how many each has, and whether their bytes are those of the word."""
        found = self.encoder.look_up(words)
        ids = np.frombuffer(b"".join(found), dtype=np.int32)
        counts = np.array([len(f) // 4 for f in found], dtype=np.int64)
        joined = b"".join(map(self.tokens.__getitem__, ids.tolist()))
        ends = np.append(0, np.cumsum(self.sizes[ids]))[np.cumsum(counts)].tolist()
        same = np.array([joined[a:b] == w.encode() for a, b, w in zip([0, *ends], ends, words)], dtype=bool)
        return ids, counts, same


def byte_pair_side(vocabulary: bytes) -> Side:
    spec = json.loads(vocabulary)
    byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
    tokens = {i: bytes(map(byte_of.__getitem__, token)) for token, i in spec["model"]["vocab"].items()}
    return Side(BytePairIds(vocabulary), [tokens.get(i, b"") for i in range(max(tokens) + 1)])


def piece_side(vocabulary: bytes) -> Side:
    from sentencepiece import sentencepiece_model_pb2

    pieces = sentencepiece_model_pb2.ModelProto.FromString(vocabulary).pieces
    return Side(PieceIds(vocabulary), [
        bytes([int(p.piece[1:-1], 16)]) if p.type == BYTE else p.piece.replace(SPACE_MARK, " ").encode() for p in pieces])


class Words:
    """The tokens of distinct words on both sides, cut into groups."""

    def __init__(self, words: list[str], a: Side, b: Side, twin: np.ndarray):
        a_ids, self.n_a, a_same = a.encode(words)
        b_ids, self.n_b, b_same = b.encode(words)
        self.usable = a_same & b_same
        a_ids, b_ids = a_ids[np.repeat(self.usable, self.n_a)], b_ids[np.repeat(self.usable, self.n_b)]
        self.n_a, self.n_b = self.n_a * self.usable, self.n_b * self.usable
        a_ends, b_ends = np.cumsum(a.sizes[a_ids]), np.cumsum(b.sizes[b_ids])
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        in_a, in_b = np.bincount(a_group, minlength=len(cuts)), np.bincount(b_group, minlength=len(cuts))
        word = np.repeat(np.arange(len(words)), self.n_a)[np.cumsum(in_a) - 1]
        self.n_groups = np.bincount(word, minlength=len(words))
        self.n_links = np.bincount(word, weights=in_a * in_b, minlength=len(words)).astype(np.int64)
        self.texts = self.written(a_ids, b_ids, a_group, b_group, word, len(words))
        self.pair(a_ids, b_ids, a_group, b_group, word, twin, len(b.tokens), len(words))

    def written(self, a_ids, b_ids, a_group, b_group, word, n: int) -> list[bytes]:
        """Each word's groups as text: ids of one side, ``|``, ids of the other, ``;``."""
        stretch = np.concatenate([a_group * 2, b_group * 2 + 1])
        order = np.argsort(stretch, kind="stable")
        ids, stretch = np.concatenate([a_ids, b_ids])[order], stretch[order]
        last = np.append(stretch[1:] != stretch[:-1], True)[:len(stretch)]
        mark = np.where(last, np.where(stretch % 2, ord(";"), ord("|")), ord(","))
        powers = 10 ** np.arange(9, -1, -1)
        letters = np.empty((len(ids), 11), dtype=np.uint8)
        letters[:, :10] = ids[:, None] // powers % 10 + ord("0")
        letters[:, 10] = mark
        shown = np.ones(letters.shape, dtype=bool)
        shown[:, :9] = ids[:, None] >= powers[:9]
        sizes = np.bincount(word[stretch // 2], weights=shown.sum(axis=1), minlength=n).astype(np.int64)
        data, ends = letters[shown].tobytes(), np.cumsum(sizes).tolist()
        return [data[at:to] for at, to in zip([0, *ends], ends)]

    def pair(self, a_ids, b_ids, a_group, b_group, word, twin: np.ndarray, width: int, n: int) -> None:
        """Links of each word by pair of ids; a pair of twins is written as minus its first id, less 1."""
        a_keys, a_times = summed(a_group * len(twin) + a_ids, np.ones(len(a_ids), dtype=np.int64))
        b_keys, b_times = summed(b_group * width + b_ids, np.ones(len(b_ids), dtype=np.int64))
        group = a_keys // len(twin)
        sizes = np.bincount(b_keys // width, minlength=int(b_group.max(initial=-1)) + 1)
        first = np.cumsum(sizes) - sizes
        left, right = np.repeat(np.arange(len(a_keys)), sizes[group]), spread(first[group], sizes[group])
        a, b = a_keys[left] % len(twin), b_keys[right] % width
        self.pairs = np.where(twin[a] == b, -a - 1, a * width + b)
        self.links = a_times[left] * b_times[right]
        self.sizes = np.bincount(word[group[left]], minlength=n)
        self.starts = np.cumsum(self.sizes) - self.sizes


class Aligner:
    """Both vocabularies, and for each id of the first the id of the second that has the same bytes."""

    def __init__(self, a: Side, b: Side):
        self.a, self.b = a, b
        ids = {token: i for i, token in enumerate(b.tokens)}
        self.twin = np.array([ids.get(token, -1) for token in a.tokens])

    def link(self, texts: list[str]) -> dict[str, np.ndarray | list | pa.Array]:
        """All columns of the linked texts but their ids."""
        cut = [cut_words(f" {t}") if t and SPACE_MARK not in t else [] for t in texts]
        n = len(texts)
        text = np.repeat(np.arange(n), [len(c) for c in cut])
        met = [w for words in cut for w in words]
        distinct = list(dict.fromkeys(met))
        number = np.fromiter(map(dict(zip(distinct, range(len(met)))).__getitem__, met), dtype=np.int64)
        words = Words(distinct, self.a, self.b, self.twin)
        lost = np.zeros(n, dtype=bool)
        lost[text[~words.usable[number]]] = True
        out = {}
        for name in ("n_a", "n_b", "n_groups", "n_links"):
            sums = np.zeros(n, dtype=np.int64)
            np.add.at(sums, text, getattr(words, name)[number])
            out[name] = np.where(lost, 0, sums)
        written, at = list(map(words.texts.__getitem__, number.tolist())), np.cumsum([0, *map(len, cut)])
        out["groups_sha256"] = [
            "" if gone or a == b else hashlib.sha256(b"".join(written[a:b])[:-1]).hexdigest()
            for gone, a, b in zip(lost, at, at[1:])]
        kept = ~lost[text]
        held, times = summed(text[kept] * len(distinct) + number[kept], np.ones(int(kept.sum()), dtype=np.int64))
        text, number = np.divmod(held, max(len(distinct), 1))
        places, sizes = spread(words.starts[number], words.sizes[number]), words.sizes[number]
        width = len(self.a.tokens) * (len(self.b.tokens) + 1)
        keys, links = summed(np.repeat(text, sizes) * width + words.pairs[places] + len(self.a.tokens),
                             words.links[places] * np.repeat(times, sizes))
        text, pair = keys // width, keys % width - len(self.a.tokens)
        for kind, values, chosen in (("twin", -pair - 1, pair < 0), ("pair", pair, pair >= 0)):
            bounds = np.searchsorted(text[chosen], np.arange(n + 1)).astype(np.int32)
            values = values[chosen].astype(np.int32 if kind == "twin" else np.int64)
            out[f"{kind}s"] = pa.ListArray.from_arrays(bounds, values)
            out[f"{kind}_links"] = pa.ListArray.from_arrays(bounds, links[chosen])
        return out


def twin_counts(linked: DataFrame, ids: int) -> np.ndarray:
    """How many documents link each id to its twin; every task sends one row per id at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(ids, dtype=np.int64)
        for batch in batches:
            counts += np.bincount(batch.column(0).flatten().to_numpy(), minlength=ids)
        met = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"id": met, "n": counts[met]})

    rows = linked.select("twins").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(ids, dtype=np.int64)
    counts[rows["id"].to_numpy()] = rows["n"].to_numpy()
    return counts


def align_documents(spark: SparkSession, docs: DataFrame, byte_pairs: str | None = None,
                    pieces: str | None = None) -> DataFrame:
    """Tokens, groups and links of every document, and how common its links are in the corpus.

    ``byte_pairs`` (A) and ``pieces`` (B) are paths of vocabularies, by default
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``; the
    driver reads them once. Both encode the text after a space. The count of a pair of
    ids is the number of rows that link it. ``n_best`` counts links whose pair has the
    highest count of all with its A id, all of them where several tie; ``count_sum``
    adds the counts of all links. ``groups_sha256`` is the hash of the groups
    written as ``a1,a2|b1;a3|b2,b3``. A text that is null or empty, or that a
    vocabulary does not give back byte by byte, has no tokens. Texts are never cut,
    however long; repeated rows count each; an empty table gives an empty result.
    Only ``doc_id`` and ``text`` are read, so further columns may have any name.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    aligner = Aligner(byte_pair_side(Path(byte_pairs or os.path.join(folder, "byte_bpe_50k.json")).read_bytes()),
                      piece_side(Path(pieces or os.path.join(folder, "piece_bpe_32k.model")).read_bytes()))
    ids, width = len(aligner.a.tokens), len(aligner.b.tokens)
    shared = spark.sparkContext.broadcast(aligner)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for chunk in text_chunks(batches):
            n = chunk.rows.num_rows
            yield pa.RecordBatch.from_pydict({
                "row": np.arange(row, row + n), "doc_id": chunk.rows.column("doc_id"), **shared.value.link(chunk.texts())})
            row += n

    linked = write_and_reload(docs.select("doc_id", "text").mapInArrow(link, LINKED_SCHEMA), spark, "linked-tokens")
    twins = twin_counts(linked, ids)
    counts = write_and_reload(
        linked.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), spark, "pair-counts")
    a_id = F.expr(f"pair div {width}")
    highest = counts.groupBy(a_id.alias("id")).agg(F.max("n").alias("n")).toArrow()
    best = twins.copy()
    np.maximum.at(best, highest["id"].to_numpy(), highest["n"].to_numpy())
    least = (counts.agg(F.sum("n")).first()[0] or 0) // KNOWN_PAIRS + 1
    known = counts.where(F.col("n") >= least).toArrow().sort_by("pair")
    tables = spark.sparkContext.broadcast((twins, best, known["pair"].to_numpy(), known["n"].to_numpy()))

    def sums(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Best links and summed counts by row, and the row, pair and links of each rare pair."""
        twins, best, pairs, n = tables.value
        n_best, total = np.zeros((2, batch.num_rows), dtype=np.int64)
        for kind in ("twin", "pair"):
            column = batch.column(f"{kind}s")
            row = np.repeat(np.arange(batch.num_rows), column.value_lengths().to_numpy())
            keys, links = column.flatten().to_numpy(), batch.column(f"{kind}_links").flatten().to_numpy()
            if kind == "twin":
                count, a = twins[keys], keys
            else:
                at = np.minimum(np.searchsorted(pairs, keys), max(len(pairs) - 1, 0))
                found = pairs[at] == keys if len(pairs) else np.zeros(len(keys), dtype=bool)
                rare = row[~found], keys[~found], links[~found]
                row, keys, links, at = row[found], keys[found], links[found], at[found]
                count, a = n[at], keys // width
            np.add.at(total, row, count * links)
            np.add.at(n_best, row, links * (count == best[a]))
        return n_best, total, *rare

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_best, total, *_ = sums(batch)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in plain), pa.array(n_best), pa.array(total)], [*plain, "n_best", "count_sum"])

    def rare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, _, row, pair, links = sums(batch)
            yield pa.RecordBatch.from_pydict({"row": batch.column("row").to_numpy()[row], "pair": pair, "links": links})

    plain = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    lists = ["twins", "twin_links", "pairs", "pair_links"]
    scored = linked.select(*plain, *lists).mapInArrow(
        score, LINKED_SCHEMA.split(", twins")[0] + ", n_best long, count_sum long")
    tops = spark.createDataFrame(pa.table({"id": np.arange(ids), "top": best}))
    rare = linked.select("row", *lists).mapInArrow(rare_pairs, "row long, pair long, links long").join(
        counts.where(F.col("n") < least).withColumn("id", a_id).join(F.broadcast(tops), "id"), "pair")
    more = rare.groupBy("row").agg(
        F.sum(F.when(F.col("n") == F.col("top"), F.col("links"))).alias("more_best"),
        F.sum(F.col("links") * F.col("n")).alias("more"))
    return scored.join(more, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"), "groups_sha256")
