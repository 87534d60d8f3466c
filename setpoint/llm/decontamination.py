"""Find benchmark items inside documents: size-partitioned MinHash containment search.

A short item in a long document has a tiny Jaccard similarity to it, which MinHash
cannot see. So items are partitioned by size, and for each partition documents are
searched in overlapping passages of about the items' own size. Every item then lies
whole in some passage, similar enough for one of its MinHash values to agree.
Candidates are verified by the exact share of the item's shingles in the document.

How surely an item is found: a passage is less than four times as long as the item, so
at least 0.18 of the shingles of both together are common to them if the passage holds
80 % of the item's. All 64 values then differ with a chance below 1 in 300,000. An item
whose parts are scattered is less similar to each passage, but has as many more of them.

Items of fewer words than a shingle are partitions of their own, by their number of
words: each is one run of words, which is its own MinHash value, and every run of that
length in a document is a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setpoint.llm.textbytes import Words, minwise, mix, run_hashes, prefix_hashes, shingle_sets, split_words, text_chunks

SHINGLE_WORDS = 5
CONTAINMENT_PERCENT = 80
HASHES = 64
#: Items that one pass over the documents looks for, and characters of their texts; their index is broadcast.
#: A single longer item has a pass of its own.
ITEMS_PER_PASS, CHARACTERS_PER_PASS = 20_000, 16_000_000
FILTER_BITS = 22

#: Bytes that part words: all of ASCII but letters and digits. Texts are in lower case.
BORDERS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def hash_keys(values: np.ndarray, width: int) -> np.ndarray:
    """One key per MinHash value, which also tells its hash function and the partition."""
    return mix(values ^ mix(np.arange(1, values.shape[1] + 1, dtype=np.uint64) * np.uint64(1 << 20) + np.uint64(width)))


class ItemIndex:
    """Shingles of some items, and their MinHash keys by partition of item size."""

    def __init__(self, ids: list[int], shingles: np.ndarray, bounds: np.ndarray, words: np.ndarray):
        sizes = np.diff(bounds)
        self.ids, self.shingles, self.bounds = ids, shingles, bounds
        self.parts, self.short = [], []
        for length in range(1, SHINGLE_WORDS):
            items = np.flatnonzero(words == length)
            runs = shingles[bounds[items]]
            order = np.argsort(runs)
            if len(items):
                self.short.append((length, runs[order], items[order]))
        sizes = np.where(words < SHINGLE_WORDS, 0, sizes)
        widths = 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(int)
        for width in np.unique(widths[sizes > 0]):
            items = np.flatnonzero((widths == width) & (sizes > 0))
            keys = np.concatenate([hash_keys(minwise(shingles[bounds[i]:bounds[i + 1]], np.zeros(1, int), HASHES), width)
                                   for i in items]).ravel()
            order = np.argsort(keys)
            maybe = np.zeros(1 << FILTER_BITS, dtype=bool)
            maybe[keys >> np.uint64(64 - FILTER_BITS)] = True
            self.parts.append((int(width), keys[order], np.repeat(items, HASHES)[order], maybe))

    def candidates(self, shingles: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Items that may lie in a stretch of the given shingles: first place, end, item."""
        step, blocks = 0, None
        for width, keys, items, maybe in self.parts:
            if blocks is None:
                step, blocks = width, minwise(shingles, np.arange(0, len(shingles), width), HASHES)
            while step < width:
                odd = blocks[-1:] if len(blocks) % 2 else blocks[:0]
                blocks = np.concatenate([np.minimum(blocks[:-1:2], blocks[1::2]), odd])
                step *= 2
            passages = np.minimum(blocks, np.concatenate([blocks[1:], blocks[-1:]]))
            sought = hash_keys(passages, width)
            passage, _ = hits = np.nonzero(maybe[sought >> np.uint64(64 - FILTER_BITS)])
            sought = sought[hits]
            low, high = np.searchsorted(keys, sought), np.searchsorted(keys, sought, "right")
            pairs = {(int(p), int(i)) for p, a, b in zip(passage, low, high) for i in items[a:b]}
            yield from ((p * width, (p + 2) * width, i) for p, i in pairs)

    def short_items(self, words: Words) -> set[tuple[int, int]]:
        """Texts, and the items of fewer words than a shingle that they contain."""
        sums, texts, found = prefix_hashes(words.hashes), words.text_of, set()
        lasts = words.bounds[1:][texts]
        for length, runs, items in self.short:
            at = np.flatnonzero(np.arange(len(texts)) + length <= lasts)
            sought = run_hashes(sums, at, at + length)
            low, high = np.searchsorted(runs, sought), np.searchsorted(runs, sought, "right")
            hits = np.flatnonzero(high > low)
            for text, a, b in set(zip(texts[at[hits]].tolist(), low[hits].tolist(), high[hits].tolist())):
                found.update((text, int(item)) for item in items[a:b])
        return found


def find_items(spark: SparkSession, docs: DataFrame, index: ItemIndex, percent: int) -> DataFrame:
    shared = spark.sparkContext.broadcast(index)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for chunk in text_chunks(batches):
            words = split_words(chunk, BORDERS)
            n, size = len(words.hashes), SHINGLE_WORDS
            if not n:
                continue
            at = np.arange(n)
            lasts = np.repeat(words.bounds[1:], np.diff(words.bounds))
            shingles = run_hashes(prefix_hashes(words.hashes), at, np.minimum(at + size, lasts))
            texts, sets = words.text_of, {}
            found = [(text, index.ids[item], 1, 1.0) for text, item in sorted(index.short_items(words))]
            pairs = {(t, i) for a, b, i in index.candidates(shingles) for t in range(texts[a], texts[min(b, n) - 1] + 1)}
            for text, item in sorted(pairs):
                if text not in sets:
                    a, b = words.bounds[text], words.bounds[text + 1]
                    sets[text] = np.unique(shingles[a:max(b - size, a) + 1])
                own = index.shingles[index.bounds[item]:index.bounds[item + 1]]
                common = int(np.isin(own, sets[text], assume_unique=True).sum())
                if 100 * common >= percent * len(own):
                    found.append((text, index.ids[item], common, common / len(own)))
            if found:
                text, item, common, share = zip(*found)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": chunk.rows.column("doc_id").take(pa.array(text)), "item_id": pa.array(item, pa.int64()),
                    "n_shared": pa.array(common, pa.int64()), "containment": share})

    return docs.select("doc_id", F.lower("text").alias("text")).mapInArrow(
        search, "doc_id long, item_id long, n_shared long, containment double")


def contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame,
                 percent: int = CONTAINMENT_PERCENT) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Returns doc_id, item_id, n_shared (distinct item shingles found in the document)
    and containment (their share, at least ``percent``). Shingles are five words, where
    case and punctuation do not count. An item with fewer words is one shingle, found
    wherever a text has just those words in a row. Null texts and texts without words
    match nothing, nor do items without an id. Texts of any length are searched whole.
    Repeated rows match each; empty tables give an empty result; further columns are not
    read. The items are taken in blocks, each with one pass over the documents.
    """
    found, block, characters = None, [], 0

    def search(items: list) -> DataFrame:
        batch = pa.RecordBatch.from_pydict({
            "item_id": pa.array([i for i, _ in items], pa.int64()), "text": pa.array([t for _, t in items], pa.large_string())})
        shingles, bounds, lengths = np.zeros(0, np.uint64), np.zeros(1, np.int64), np.zeros(0, np.int64)
        for chunk in text_chunks(iter([batch]), max_bytes=1 << 40):
            words = split_words(chunk, BORDERS)
            lengths = np.diff(words.bounds)
            shingles, bounds = shingle_sets(words, SHINGLE_WORDS)
        pairs = find_items(spark, docs, ItemIndex([i for i, _ in items], shingles, bounds, lengths), percent)
        return pairs if found is None else found.union(pairs)

    for item, text in benchmark.select("item_id", F.lower("text")).where("item_id is not null").toLocalIterator():
        size = len(text or "")
        if block and (len(block) == ITEMS_PER_PASS or characters + size > CHARACTERS_PER_PASS):
            found, block, characters = search(block), [], 0
        block.append((item, text))
        characters += size
    return search(block) if block or found is None else found
