"""Deal documents into shards of nearly equal bytes, keeping equal texts together.

Documents with the same text form an atomic group. Groups stand in the order of
their text's 64-bit hash, and each shard is a contiguous stretch of that order.
The smallest capacity that lets the shards hold every group is found by binary
search, where a greedy pass over the group sizes tests each capacity.

The driver never sees the groups. It works on ranges of the hash order with their
total sizes, and asks Spark to split only those ranges in which a shard can end,
until each of these holds one group. Its lists stay at some ten thousand entries
for any number of documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from setpoint.sources.workspace import write_and_reload

SHARDS = 16
FIRST_BITS, MORE_BITS = 12, 8
#: Numbering within a shard runs in this many parts, each with its own offset.
SLOT_PARTS = 512


def fill_greedily(ends: np.ndarray, capacity: int, shards: int) -> list[int]:
    """Where each shard ends when it takes ranges as long as they fit; ``ends`` are running sizes."""
    cuts, at = [], 0
    for _ in range(shards):
        filled = int(ends[at - 1]) if at else 0
        at = int(np.searchsorted(ends, filled + capacity, "right"))
        cuts.append(at)
    return cuts


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The smallest capacity for which ``shards`` contiguous shards hold all ranges."""
    ends = np.cumsum(sizes)
    low, high = max(-(-int(ends[-1]) // shards), int(sizes.max())), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if fill_greedily(ends, middle, shards)[-1] == len(sizes):
            high = middle
        else:
            low = middle + 1
    return low


def even_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """Shard ends within the smallest capacity that make the smallest shard as large as possible.

    No shard is empty unless there are fewer ranges than shards.
    """
    n, ends = len(sizes), np.append(0, np.cumsum(sizes))
    if n <= shards:
        return [min(k, n) for k in range(1, shards + 1)]
    lowest = np.searchsorted(ends, ends - smallest_capacity(sizes, shards))

    def reachable(least: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """By number of shards, the places where the last can end if none is smaller than ``least``."""
        highest = np.maximum(np.searchsorted(ends, ends - least, "right"), lowest)
        places = [np.arange(n + 1) == 0]
        for _ in range(shards):
            before = np.append(0, np.cumsum(places[-1]))
            places.append(before[highest] > before[lowest])
        return highest, places

    low, high = 1, int(ends[-1]) // shards
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if reachable(middle)[1][-1][n] else (low, middle - 1)
    highest, places = reachable(low)
    cuts = [n]
    for k in range(shards - 1, 0, -1):
        at = cuts[-1]
        open_places = lowest[at] + np.flatnonzero(places[k][lowest[at]:highest[at]])
        cuts.append(int(open_places[np.abs(ends[open_places] - ends[at] * k / (k + 1)).argmin()]))
    return cuts[::-1]


def ranges_to_split(sizes: np.ndarray, largest: int, shards: int) -> np.ndarray:
    """Marks the ranges in which a shard can end, for any capacity that is still possible."""
    ends = np.cumsum(sizes)
    least = max(-(-int(ends[-1]) // shards), largest)
    most = smallest_capacity(sizes, shards)
    marked = np.zeros(len(sizes), dtype=bool)
    low = high = 0
    for _ in range(shards):
        low = int(np.searchsorted(ends, (int(ends[low - 1]) if low else 0) + least, "right"))
        high = int(np.searchsorted(ends, (int(ends[high - 1]) if high else 0) + most, "right")) + 1
        high = min(high, len(sizes))
        marked[low:high] = True
    return marked


def size_ranges(groups: DataFrame, bits: int) -> list[tuple[int, int, int, int]]:
    """First hash, bytes, groups and largest group of each range of hashes with equal first bits."""
    part = F.shiftright("text_hash", 64 - bits) if bits < 64 else F.col("text_hash")
    rows = groups.groupBy(part.alias("part")).agg(F.sum("bytes"), F.count("*"), F.max("bytes")).collect()
    return sorted((r[0] << (64 - bits), *r[1:]) for r in rows)


def shard_starts(groups: DataFrame, shards: int) -> list[int]:
    """The text hash at which each shard but the first starts."""
    bits = FIRST_BITS
    ranges = size_ranges(groups, bits)
    if not ranges:
        return []
    while True:
        sizes = np.array([r[1] for r in ranges], dtype=np.int64)
        marked = ranges_to_split(sizes, max(r[3] for r in ranges), shards)
        split = [r[0] for r, m in zip(ranges, marked) if m and r[2] > 1]
        if not split or bits == 64:
            break
        inside = F.shiftleft(F.shiftright("text_hash", 64 - bits), 64 - bits).isin(split)
        bits = min(64, bits + MORE_BITS)
        gone = set(split)
        ranges = sorted([r for r in ranges if r[0] not in gone] + size_ranges(groups.where(inside), bits))
    firsts = [r[0] for r in ranges]
    return [firsts[c] if c < len(firsts) else None for c in even_cuts(sizes, shards)[:-1]]


def shard_by_bytes(spark: SparkSession, docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per document with its shard and its slot there.

    The size of a document is its UTF-8 bytes plus 1. Null texts count as one
    shared text of no bytes, with a null checksum. Repeated rows each get a slot.
    Slots run from 0 without gaps in every shard. With fewer groups than shards
    some shards stay empty; an empty table gives an empty result. Only ``doc_id``
    and ``text`` are read, so further columns may have any name.
    """
    rows = write_and_reload(
        docs.select(
            "doc_id",
            (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
            F.crc32("text").alias("text_crc32"),
            F.xxhash64("text").alias("text_hash"),
        ), spark, "shard-rows")
    groups = write_and_reload(rows.groupBy("text_hash").agg(F.sum("size").alias("bytes")), spark, "shard-groups")
    shard = F.lit(0)
    for start in shard_starts(groups, shards):
        if start is not None:
            shard = shard + (F.col("text_hash") >= start).cast("int")
    placed = rows.select("doc_id", "size", "text_crc32", shard.alias("shard"),
                         F.pmod(F.xxhash64("doc_id"), F.lit(SLOT_PARTS)).alias("part"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "part").orderBy("doc_id")
    numbered = placed.withColumn("place", F.row_number().over(within))
    return numbered.join(F.broadcast(offsets), ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
        (F.col("offset") + F.col("place") - 1).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
