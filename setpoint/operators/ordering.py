"""Positions of rows in one global order, computed without a single-task sort.

A row's position is the total weight of all rows before it in the order. The
rows are range-partitioned on the order columns (Spark samples the keys to
choose balanced bounds), sorted inside each range, and given a running sum of
weights within their range by one Arrow-batched pass, which is checkpointed so
that every later use sees the same ranges. Each range's offset comes
from the per-range totals, a table with one row per shuffle partition, so no
task ever holds more than one range, however the order key is skewed.

Weights let callers collapse exact copies into one row first: a group of
copies, however large, is then a single row of the sort.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from setpoint.sources.workspace import cut_lineage


def _running_weights(weight: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        before = 0
        for pdf in batches:
            w = pdf[weight].astype("int64")
            ahead = w.cumsum() - w + before
            before += int(w.sum())
            yield pdf.assign(_range=part, _before=ahead.to_numpy())

    return run


def with_positions(df: DataFrame, order: Sequence[str | Column], weight: str | None = None,
                   name: str = "position", total: str | None = None) -> DataFrame:
    """Add ``name``: the summed weight of all rows ordered before each row (0-based).

    ``order`` holds column names or sort expressions (ascending, nulls first
    unless a column says otherwise) and must order the rows completely, up to
    rows that are fully equal, for the positions to be reproducible.
    ``weight`` names a non-negative integer column (1 per row when omitted).
    ``total`` optionally names a column holding the summed weight of all rows.
    """
    spark = df.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    w_col = weight or "_w"
    base = df if weight else df.withColumn("_w", F.lit(1).cast("bigint"))
    ranged = base.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
    schema = T.StructType(
        list(ranged.schema.fields)
        + [T.StructField("_range", T.IntegerType()), T.StructField("_before", T.LongType())]
    )
    # Range bounds come from a sample of the input, so a recomputed range
    # shuffle could cut the rows differently. The numbered rows are therefore
    # materialised once in the shared checkpoint folder, and the per-range
    # totals below are taken from that same copy.
    local = cut_lineage(ranged.mapInPandas(_running_weights(w_col), schema), spark)
    # One row per range: the ranges' weights and their running offsets.
    sums = local.groupBy("_range").agg(F.sum(w_col).alias("_rw"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        "_range",
        F.coalesce(F.sum("_rw").over(earlier), F.lit(0)).alias("_off"),
        F.sum("_rw").over(Window.partitionBy()).alias("_all"),
    )
    out = local.join(F.broadcast(offsets), "_range").withColumn(
        name, (F.col("_off") + F.col("_before")).cast("bigint")
    )
    if total:
        out = out.withColumn(total, F.col("_all").cast("bigint"))
    drop = ["_range", "_before", "_off", "_all"] + ([] if weight else ["_w"])
    return out.drop(*drop)


#: Rows that one task of a window over neighbouring rows has to hold.
BLOCK_ROWS = 1_000_000


def in_blocks(df: DataFrame, key: Sequence[str], order: Sequence[str], reach: int,
              block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Cut the rows, ordered by ``key`` and ``order``, into blocks that overlap by ``reach`` rows.

    Adds ``_block`` and ``_copy``. Each block is led by copies of the last ``reach``
    rows before it, so a window over ``_block`` and ``key`` that looks back at most
    that far gives every row that is not a copy what a window over ``key`` alone
    would, and no task holds all rows of a frequent key. When a count shows that no
    key fills a block, all rows are one block, which saves the sort. ``key`` and
    ``order`` identify a row; ``reach`` is at most ``block_rows``.
    """
    largest = df.groupBy(*key).count().agg(F.max("count")).first()[0] or 0
    if largest <= block_rows:
        return df.withColumns({"_block": F.lit(0).cast("bigint"), "_copy": F.lit(False)})
    placed = with_positions(df, [*key, *order], name="_position")
    block = F.floor(F.col("_position") / block_rows)
    own = F.struct(block.alias("_block"), F.lit(False).alias("_copy"))
    following = F.struct((block + 1).alias("_block"), F.lit(True).alias("_copy"))
    is_last = F.col("_position") % block_rows >= block_rows - reach
    return placed.select(*df.columns, F.inline(F.when(is_last, F.array(own, following)).otherwise(F.array(own))))
