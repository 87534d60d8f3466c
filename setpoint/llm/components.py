"""Connected components of a graph whose links are the rows of a DataFrame."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setpoint.sources.workspace import cut_lineage


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Map each linked id to the smallest id it can reach: columns ``id`` and ``component``.

    ``links`` has two integer columns. In each pass every node's larger neighbours
    are tied to its smallest neighbour, then its smaller ones, until all trees are
    stars; the number of passes grows with the logarithm of the graph. Only sums and
    minima per node are taken, so a node with very many links needs no single task.
    """
    a, b = (F.col(c) for c in links.columns)
    pairs = links.select(F.greatest(a, b).alias("id"), F.least(a, b).alias("component")).where("id != component").distinct()
    seen = None
    while True:
        pairs = cut_lineage(pairs, spark)
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("id", "component").cast("decimal(38,0)"))).first()
        if state == seen:
            return pairs
        seen = state
        both = pairs.select("id", F.col("component").alias("other")).union(pairs.select("component", "id"))
        lowest = both.groupBy("id").agg(F.least("id", F.min("other")).alias("component"))
        outward = both.where("other > id").join(lowest, "id").select(F.col("other").alias("id"), "component").distinct()
        lowest = outward.groupBy("id").agg(F.min("component").alias("lowest"))
        inward = outward.join(lowest, "id").where("component != lowest").select("component", "lowest")
        pairs = inward.union(lowest).toDF("id", "component").distinct()


def local_components(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For ``n`` items with links ``left`` to ``right``, the smallest item each can reach."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, root):
            return root
        root = new
