"""Near-duplicate embeddings: spherical k-means cells, compared with blocked cosine products.

Exact copies collapse first, so a vector that occurs a million times is compared
once. The centres are fitted on a bounded sample; every vector is then owned by
the cell of its nearest centre. It also visits each cell whose border is so close
that a partner could lie behind it, hence no pair within the threshold is missed.
Each cell compares its own vectors, block by block, with all that are in it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setpoint.llm.components import connected_components, local_components
from setpoint.sources.workspace import write_and_reload

MIN_COSINE = 0.98
#: Vectors that the k-means fit sees at most, and its passes.
FIT_ROWS, FIT_PASSES = 20_000, 8
#: One cell for so many vectors of the most frequent label. Beyond ``FEW_CELLS`` their number grows with the square
#: root of the vectors, which balances finding a vector's cells with comparing it there. Each needs some fitted rows.
CELL_ROWS, FEW_CELLS, FIT_ROWS_PER_CELL = 2_000, 256, 4
#: Products of vectors and centres that are formed at a time.
BLOCK_PRODUCTS = 1 << 20
#: Vectors whose products are formed at a time. A cell with more than ``PART_ROWS`` is cut into parts of
#: that size, and each pair of parts is a task.
BLOCK_ROWS, PART_ROWS = 512, 8_192


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cell_count(vectors: int) -> int:
    return max(2, min(vectors // CELL_ROWS, max(FEW_CELLS, math.isqrt(vectors)), FIT_ROWS // FIT_ROWS_PER_CELL))


def fit_centres(vectors: np.ndarray, cells: int) -> np.ndarray:
    """Spherical k-means: centres are unit means of the vectors nearest to them."""
    rng = np.random.default_rng(7)
    centres = vectors[rng.choice(len(vectors), min(cells, len(vectors)), replace=False)]
    for _ in range(FIT_PASSES):
        step = max(1, BLOCK_PRODUCTS // len(centres))
        nearest = np.concatenate([(vectors[at:at + step] @ centres.T).argmax(axis=1) for at in range(0, len(vectors), step)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centres)
    return np.unique(centres, axis=0)


def cells_to_visit(vectors: np.ndarray, centres: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, cell and whether the cell owns the row, for all cells that may hold a vector within ``reach``.

    A vector at distance ``reach`` can belong to another cell only if the plane
    between the two centres is no farther away than that.
    """
    rows, cells, owned, step = [], [], [], max(1, BLOCK_PRODUCTS // len(centres))
    for at in range(0, len(vectors), step):
        near = vectors[at:at + step] @ centres.T
        own = near.argmax(axis=1)
        present, which = np.unique(own, return_inverse=True)
        gaps = np.sqrt(np.maximum(2 - 2 * centres[present] @ centres.T, 0))
        row, cell = np.nonzero(near.max(axis=1, keepdims=True) - near <= reach * gaps[which] + 1e-9)
        rows.append(row + at)
        cells.append(cell)
        owned.append(cell == own[row])
    return np.concatenate(rows), np.concatenate(cells), np.concatenate(owned)


def column_vectors(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)


def link_cell(table: pa.Table) -> pa.Table:
    """Count the links from a cell's own vectors to the others, and tie linked groups together."""
    table = table.combine_chunks()
    ids, copies, owned, sought = (table[c].to_numpy() for c in ("vec_id", "copies", "mine", "other"))
    cosine = table["cosine"][0].as_py()
    vectors = unit_rows(column_vectors(table["embedding"].chunk(0)))
    mine, others = np.flatnonzero(owned), np.flatnonzero(sought)
    links, root = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
    for at in range(0, len(mine), BLOCK_ROWS):
        block = mine[at:at + BLOCK_ROWS]
        row, other = np.nonzero(vectors[block] @ vectors[others].T >= cosine)
        left, right = block[row], others[other]
        different = left != right
        left, right = left[different], right[different]
        links += np.bincount(left, weights=copies[right], minlength=len(ids)).astype(np.int64)
        root = local_components(len(ids), np.concatenate([left, np.arange(len(ids))]), np.concatenate([right, root]))
    linked = np.flatnonzero((links > 0) | (root != np.arange(len(ids))))
    return pa.table({"vec_id": ids[linked], "n_links": links[linked], "tied_to": ids[root[linked]]})


def near_duplicate_vectors(spark: SparkSession, embeddings: DataFrame, cosine: float = MIN_COSINE) -> DataFrame:
    """Links and component of every vector; only vectors with equal labels are compared.

    Returns vec_id, n_links (others with at least this cosine), component_id (the
    smallest vec_id that links reach) and kept (whether the row is that one). Vectors
    without a label, null, empty, all zero, or with null or non-finite parts link with
    nothing, nor do vectors of different lengths. Repeated rows link with each other.
    An empty table gives an empty result. Further columns are not read.
    """
    usable = (F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = embeddings.select("vec_id", "label", F.when(usable, F.col("embedding")).alias("embedding"))
    single = write_and_reload(
        rows.where("embedding is not null").groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), spark, "distinct-vectors")
    compared = compare_in_cells(spark, single, cosine)
    found = compared.groupBy("vec_id").agg(F.sum("n_links").alias("links"))
    groups = connected_components(spark, compared.where("vec_id != tied_to").select("vec_id", "tied_to"))
    known = (single.join(found, "vec_id", "left").join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left")
             .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "vec_id").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(known, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))


def compare_in_cells(spark: SparkSession, single: DataFrame, cosine: float) -> DataFrame:
    """Links of distinct vectors that have any, per task that compared them: vec_id, n_links, tied_to."""
    n = single.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    sample = single.orderBy(F.xxhash64("vec_id")).limit(FIT_ROWS).select("embedding").toArrow()["embedding"]
    arrays = [np.asarray(v, dtype=np.float64) for v in sample.to_pylist()]
    length = max((len(v) for v in arrays), default=0)
    fitting = [v for v in arrays if len(v) == length]
    centres = spark.sparkContext.broadcast(fit_centres(unit_rows(np.array(fitting)), cell_count(n)) if fitting else None)
    reach = float(np.sqrt(max(0.0, 2 - 2 * cosine)))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column("embedding").offsets.to_numpy())
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                row, cell, owned = np.arange(len(rows)), np.zeros(len(rows), dtype=int), np.ones(len(rows), dtype=bool)
                if size == length:
                    row, cell, owned = cells_to_visit(unit_rows(column_vectors(rows.column("embedding"))), centres.value, reach)
                rows = rows.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(np.full(len(row), size, dtype=np.int32)),
                     pa.array(cell.astype(np.int32)), pa.array(owned)],
                    ["label", "embedding", "vec_id", "copies", "size", "cell", "owned"])

    kind = single.schema["embedding"].dataType.simpleString()
    label = single.schema["label"].dataType.simpleString()
    visits = write_and_reload(single.mapInArrow(
        assign, f"label {label}, embedding {kind}, vec_id long, copies long, size int, cell int, owned boolean"),
        spark, "vector-cells")
    key = ["label", "size", "cell"]
    parts = visits.groupBy(key).agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")
    tasks = F.expr("""
        concat(transform(sequence(0, parts - 1), j -> struct(part as a, j as b, owned as mine, j = part as other)),
               transform(filter(sequence(0, parts - 1), j -> j != part), j -> struct(j as a, part as b, false as mine, true as other)))""")
    dealt = (visits.join(parts, key).withColumn("part", part)
             .select(*key, "embedding", "vec_id", "copies", F.lit(cosine).alias("cosine"), F.inline(tasks))
             .where("mine or other"))
    return dealt.groupBy(*key, "a", "b").applyInArrow(link_cell, "vec_id long, n_links long, tied_to long")
