"""Near-duplicate documents: a chosen-path set similarity join, confirmed on full shingle sets.

Each document has a signature of MinHash values. In each of ``TREES`` independent
trees it walks down a path chosen by its own minwise tokens: documents with the
same token share a node. Nodes that are small enough are compared exhaustively by
signature; larger ones branch again by the next token. Similar documents share a
node of some tree almost surely. Groups that this search proposes are then settled
on full shingle sets, so no link below the threshold counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setpoint.llm.components import connected_components, local_components
from setpoint.llm.textbytes import minwise, mix, shingle_sets, split_words, text_chunks
from setpoint.sources.workspace import write_and_reload

SIMILARITY_PERCENT = 80
SHINGLE_WORDS = 5
#: Trees, and the tokens that each level of a tree branches by: few groups need the second.
#: So many trees that a pair at the threshold shares a full path in one of them, but for one in ten million.
TREES, LEVELS = 32, (1, 3)
TREE_TOKENS = sum(LEVELS)
SIGNATURE = TREES * TREE_TOKENS
NODE_DOCUMENTS = 200
#: Estimated similarity from which a pair is proposed: six standard errors below the threshold.
SLACK = 6 * (0.8 * 0.2 / SIGNATURE) ** 0.5
#: Documents of one group that a task settles at a time, documents in a block of small groups, and rows in a block of small nodes.
PART_DOCUMENTS, BLOCK_DOCUMENTS, BLOCK_NODE_ROWS = 1_000, 2_000, 5_000
#: Group members (a few numbers each, about 50 MB in all) that are broadcast to the texts; with more, texts are shuffled to them.
BROADCAST_MEMBERS = 1_000_000


def sketch(docs: DataFrame, size: int) -> DataFrame:
    """Number of shingles, a 128-bit identity of the shingle set, and its signature."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            shingles, bounds = shingle_sets(split_words(chunk, lower=True), size)
            counts = np.diff(bounds)
            filled = np.flatnonzero(counts)
            one, two = np.zeros(len(counts), dtype=np.uint64), np.zeros(len(counts), dtype=np.uint64)
            signature = np.zeros((len(counts), SIGNATURE), dtype=np.uint32)
            if len(filled):
                one[filled] = np.add.reduceat(mix(shingles), bounds[filled])
                two[filled] = np.add.reduceat(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), bounds[filled])
                signature[filled] = minwise(shingles, bounds[filled], SIGNATURE) >> np.uint64(32)
            yield pa.RecordBatch.from_pydict({
                "doc_id": chunk.rows.column("doc_id"), "n_shingles": counts.astype(np.int64),
                "set_a": one.view(np.int64), "set_b": two.view(np.int64),
                "signature": pa.array([row.tobytes() for row in signature], pa.binary())})

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, n_shingles long, set_a long, set_b long, signature binary")


def signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint32).reshape(-1, SIGNATURE)


def branch(rows: DataFrame, level: int) -> DataFrame:
    """Move documents to the child node that their tokens at this level of the tree name.

    At the top, rows have a document and its signature, and enter every tree.
    """
    first = sum(LEVELS[:level])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = signatures(batch.column("signature")).astype(np.uint64)
            docs = batch.column("doc_id").to_numpy(zero_copy_only=False)
            if level:
                tree = batch.column("tree").to_numpy()
                nodes = batch.column("node").to_numpy().view(np.uint64)
                row, at = np.arange(len(tree)), tree * TREE_TOKENS + first
            else:
                tree = np.tile(np.arange(TREES, dtype=np.int32), len(docs))
                nodes, docs = mix(tree.astype(np.uint64) + np.uint64(1)), np.repeat(docs, TREES)
                row, at = np.repeat(np.arange(batch.num_rows), TREES), tree * TREE_TOKENS
            for k in range(LEVELS[level]):
                nodes = mix(nodes ^ mix(tokens[row, at + k] + np.uint64(7)))
            yield pa.RecordBatch.from_pydict({
                "doc_id": docs.astype(np.int64), "tree": tree.astype(np.int32), "node": nodes.view(np.int64)})

    return rows.mapInArrow(walk, "doc_id long, tree int, node long")


def compare_nodes(block: pa.Table) -> pa.Table:
    """Tie documents of each node whose signatures agree in enough places."""
    block = block.sort_by("node").combine_chunks()
    docs, nodes = block["doc_id"].to_numpy(), block["node"].to_numpy()
    tokens, least = signatures(block["signature"].chunk(0)), block["least"][0].as_py() * SIGNATURE
    edges = np.flatnonzero(np.concatenate([[True], nodes[1:] != nodes[:-1], [True]]))
    left, right = [], []
    for a, b in zip(edges, edges[1:]):
        own = tokens[a:b]
        if b - a == 2:
            if np.count_nonzero(own[0] == own[1]) >= least:
                left.append(docs[a:a + 1])
                right.append(docs[a + 1:b])
            continue
        alike = np.array([np.count_nonzero(own == row, axis=1) for row in own])
        root = local_components(b - a, *np.nonzero(alike >= least))
        tied = np.flatnonzero(root != np.arange(b - a))
        left.append(docs[a + tied])
        right.append(docs[a + root[tied]])
    none = np.zeros(0, dtype=np.int64)
    return pa.table({"a": np.concatenate([none, *left]), "b": np.concatenate([none, *right])})


def propose(spark: SparkSession, sets: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) that tie together all documents that may be similar."""
    tied, current = None, branch(sets, 0)
    for level in range(len(LEVELS)):
        sizes = current.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
        shared = write_and_reload(current.join(sizes, "node"), spark, "tree-nodes").join(sets, "doc_id")
        small = shared.where(F.col("size") <= NODE_DOCUMENTS)
        blocks = max(1, -(-small.count() // BLOCK_NODE_ROWS))
        pairs = (small.select(F.pmod(F.xxhash64("node"), F.lit(blocks)).alias("block"), "node", "doc_id", "signature",
                              F.lit(least).alias("least"))
                 .groupBy("block").applyInArrow(compare_nodes, "a long, b long"))
        tied = pairs if tied is None else tied.union(pairs)
        large = shared.where(F.col("size") > NODE_DOCUMENTS)
        if large.isEmpty():
            return tied
        if level + 1 < len(LEVELS):
            current = branch(large.select("doc_id", "tree", "node", "signature"), level + 1)
    # Documents that still crowd a node agree in every token of its path: they are proposed as one group.
    heads = large.groupBy("node").agg(F.min("doc_id").alias("b"))
    return tied.union(large.join(heads, "node").select(F.col("doc_id").alias("a"), "b"))


def settle(sets: list[np.ndarray], percent: int, known: np.ndarray, seekers: int) -> np.ndarray:
    """For each set, one set that all share which links of at least ``percent`` similarity join.

    Sets with equal ``known`` values are linked already, and those are not compared
    again. The first ``seekers`` sets are compared with all that come after them.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets])
    values, ids = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    _, first, group = np.unique(known, return_index=True, return_inverse=True)
    root, present = first[group], np.zeros(len(values), dtype=bool)
    for i in range(min(seekers, n - 1)):
        apart = np.flatnonzero(root[i + 1:] != root[i]) + i + 1
        apart = apart[100 * np.minimum(sizes[apart], sizes[i]) >= percent * np.maximum(sizes[apart], sizes[i])]
        if not len(apart):
            continue
        present[ids[bounds[i]:bounds[i + 1]]] = True
        if len(apart) * 4 > n:
            common = np.add.reduceat(present[ids], bounds[:-1], dtype=np.int64)[apart]
        else:
            common = np.array([np.count_nonzero(present[ids[bounds[j]:bounds[j + 1]]]) for j in apart])
        present[ids[bounds[i]:bounds[i + 1]]] = False
        linked = apart[100 * common >= percent * (sizes[apart] + sizes[i] - common)]
        if len(linked):
            joined = np.isin(root, np.append(root[linked], root[i]))
            root[joined] = root[joined].min()
    return root


def compare_sets(docs: DataFrame, members: DataFrame, dealt: str, size: int, percent: int) -> DataFrame:
    """Pairs (a, b) that tie together documents linked on their full shingle sets.

    ``members`` has one row per document, with its ``component`` and ``known`` group.
    The expression ``dealt`` gives the blocks that it takes part in, each as a seeker or
    not. Within a block and component, seekers are compared with each other and the rest.
    """
    if members.count() <= BROADCAST_MEMBERS:
        members = F.broadcast(members)

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            shingles, bounds = shingle_sets(split_words(chunk, lower=True), size)
            columns = [chunk.rows.column(c) for c in ("doc_id", "component", "known", "dealt")]
            sets = pa.array([shingles[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([*columns, sets], ["doc_id", "component", "known", "dealt", "shingles"])

    def settle_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("component", "ascending"), ("seeks", "descending"), ("doc_id", "ascending")])
        ids, components, known, seeks = (block[c].to_numpy() for c in ("doc_id", "component", "known", "seeks"))
        sets = [np.frombuffer(s, dtype=np.uint64) for s in block["shingles"].to_pylist()]
        edges = np.flatnonzero(np.concatenate([[True], components[1:] != components[:-1], [True]]))
        tied = np.concatenate([ids[a + settle(sets[a:b], percent, known[a:b], np.count_nonzero(seeks[a:b]))]
                               for a, b in zip(edges, edges[1:])])
        return pa.table({"a": ids, "b": tied})

    return (docs.select("doc_id", "text").join(members, "doc_id")
            .select("doc_id", "text", "component", "known", F.expr(dealt).alias("dealt"))
            .mapInArrow(shingle, "doc_id long, component long, known long, dealt array<struct<block: long, seeks: boolean>>, "
                                 "shingles binary")
            .select("doc_id", "component", "known", "shingles", F.inline("dealt"))
            .groupBy("block").applyInArrow(settle_block, "a long, b long"))


def confirm(spark: SparkSession, docs: DataFrame, groups: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs (a, b) that tie together documents linked on their full shingle sets.

    A group too large for one task is cut into parts. Each part is settled together
    with the group's first document, which ties nearly all members of a true group.
    Only documents that this leaves apart are then compared with the other parts.
    """
    groups = groups.union(groups.select("component", "component")).distinct().withColumnRenamed("id", "doc_id")
    parts = groups.groupBy("component").agg(F.ceil(F.count("*") / PART_DOCUMENTS).cast("int").alias("parts"))
    members = write_and_reload(groups.join(parts, "component"), spark, "proposed-groups")
    blocks = max(1, -(-members.count() // BLOCK_DOCUMENTS))
    part = "cast(pmod(xxhash64(doc_id), parts) as int)"
    within = f"""
        case when parts = 1 then array(struct(pmod(xxhash64(component), {blocks}L) as block, true as seeks))
             when doc_id = component then transform(sequence(0, parts - 1), p -> struct(xxhash64(component, p) as block, true as seeks))
             else array(struct(xxhash64(component, {part}) as block, true as seeks)) end"""
    alone = members.withColumn("known", F.col("doc_id"))
    tied = write_and_reload(compare_sets(docs, alone, within, size, percent).where("a != b").distinct(), spark, "tied-documents")
    large = members.where("parts > 1")
    if large.isEmpty():
        return tied
    known = large.join(tied.withColumnRenamed("a", "doc_id"), "doc_id", "left").select(
        "doc_id", "component", "parts", F.coalesce("b", "doc_id").alias("known"))
    apart = known.where("known != component").groupBy("component").agg(
        F.ceil(F.count("*") / PART_DOCUMENTS).cast("int").alias("rests"))
    unsettled = write_and_reload(known.join(apart, "component"), spark, "unsettled-groups")
    if unsettled.isEmpty():
        return tied
    across = f"""
        concat(transform(sequence(0, rests - 1), r -> struct(xxhash64(component, {part}, r) as block, false as seeks)),
               transform(filter(sequence(0, parts - 1), p -> known != component and p != {part}),
                         p -> struct(xxhash64(component, p, cast(pmod(xxhash64(doc_id, 1), rests) as int)) as block, true as seeks)))"""
    return tied.union(compare_sets(docs, unsettled, across, size, percent).where("a != b"))


def near_duplicates(spark: SparkSession, docs: DataFrame, size: int = SHINGLE_WORDS,
                    percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Group of every document under links of at least ``percent`` Jaccard similarity.

    Returns doc_id, n_shingles, component_id (smallest doc_id that links reach) and
    kept (whether the row is that one). Shingles are ``size`` words, with A-Z in lower
    case; a shorter text is one shingle. Null texts and texts without words have none
    and link with nothing. Documents with equal sets are compared once. Repeated rows
    share a doc_id and hence a group. Texts of any length count whole. An empty table
    gives an empty result. Further columns are not read.
    """
    rows = write_and_reload(sketch(docs, size), spark, "document-sketches")
    key = ["set_a", "set_b", "n_shingles"]
    sets = write_and_reload(
        rows.where("n_shingles > 0 and doc_id is not null").groupBy(key)
        .agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")), spark, "distinct-sets")
    pairs = propose(spark, sets.select("doc_id", "signature"), percent / 100 - SLACK)
    groups = connected_components(spark, pairs)
    linked = connected_components(spark, confirm(spark, docs, groups, size, percent))
    found = sets.join(linked.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        *key, F.coalesce("component", "doc_id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return rows.join(found, key, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
