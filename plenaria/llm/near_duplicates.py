"""Near-duplicate texts by an LSH forest of MinHash signatures.

Texts are compared as sets of word shingles.  Equal sets become one node, so a
text that was copied a million times costs one comparison.  Every tree of the
forest sorts all nodes by its own sequence of MinHash values; nodes that stand
next to each other and share a long enough prefix are candidates.  The needed
prefix grows with how crowded the region is.  Groups of candidates are then
compared on their full sets, in blocks of bounded size, and only true links
join two texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plenaria.llm.batches import hashed_shingles, mixed, saved, text_slices
from plenaria.llm.components import connected_components

TREES = 20
LEVELS = 8
FIRST_DEPTH = 5
# A region this wide asks for one more equal level, and again at the next width.
CROWDS = (64, 1024)
BLOCK_TEXTS = 500
BLOCK_SHINGLES = 500_000
PIVOTS = 32
# Each tree draws six values of its own and continues with those of the next tree.
OWN_LEVELS = 6

_SKETCH = "row long, doc_id long, n_shingles long, node long, signature binary"


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """Shingle count, set digest (``node``) and MinHash signature of every text; ``row`` tells rows apart."""
    seeds = mixed(np.arange(1, TREES * OWN_LEVELS + 1, dtype=np.uint64)) | np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            hashes, bounds = hashed_shingles(batch.column("text"), width)
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            signature, nodes = np.zeros((len(full), len(seeds)), np.uint32), np.zeros(len(sizes), np.int64)
            if len(full):
                first = bounds[:-1][full]
                nodes[full] = mixed(np.add.reduceat(mixed(hashes), first) + sizes[full].astype(np.uint64)).view(np.int64)
                for k, seed in enumerate(seeds):
                    signature[:, k] = np.minimum.reduceat(((hashes * seed) >> np.uint64(32)).astype(np.uint32), first)
            signs: list[bytes | None] = [None] * len(sizes)
            for row, values in zip(full, signature):
                signs[row] = values.tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"),
                    batch.column("doc_id"),
                    pa.array(sizes),
                    pa.array(nodes, mask=sizes == 0),
                    pa.array(signs, pa.binary()),
                ],
                ["row", "doc_id", "n_shingles", "node", "signature"],
            )

    return docs.select("row", "doc_id", "text").mapInArrow(sketch, _SKETCH)


def candidate_edges(nodes: DataFrame) -> DataFrame:
    """Edges ``u``, ``v`` between nodes that stand near each other in some tree's sorted order.

    ``nodes`` has ``node`` and ``signature``.  The rows of all trees are dealt
    out by range, so a crowded region spreads over many tasks; where a region
    crosses from one task to the next, its two sides are joined afterwards.
    """

    def planted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32)
            values = values.reshape(batch.num_rows, TREES * OWN_LEVELS)
            for tree in range(TREES):
                levels = (np.arange(LEVELS) + tree * OWN_LEVELS) % values.shape[1]
                keys = np.empty((batch.num_rows, 1 + 4 * LEVELS), np.uint8)
                keys[:, 0] = tree
                keys[:, 1:] = np.ascontiguousarray(values[:, levels].astype(">u4")).view(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [_fixed(keys), batch.column("node")], ["place", "node"]
                )

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, ahead = TaskContext.get().partitionId(), max(CROWDS)
        keys, nodes = np.zeros((0, 1 + 4 * LEVELS), np.uint8), np.zeros(0, np.int64)
        leader, opened = None, False

        def seam(at: int) -> pa.RecordBatch:
            return _edge_rows([nodes[at]], [leader], part, [keys[at].tobytes()])

        for batch in _and_end(batches):
            if batch is not None:
                keys = np.concatenate([keys, _unfixed(batch.column("place"), keys.shape[1])])
                nodes = np.concatenate([nodes, batch.column("node").to_numpy()])
            if not len(nodes):
                continue
            if not opened:
                leader, opened = nodes[0], True
                yield seam(0)
            last = len(nodes) - 1 if batch is None else len(nodes) - 1 - ahead
            if last > 0:
                need = np.full(last, FIRST_DEPTH)
                for crowd in CROWDS:
                    far = np.minimum(np.arange(last) + crowd, len(nodes) - 1)
                    wide = (far - np.arange(last) == crowd) & (_depth(keys[:last], keys[far]) >= FIRST_DEPTH)
                    need += wide
                near = _depth(keys[:last], keys[1 : last + 1]) >= need
                heads = np.where(near, -1, np.arange(1, last + 1))
                heads = np.maximum.accumulate(np.concatenate([[-1], heads]))[1:]
                leaders = np.where(heads < 0, leader, nodes[heads])
                mine = nodes[1 : last + 1]
                yield _edge_rows(mine[near], leaders[near], None, None)
                leader = leaders[-1]
                keys, nodes = keys[last:], nodes[last:]
            if batch is None:
                yield seam(len(nodes) - 1)

    ordered = nodes.mapInArrow(planted, "place binary, node long")
    ordered = ordered.repartitionByRange("place", "node").sortWithinPartitions("place", "node")
    found = saved(ordered.mapInArrow(neighbours, "u long, v long, part int, place binary"), "forest")
    # Two rows for each task; the prefix holds the tree and its first levels.
    along = Window.orderBy("part", "place", "u")
    seams = found.where("part is not null").withColumn("prefix", F.expr(f"substring(place, 1, {1 + 4 * FIRST_DEPTH})"))
    seams = seams.select(
        "u", F.lag("u").over(along).alias("v"), (F.lag("prefix").over(along) == F.col("prefix")).alias("near")
    )
    return found.where("part is null").select("u", "v").union(seams.where("near").select("u", "v"))


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _depth(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many levels two places share from the start; 0 in different trees."""
    same = left == right
    levels = same[:, 1:].reshape(len(same), LEVELS, 4).all(axis=2)
    return np.logical_and.accumulate(levels, axis=1).sum(axis=1) * same[:, 0]


def _fixed(keys: np.ndarray) -> pa.Array:
    bounds = np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(keys), [None, pa.py_buffer(bounds), pa.py_buffer(keys.tobytes())])


def _unfixed(places: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(places.to_pylist()), np.uint8).reshape(len(places), width)


def _edge_rows(u: list | np.ndarray, v: list | np.ndarray, part: int | None, places: list[bytes] | None) -> pa.RecordBatch:
    n = len(u)
    columns = [pa.array(u, pa.int64()), pa.array(v, pa.int64()), pa.array([part] * n, pa.int32())]
    return pa.RecordBatch.from_arrays([*columns, pa.array(places or [None] * n, pa.binary())], ["u", "v", "part", "place"])


def linked_sets(hashes: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """For each set the first set that it reaches over links of at least ``percent`` Jaccard similarity."""
    sizes, n = np.diff(bounds), len(bounds) - 1
    owners = np.repeat(np.arange(n), sizes)
    _, column, count = np.unique(hashes, return_inverse=True, return_counts=True)
    shared = count[column] > 1
    renumbered = np.cumsum(count > 1) - 1
    rows, column = owners[shared], renumbered[column[shared]]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    common, wide = np.zeros((n, n), np.float32), 1024
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, wide):
        a, b = np.searchsorted(column, [first, first + wide])
        members = np.zeros((n, wide), np.float32)
        members[rows[a:b], column[a:b] - first] = 1
        common += members @ members.T
    union = sizes[:, None] + sizes[None, :] - common
    links = 100 * common.astype(np.float64) >= percent * union.astype(np.float64)
    np.fill_diagonal(links, True)
    roots = np.arange(n)
    while True:
        lower = np.where(links, roots[None, :], n).min(axis=1)
        lower = np.minimum(lower, lower[lower])
        if (lower == roots).all():
            return roots
        roots = lower


def _compared(members: DataFrame, width: int, percent: int) -> DataFrame:
    """True links inside each group: ``u``, ``v`` join every node to the first of its part of the group.

    ``members`` has ``node``, ``text`` and the columns ``cluster``, ``block`` and ``batch`` of its group.
    """

    def compare(group: pa.Table) -> pa.Table:
        texts = group.column("text").combine_chunks()
        texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
        nodes = group.column("node").to_numpy()
        hashes, bounds = hashed_shingles(texts, width)
        return pa.table({"u": nodes, "v": nodes[linked_sets(hashes, bounds, percent)]})

    return members.groupBy("cluster", "block", "batch").applyInArrow(compare, "u long, v long")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group texts that are linked by a Jaccard similarity of ``percent`` or more, directly or in steps.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` of the group) and ``kept`` (true for one row of each group, with
    that ``doc_id``), one row for each input row.  Null, empty and blank texts
    have no shingles and are linked with nothing.  Only texts link rows:
    repeated rows are copies of each other, different texts under one
    ``doc_id`` are not.  A row with a null ``doc_id`` joins its group without
    giving it an id.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return _grouped_rows(_numbered(texts, "row"), width, percent).drop("row")


def _numbered(docs: DataFrame, name: str) -> DataFrame:
    """Give every row a number of its own; written once, so that it never changes."""
    return saved(docs.withColumn(name, F.monotonically_increasing_id()), "numbered")


def _grouped_rows(texts: DataFrame, width: int, percent: int) -> DataFrame:
    rows = saved(sketches(texts, width), "sketches")
    full = rows.where("node is not null")
    # Rows without an id come last.
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    nodes = full.groupBy("node").agg(
        F.min(place).alias("lowest"), F.max("n_shingles").alias("n"), F.min("signature").alias("signature")
    )
    nodes = saved(nodes, "nodes")
    clusters = connected_components(candidate_edges(nodes.select("node", "signature")))
    clusters = clusters.withColumnRenamed("root", "cluster")
    links = saved(_true_links(texts, nodes, clusters, width, percent), "true-links")
    found = connected_components(links)
    rooted = nodes.select("node", "lowest").join(found, "node", "left").withColumn("root", F.coalesce("root", "node"))
    firsts = rooted.groupBy("root").agg(F.min("lowest").alias("first"))
    named = rooted.join(firsts, "root").select("node", "first")
    result = rows.drop("signature").join(named, "node", "left")
    component = F.coalesce("first.doc_id", "doc_id").alias("component_id")
    kept = F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("kept")
    return result.select("row", "doc_id", "n_shingles", component, kept)


def _true_links(texts: DataFrame, nodes: DataFrame, clusters: DataFrame, width: int, percent: int) -> DataFrame:
    """Compare the members of every cluster on their full sets.

    A large cluster is dealt into blocks that share some pivots.  What the
    blocks leave outside the cluster's main component is then compared with
    every block, so each pair that could still join two components is checked.
    """
    members = clusters.join(nodes.drop("signature"), "node")
    sizes = members.groupBy("cluster").agg(F.count("*").alias("size"), F.sum("n").alias("weight"))
    blocks = F.ceil(F.greatest(F.col("size") / BLOCK_TEXTS, F.col("weight") / BLOCK_SHINGLES)).cast("int")
    members = members.join(sizes.select("cluster", "size", blocks.alias("blocks")), "cluster")
    members = members.withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    members = members.withColumn("row", F.col("lowest.row")).drop("lowest")
    held = saved(texts.select("row", "text").join(members, "row").drop("row"), "members")
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    pivot = F.pmod(F.xxhash64("node", "blocks"), F.greatest(F.lit(1), (F.col("size") / PIVOTS).cast("long"))) == 0
    dealt = held.withColumn("block", F.explode(F.when(pivot, everywhere).otherwise(F.array("own"))))
    first = saved(_compared(dealt.withColumn("batch", F.lit(0)), width, percent), "block-links")

    split = held.where("blocks > 1")
    if split.isEmpty():
        return first
    parts = connected_components(first.join(split.select(F.col("node").alias("u")), "u", "left_semi"))
    labelled = split.select("node", "cluster").join(parts, "node", "left").withColumn("root", F.coalesce("root", "node"))
    counts = labelled.groupBy("cluster", "root").agg(F.count("*").alias("n"))
    main = counts.groupBy("cluster").agg(F.max_by("root", F.struct("n", "root")).alias("main"), (F.sum("n") - F.max("n")).alias("rest"))
    outside = labelled.join(main, "cluster").where("root != main").select("node", "rest")
    batches = F.ceil(F.col("rest") / BLOCK_TEXTS).cast("int")
    others = split.join(outside, "node").withColumn("batch", F.pmod(F.xxhash64("node", F.lit(1)), batches).cast("int"))
    others = others.withColumn("block", F.explode(everywhere))
    facing = split.join(main.where("rest > 0"), "cluster").withColumn(
        "batch", F.explode(F.sequence(F.lit(0), batches - 1))
    )
    names = ["node", "text", "cluster", "block", "batch"]
    second = others.select(names).union(facing.withColumn("block", F.col("own")).select(names))
    return first.union(_compared(second.dropDuplicates(["node", "cluster", "block", "batch"]), width, percent))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Keep one row of each near-duplicate group, the one with the smallest ``doc_id``.

    All columns stay as they are.  Texts without words are all kept.  Only
    texts decide: rows that share a ``doc_id``, or have none, all stay if their
    texts are not linked.  A row with a null ``doc_id`` gives way to any other
    row of its group.
    """
    rows = _numbered(docs, "_row")
    texts = rows.select(F.col("_row").alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    kept = _grouped_rows(texts, width, percent).where("kept").select(F.col("row").alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(docs.columns)
