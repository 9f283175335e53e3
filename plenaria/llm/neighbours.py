"""Approximate nearest neighbours by a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector is put into its leaf.
A query goes through the tree best bin first, by a priority queue over the
inner products with the centres, and looks into as many leaves as a
calibration against exact search on the sample asks for.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plenaria.llm.batches import saved

BRANCHES = 8
LEAF_ROWS = 128
SHARDS = 16
# Vectors and queries that meet in one task.
SHARD_VECTORS = 50_000
SHARD_QUERIES = 5_000


@dataclass(frozen=True)
class Tree:
    """Centres of all nodes, their children (none for a leaf) and the leaf number of each node."""

    centres: np.ndarray
    children: list[list[int]]
    leaves: np.ndarray

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector, going to the nearest centre at every level."""
        node = np.zeros(len(vectors), np.int64)
        waiting = [0]
        while waiting:
            at = waiting.pop()
            if self.children[at]:
                here = np.flatnonzero(node == at)
                children = np.array(self.children[at])
                node[here] = children[_nearest(vectors[here], self.centres[children])]
                waiting += self.children[at]
        return self.leaves[node]

    def visits(self, query: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves for a query, the most promising branch always first."""
        closeness = self.centres @ query
        queue, found = [(0.0, 0)], []
        while queue and len(found) < most:
            _, at = heapq.heappop(queue)
            if self.children[at]:
                for child in self.children[at]:
                    heapq.heappush(queue, (-closeness[child], child))
            else:
                found.append(int(self.leaves[at]))
        return found


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


def fit_tree(sample: np.ndarray, seed: int = 7) -> Tree:
    """Split the sample by k-means, level by level, until a node holds few rows or only equal ones."""
    random = np.random.default_rng(seed)
    centres, children, waiting = [sample.mean(axis=0)], [[]], [(0, np.arange(len(sample)))]
    while waiting:
        at, rows = waiting.pop()
        distinct = np.unique(sample[rows], axis=0) if len(rows) > LEAF_ROWS else sample[:0]
        if len(distinct) < 2:
            continue
        middle = distinct[random.choice(len(distinct), min(BRANCHES, len(distinct)), replace=False)]
        for _ in range(10):
            near = _nearest(sample[rows], middle)
            middle = np.stack([sample[rows[near == k]].mean(axis=0) if (near == k).any() else middle[k] for k in range(len(middle))])
        near = _nearest(sample[rows], middle)
        groups = [rows[near == k] for k in range(len(middle))]
        if max(map(len, groups)) == len(rows):
            continue
        for group, centre in zip(groups, middle):
            if len(group):
                children[at].append(len(centres))
                waiting.append((len(centres), group))
                centres.append(centre)
                children.append([])
    leaves = np.full(len(centres), -1)
    ends = [k for k, below in enumerate(children) if not below]
    leaves[ends] = np.arange(len(ends))
    return Tree(np.stack(centres), children, leaves)


def calibrated_visits(tree: Tree, sample: np.ndarray, k: int, recall: float, queries: int = 300) -> int:
    """How many leaves a query must look into to find ``recall`` of its exact neighbours in the sample."""
    count, leaf = int(tree.leaves.max()) + 1, tree.leaf_of(sample)
    needed = []
    for row in np.random.default_rng(11).permutation(len(sample))[:queries]:
        scores = sample @ sample[row]
        scores[row] = -np.inf
        order = np.empty(count, np.int64)
        order[tree.visits(sample[row], count)] = np.arange(count)
        needed.append(order[leaf[np.argsort(-scores, kind="stable")[: min(k, len(sample) - 1)]]])
    ranks = np.sort(np.concatenate(needed)) if needed else np.zeros(1)
    return int(ranks[min(len(ranks) - 1, int(np.ceil(recall * len(ranks))))]) + 1 if len(ranks) else 1


def usable_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of rows whose vector is complete, finite and not zero.

    Vectors of another length than most have no inner product with the others
    and are left out too.
    """
    values = F.col(vector).cast("array<double>")
    rows = table.select(F.col(key).cast("long").alias("id"), values.alias("vector")).where("id is not null and size(vector) > 0")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.coalesce(finite, F.lit(False)) & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    return rows.where(F.size("vector") == (usual.width if usual else 0))


def nearest_neighbours(
    table: DataFrame, key: str, vector: str, queries: str, k: int = 20, recall: float = 0.95, most_sampled: int = 20_000
) -> DataFrame:
    """The ``k`` rows with the largest inner product for every row that the condition ``queries`` (on ``id``) selects.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go
    to the smaller ``vec_id``.  A row is no candidate for itself; rows that
    repeat its id are left out with it, and repeated ids are found once.  The
    tree and its calibration use at most ``most_sampled`` vectors; all vectors
    are indexed.  An empty table gives an empty result.
    """
    rows = saved(usable_vectors(table, key, vector).dropDuplicates(["id"]), "vectors")
    chosen = rows.orderBy(F.xxhash64("id"), "id").limit(most_sampled).toPandas()
    result = "query_id long, vec_id long, score double"
    if not len(chosen):
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = np.stack(chosen["vector"].to_numpy())
    tree = fit_tree(sample)
    visits = calibrated_visits(tree, sample, k, recall)

    def index(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            part["leaf"] = tree.leaf_of(np.stack(part["vector"].to_numpy())) if len(part) else []
            yield part.assign(shard=part["leaf"] % SHARDS)

    def route(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            out = []
            for id_, query in zip(part["id"], part["vector"]):
                leaves = np.array(tree.visits(query, visits))
                out += [(id_, query, shard, leaves[leaves % SHARDS == shard]) for shard in np.unique(leaves % SHARDS)]
            yield pd.DataFrame(out, columns=["id", "vector", "shard", "leaves"])

    indexed = saved(rows.mapInPandas(index, "id long, vector array<double>, leaf long, shard long"), "leaves")
    asked = rows.where(queries)
    # One row per shard.
    sizes = indexed.groupBy("shard").agg(F.ceil(F.count("*") / SHARD_VECTORS).cast("int").alias("salts"))
    batches = max(1, -(-asked.count() // SHARD_QUERIES))
    every = F.explode(F.sequence(F.lit(0), F.lit(batches - 1)))
    left = indexed.join(F.broadcast(sizes), "shard").withColumn("salt", F.pmod(F.xxhash64("id"), "salts")).withColumn("batch", every)
    right = asked.mapInPandas(route, "id long, vector array<double>, shard long, leaves array<long>")
    spread = sizes.select("shard", F.col("salts").alias("copies"))
    right = right.join(F.broadcast(spread), "shard").withColumn("batch", F.pmod(F.xxhash64("id"), F.lit(batches)).cast("int"))
    right = right.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies").cast("long") - 1)))

    def search(vectors: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        return _search(vectors, asking, k)

    keys = ["shard", "salt", "batch"]
    near = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, result)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _search(vectors: pd.DataFrame, asking: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best vectors of this group for each query, within the leaves it visits."""
    if not len(vectors) or not len(asking):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    order = np.lexsort((vectors["id"], vectors["leaf"]))
    ids, leaf = vectors["id"].to_numpy()[order], vectors["leaf"].to_numpy()[order]
    matrix = np.stack(vectors["vector"].to_numpy())[order]
    out = []
    for query_id, query, leaves in zip(asking["id"], asking["vector"], asking["leaves"]):
        bounds = zip(np.searchsorted(leaf, np.sort(leaves)), np.searchsorted(leaf, np.sort(leaves), "right"))
        rows = np.concatenate([np.arange(a, b) for a, b in bounds])
        rows = rows[ids[rows] != query_id]
        if not len(rows):
            continue
        # Row by row, so that equal vectors have equal scores.
        scores = (matrix[rows] * query).sum(axis=1)
        if len(rows) > k:
            least = np.partition(scores, len(rows) - k)[len(rows) - k]
            rows, scores = rows[scores >= least], scores[scores >= least]
        best = np.lexsort((ids[rows], -scores))[:k]
        out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[rows[best]], "score": scores[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
