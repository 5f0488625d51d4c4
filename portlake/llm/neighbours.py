"""Approximate nearest neighbours with a forest of random-projection trees.

The trees' split points are fitted on a bounded sample; every vector is then sent
down every tree to its leaf.  A query searches all trees through one priority
queue, ordered by how far it lies on the wrong side of a split, until it has
visited ``LEAVES`` leaves, or in deeper trees the same share of all leaves: among
vectors of near-random directions recall depends on the share.  Queries meet the vectors of a leaf in one task,
which returns the nearest by exact distance.

All nodes on one level of a tree share a random direction, so a tree is a
few directions and one number per node, whatever the number of vectors.  Equal
vectors are indexed once; each keeps as many of its smallest ids as a result
can hold, so a vector that a third of all rows share costs no more than others.

Defined results: vectors that are null, zero, or hold a null or non-finite
number take no part, and neither does a null id; vectors of each length are searched
on their own; rows that repeat an id and vector count once; an empty table has no neighbours.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portlake.llm.text import map_batches

TREES = 16
#: Levels of a tree; more are added when leaves would hold over ``LEAF_ROWS`` vectors.
DEPTH = 6
LEAF_ROWS = 4096
#: Leaves that a query visits, over all trees; doubled for each level beyond ``DEPTH``.
LEAVES = 72
#: About so many vectors are used to fit the split points.
SAMPLE = 20_000
_FEWEST = 8
#: Queries that are compared with a leaf at a time.
_BLOCK = 128


@dataclass
class Forest:
    directions: np.ndarray      # trees x levels x dimensions
    splits: np.ndarray          # trees x inner nodes, in heap order

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        trees, depth, _ = self.directions.shape
        out = np.empty((len(vectors), trees), np.int32)
        for t in range(trees):
            places = vectors @ self.directions[t].T
            node = np.zeros(len(vectors), np.int64)
            for level in range(depth):
                node = 2 * node + 1 + (places[:, level] > self.splits[t, node])
            out[:, t] = node
        return out

    def search(self, query: np.ndarray, leaves: int) -> Iterator[tuple[int, int]]:
        """The trees and leaves nearest to a query, best first."""
        trees, depth, _ = self.directions.shape
        places = self.directions @ query
        queue = [(0.0, t, 0, 0) for t in range(trees)]
        while queue and leaves:
            wrong, t, node, level = heapq.heappop(queue)
            while level < depth:
                side = places[t, level] - self.splits[t, node]
                near = 2 * node + 1 + int(side > 0)
                other = 4 * node + 3 - near
                heapq.heappush(queue, (max(wrong, abs(side)), t, other, level + 1))
                node, level = near, level + 1
            leaves -= 1
            yield t, node


def plant(sample: np.ndarray, depth: int, trees: int = TREES, seed: int = 0) -> Forest:
    """Split every node at the median of its part of the sample.

    A node with too few sample vectors is split as its parent's vectors would be.
    """
    rng = np.random.default_rng(seed)
    directions = rng.standard_normal((trees, depth, sample.shape[1]))
    directions /= np.linalg.norm(directions, axis=2, keepdims=True)
    splits = np.zeros((trees, 2 ** depth - 1))
    for t in range(trees):
        places = sample @ directions[t].T
        members = {0: np.arange(len(sample))}
        for node in range(2 ** depth - 1):
            level = (node + 1).bit_length() - 1
            own = members.pop(node)
            splits[t, node] = np.median(places[own, level])
            right = places[own, level] > splits[t, node]
            for child, part in ((2 * node + 1, own[~right]), (2 * node + 2, own[right])):
                members[child] = part if len(part) >= _FEWEST else own
    return Forest(directions, splits)


def is_usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _stack(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def closest(data: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[np.ndarray]:
    """For each vector the rows of ``data`` that may be among its ``k`` nearest, ties included.

    One matrix product ranks all rows; the margin covers its rounding errors.
    """
    squares, own = (data ** 2).sum(axis=1), (vectors ** 2).sum(axis=1)
    margins = 1e-11 * (squares.max() + own)
    for rough, margin in zip(squares - 2 * (vectors @ data.T), margins):
        limit = np.partition(rough, k - 1)[k - 1] if k < len(rough) else np.inf
        yield np.flatnonzero(~(rough > limit + margin))


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 10, trees: int = TREES,
                       leaves: int = LEAVES) -> DataFrame:
    """The ``k`` nearest other rows of each row for which ``queries`` is true.

    ``vectors`` holds ``vec_id`` and ``embedding``.  Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``, the Euclidean distance; ties
    go to the smaller id.  ``leaves`` is the number of leaves to visit in trees
    of ``DEPTH`` levels; it grows with the trees.  Vectors of different lengths have no distance, so
    those of each length are searched on their own.
    """
    rows = vectors.select("vec_id", "embedding", queries.alias("asked")) \
        .where(F.col("vec_id").isNotNull() & is_usable(F.col("embedding"))).dropDuplicates(["vec_id", "embedding"])
    found = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    for length, count in rows.groupBy(F.size("embedding").alias("n")).count().orderBy("n").collect():
        found = found.unionByName(_nearest(rows.where(F.size("embedding") == length), length, count, k, trees, leaves))
    return found


def _nearest(rows: DataFrame, length: int, count: int, k: int, trees: int, leaves: int) -> DataFrame:
    """The same for ``count`` vectors of one length."""
    # a point is a distinct vector, named after its smallest id
    by_vector = Window.partitionBy("embedding").orderBy("vec_id")
    members = rows.select("vec_id", "embedding", F.first("vec_id").over(by_vector).alias("point"),
                          F.row_number().over(by_vector).alias("n")).where(F.col("n") <= k + 1)
    points = members.where("n = 1").select("point", "embedding")
    asked = rows.where("asked").select(F.col("vec_id").alias("query_id"), "embedding") \
        .join(points, "embedding").select("query_id", F.col("point").alias("query"), "embedding")

    share = min(1.0, SAMPLE / count)
    sample = points.where(F.pmod(F.xxhash64("point"), F.lit(1_000_000)) <= int(share * 1e6)).select("embedding")
    depth = max(DEPTH, math.ceil(math.log2(count / LEAF_ROWS)))
    leaves <<= depth - DEPTH
    found = sample.toArrow()["embedding"]
    forest = plant(_stack(found) if len(found) else np.zeros((1, length)), depth, trees)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = forest.leaves(_stack(batch.column("embedding")))
                for t in range(trees):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(batch.num_rows, t, np.int32)), pa.array(leaf[:, t]), *batch.columns],
                        ["tree", "leaf", "point", "embedding"])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, query in enumerate(_stack(batch.column("embedding")) if batch.num_rows else []):
                t, leaf = zip(*forest.search(query, leaves))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(t, pa.int32()), pa.array(leaf, pa.int32()),
                     *[pa.array([c[i].as_py()] * len(t), c.type) for c in batch.columns]],
                    ["tree", "leaf", "query", "embedding"])

    def rerank(indexed: pa.Table, probes: pa.Table) -> pa.Table:
        found = []
        if indexed.num_rows and probes.num_rows:
            data, ids = _stack(indexed["embedding"]), indexed["point"].to_numpy()
            queries, vectors = probes["query"].to_numpy(), _stack(probes["embedding"])
            for at in range(0, len(queries), _BLOCK):
                block = vectors[at:at + _BLOCK]
                for query, vector, near in zip(queries[at:at + _BLOCK], block, closest(data, block, k + 1)):
                    distance = np.sqrt(((data[near] - vector) ** 2).sum(axis=1))
                    best = np.lexsort((ids[near], distance))[:k + 1]
                    found.append((np.full(len(best), query), ids[near][best], distance[best]))
        query, point, distance = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0)] * 3
        return pa.table({"query": pa.array(query, pa.int64()), "point": pa.array(point, pa.int64()),
                         "score": pa.array(distance, pa.float64())})

    kind = rows.schema["embedding"].dataType.simpleString()
    indexed = map_batches(points, index, f"tree int, leaf int, point long, embedding {kind}")
    probes = map_batches(asked.select("query", "embedding").dropDuplicates(["query"]), probe,
                         f"tree int, leaf int, query long, embedding {kind}")
    hits = indexed.groupBy("tree", "leaf").cogroup(probes.groupBy("tree", "leaf")) \
        .applyInArrow(rerank, "query long, point long, score double").dropDuplicates(["query", "point"])
    best = hits.join(members.select("point", "vec_id"), "point")
    nearest = Window.partitionBy("query").orderBy("score", "vec_id")
    best = best.withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= k + 1)
    own = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return asked.select("query_id", "query").join(best, "query").where("vec_id != query_id") \
        .withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
