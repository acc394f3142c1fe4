"""Exact search for the highest inner products with dual cover trees.

Queries and vectors are dealt into blocks, and every query block meets every
vector block in one task. There each side is indexed by a cover tree: a node
covers its points by a radius around a centre, and its children cover them by
half of it. A pair of nodes is skipped when the highest product that their
centres and radii allow is below the worst kth score in the query node.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 65_536  # vectors that one task holds at most, on average
LEAST_BLOCKS = 48  # keeps small inputs spread over the cluster
QUERY_ROWS = 8192
LEAF = 128
EXACT = 2.0 ** 53  # integers up to here are exact in double precision


class CoverNode:
    """Points within ``radius`` of ``centre``, by index; ``children`` is empty in leaves."""

    __slots__ = ("centre", "children", "length", "points", "radius", "worst")

    def __init__(self, points: np.ndarray, index: np.ndarray):
        self.points, self.children, self.worst = index, [], -np.inf
        self.centre = points[index[0]]
        self.length = float(np.sqrt(self.centre @ self.centre))
        distance = np.sqrt(((points[index] - self.centre) ** 2).sum(axis=1))
        self.radius = float(distance.max())
        if len(index) <= LEAF or self.radius == 0:
            return
        rest, far = index, distance
        small: list[np.ndarray] = []
        while len(rest):
            near = far <= self.radius / 2
            if near.sum() > LEAF // 8:
                self.children.append(CoverNode(points, rest[near]))
            else:  # too few for a node of their own
                small.append(rest[near])
            rest = rest[~near]
            if len(rest):
                far = np.sqrt(((points[rest] - points[rest[0]]) ** 2).sum(axis=1))
        if small:
            left = np.concatenate(small)
            self.children += [CoverNode(points, left[i:i + LEAF]) for i in range(0, len(left), LEAF)]


def _highest(a: CoverNode, b: CoverNode) -> float:
    """No product of a point of ``a`` with one of ``b`` is higher."""
    bound = a.centre @ b.centre + a.radius * b.length + b.radius * a.length + a.radius * b.radius
    return bound + 1e-9 * (abs(bound) + (a.length + a.radius) * (b.length + b.radius))


class DualTreeSearch:
    """The ``k`` highest products of each query, ties to the smaller id, leaving out its own id."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.query_ids, self.queries, self.ids, self.vectors = query_ids, queries, ids, vectors
        floats = queries.astype(np.float64), vectors.astype(np.float64)
        largest = np.prod([np.sqrt((x ** 2).sum(axis=1)).max() for x in floats])
        self.exact = floats if largest < EXACT else tuple(x.astype(object) for x in (queries, vectors))
        self.scores = np.full((len(queries), k), -np.inf, self.exact[0].dtype)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        # Children are visited best first, so good scores come early and prune the rest.
        self._search(CoverNode(floats[0], np.arange(len(queries))), CoverNode(floats[1], np.arange(len(vectors))))

    def _search(self, q: CoverNode, r: CoverNode) -> None:
        if _highest(q, r) < q.worst:
            return
        if r.children and (not q.children or r.radius >= q.radius):
            for child in sorted(r.children, key=lambda c: -_highest(q, c)):
                self._search(q, child)
        elif q.children:
            for child in q.children:
                self._search(child, r)
            q.worst = min(c.worst for c in q.children)
        else:
            self._compare(q, r.points)

    def _compare(self, q: CoverNode, points: np.ndarray) -> None:
        own = q.points
        scores = self.exact[0][own] @ self.exact[1][points].T
        scores[self.query_ids[own][:, None] == self.ids[points][None, :]] = -np.inf
        useful = (scores >= self.scores[own, -1:]).any(axis=0)
        scores = np.concatenate([self.scores[own], scores[:, useful]], axis=1)
        ids = np.concatenate([self.found[own], np.broadcast_to(self.ids[points[useful]], (len(own), int(useful.sum())))], axis=1)
        best = np.lexsort((ids, -scores), axis=1)[:, :self.scores.shape[1]]
        self.scores[own], self.found[own] = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)
        q.worst = self.scores[own, -1].min()


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows, short ones filled up with zeros."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _search_block(k: int):
    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        rows = [np.zeros(0, np.int64)] * 3
        if len(queries) and len(vectors):
            sides = queries["vector"], vectors["vector"]
            width = max(1, *(int(pc.max(pc.list_value_length(s)).as_py()) for s in sides))
            query_ids, ids = (t["id"].to_numpy() for t in (queries, vectors))
            done = DualTreeSearch(query_ids, _matrix(sides[0], width), ids, _matrix(sides[1], width), k)
            at = np.nonzero(done.scores != -np.inf)
            limits = np.iinfo(np.int64)
            scores = [min(max(int(s), limits.min), limits.max) for s in done.scores[at]]
            rows = [query_ids[at[0]], done.found[at], np.array(scores, np.int64)]
        return pa.table(dict(zip(("query_id", "id", "score"), map(pa.array, rows))))

    return search


def highest_products(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors of highest inner product with each query: ``query_id``, ``rank``, ``id``, ``score``.

    Both tables hold a long ``id`` and a ``vector`` of longs. A vector with the
    query's own id is left out; ties go to the smaller id; a query with fewer
    partners gets them all. Short vectors count as filled up with zeros. Rows
    with a NULL id or vector take no part, and of several with one id the
    smallest vector counts. Scores outside the range of a long are cut to it.
    """
    queries, vectors = (t.where(F.col("id").isNotNull() & F.col("vector").isNotNull())
                        .groupBy("id").agg(F.min("vector").alias("vector")) for t in (queries, vectors))
    blocks = max(LEAST_BLOCKS, -(-vectors.count() // BLOCK_ROWS))
    query_blocks = max(1, -(-queries.count() // QUERY_ROWS))

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return rows.withColumns({own: F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int"),
                                 other: F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))})

    left = dealt(queries, "query_block", query_blocks, "block", blocks).groupBy("query_block", "block")
    right = dealt(vectors, "block", blocks, "query_block", query_blocks).groupBy("query_block", "block")
    found = left.cogroup(right).applyInArrow(_search_block(k), "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def scaled(vector: Column, factor: int) -> Column:
    """``floor(factor * x)`` of every component; NULL if one is NULL or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * factor)))
