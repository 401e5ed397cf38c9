"""Exact searches by inner product: trees over shards of vectors, descended best
first by many queries at once."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.shipping import ship_by_value
from quire.llm.places import keep_best, meet
from quire.sources.storage import materialize

ship_by_value(__name__)

#: Numbers in the vectors of one shard, rows of a leaf, and queries that descend together.
SHARD_VALUES, LEAF_ROWS, TOGETHER = 1 << 18, 128, 256
_FOUND = "query_id long, window long, vec_id long, score long"


class Node(NamedTuple):
    """A part of a tree: the rows ``start`` to ``end`` of its order, or further nodes."""

    start: int
    end: int
    children: list[int]


class Tree(Protocol):
    nodes: list[Node]
    order: np.ndarray

    def bounds(self, nodes: list[int], queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest inner product of each query (column) with any row below each node."""


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``(vec_id, label, vector)`` with each component as ``floor(scale * x)``.

    Rows without an id and vectors that are null or empty or hold nulls or
    non-finite numbers are left out.  Of rows that repeat an id, the one with the
    smallest vector and label stays."""
    numbers = F.col("embedding").cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & (F.size(numbers) > 0) & finite)
    whole = F.transform(numbers, lambda x: F.floor(x * scale).cast("double"))
    row = F.min(F.struct(whole.alias("vector"), F.col("label").cast("long").alias("label")))
    return usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(row.alias("row")).select("vec_id", "row.label", "row.vector")


def _matrix(rows: pa.StructArray) -> np.ndarray:
    return rows.field("vector").flatten().to_numpy().reshape(len(rows), -1)


def _column(rows: pa.StructArray, name: str, missing: int) -> np.ndarray:
    return rows.field(name).fill_null(missing).to_numpy()


def _search(grow: Callable[[np.ndarray], Tree], k: int) -> Callable[[pa.StructArray, Iterator[pa.StructArray]], Iterator[pa.RecordBatch]]:
    def work(held: pa.StructArray, asking: Iterator[pa.StructArray]) -> Iterator[pa.RecordBatch]:
        tree = grow(_matrix(held))
        points, ids, labels = _matrix(held)[tree.order], _column(held, "vec_id", 0)[tree.order], _column(held, "label", -1)[tree.order]
        for rows in asking:
            for start in range(0, len(rows), TOGETHER):
                some = rows.slice(start, TOGETHER)
                queries, own, kind, label = _matrix(some), _column(some, "query_id", 0), _column(some, "kind", 0), _column(some, "label", -1)
                low, high = _column(some, "low", 0).astype(float), _column(some, "high", 0)
                scores, found = np.full((k, len(some)), -np.inf), np.zeros((k, len(some)), np.int64)
                for leaf, asks in _leaves(tree, queries, low, high):
                    here = slice(leaf.start, leaf.end)
                    product = points[here] @ queries[asks].T
                    fits = (product >= low[asks]) & (product <= high[asks]) & (ids[here, None] != own[asks])
                    fits &= (kind[asks] == 0) | ((labels[here, None] == label[asks]) == (kind[asks] > 0))
                    useful = fits.any(axis=1)
                    if useful.any():
                        scores[:, asks], found[:, asks] = keep_best(
                            scores[:, asks], found[:, asks], np.where(fits, product, -np.inf)[useful], ids[here][useful]
                        )
                        # from now on, all nodes have to reach the kth score of a query
                        low[asks] = np.maximum(low[asks], scores[-1, asks])
                rank, query = np.nonzero(scores > -np.inf)
                yield pa.RecordBatch.from_arrays(
                    [some.field("query_id").take(pa.array(query)), some.field("window").take(pa.array(query)), pa.array(found[rank, query]), pa.array(scores[rank, query].astype(np.int64))],
                    names=["query_id", "window", "vec_id", "score"],
                )

    return work


def _leaves(tree: Tree, queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[Node, np.ndarray]]:
    """Leaves with the queries that may find something there, by the greatest
    inner product that any of them could have.  ``low`` may rise meanwhile."""
    asks = np.arange(len(queries))
    heap = [(0.0, 0, asks, np.full(len(asks), np.inf))]
    while heap:
        _, number, asks, most = heapq.heappop(heap)
        asks = asks[most >= low[asks]]
        node = tree.nodes[number]
        if not len(asks):
            continue
        if not node.children:
            yield node, asks
            continue
        least, most = tree.bounds(node.children, queries[asks])
        for child, lowest, highest in zip(node.children, least, most):
            open_to = (highest >= low[asks]) & (lowest <= high[asks])
            if open_to.any():
                heapq.heappush(heap, (-highest[open_to].max(), child, asks[open_to], highest[open_to]))


def best_matches(points: DataFrame, queries: DataFrame, k: int, grow: Callable[[np.ndarray], Tree]) -> DataFrame:
    """The ``k`` rows of ``points`` with the highest scores for each query:
    ``query_id, window, rank, vec_id, score``, equal scores by ascending id.

    ``queries(query_id, window, label, kind, low, high, vector)`` takes scores
    from ``low`` to ``high`` and rows of the same label (``kind`` 1), of others
    (-1) or of any (0), but never the row with its own id.  The score is the inner
    product, exact below 2**53; vectors of different lengths aren't compared.

    Points are dealt to shards of bounded size by a hash of their id.  Each query
    first visits the shard of its own id, then takes the kth score that it found
    there to all others, where ``grow`` has made a tree that skips what can't
    reach it."""
    values = points.agg(F.sum(F.size("vector"))).first()[0] or 0
    shards = 1 + values // SHARD_VALUES

    def home(key: str) -> Column:
        return F.size("vector").cast("long") * shards + F.pmod(F.xxhash64(key), F.lit(shards))

    placed = points.withColumn("place", home("vec_id"))
    near = materialize(meet(placed, queries.withColumn("place", home("query_id")), _search(grow, k), _FOUND))
    if shards > 1:
        kth = near.groupBy("query_id", "window").agg(F.min("score").alias("kth"), F.count("*").alias("found")).where(F.col("found") == k)
        first = F.size("vector").cast("long") * shards
        away = (
            queries.join(kth, ["query_id", "window"], "left")
            .withColumn("low", F.greatest("low", "kth"))
            .drop("kth", "found")
            .withColumn("place", F.explode(F.sequence(first, first + (shards - 1))))
            .where(F.col("place") != home("query_id"))
        )
        near = near.unionByName(meet(placed, away, _search(grow, k), _FOUND))
    best = Window.partitionBy("query_id", "window").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "window", "rank", "vec_id", "score")
