"""Exact search for the vectors with the highest inner products, with ball trees."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.shipping import ship_by_value
from quire.llm.vector_search import LEAF_ROWS, Node, best_matches, whole_vectors
from quire.sources.storage import materialize

ship_by_value(__name__)


class BallTree:
    """Halves its rows along the direction in which they differ most; each part
    knows the ball around its mean that holds them."""

    def __init__(self, points: np.ndarray) -> None:
        self.order = np.arange(len(points))
        self.nodes: list[Node] = []
        self.centres, self.radii = [], []
        self._divide(points, 0, len(points))
        self.centres, self.radii = np.array(self.centres), np.array(self.radii)

    def _divide(self, points: np.ndarray, start: int, end: int) -> int:
        own = points[self.order[start:end]]
        centre = own.mean(axis=0)
        apart = np.linalg.norm(own - centre, axis=1)
        number = len(self.nodes)
        self.nodes.append(Node(start, end, []))
        self.centres.append(centre)
        self.radii.append(apart.max())
        if end - start > LEAF_ROWS:
            far = own[apart.argmax()]
            other = own[np.linalg.norm(own - far, axis=1).argmax()]
            half = (end - start) // 2
            self.order[start:end] = self.order[start:end][np.argpartition(own @ (other - far), half)]
            self.nodes[number].children.extend([self._divide(points, start, start + half), self._divide(points, start + half, end)])
        return number

    def bounds(self, nodes: list[int], queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        middle = self.centres[nodes] @ queries.T
        reach = np.outer(self.radii[nodes], np.linalg.norm(queries, axis=1))
        # room for rounding
        reach += 1e-9 * (np.abs(middle) + reach) + 1e-6
        return middle - reach, middle + reach


def top_matches(vectors: DataFrame, asks: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` other rows with the highest inner products for each row of
    ``vectors(vec_id, embedding)`` that ``asks`` selects.

    Components count as ``floor(scale * x)``, so scores are whole and exact.
    Returns ``query_id, rank, vec_id, score``: fewer than ``k`` rows if there are
    fewer, equal scores by ascending id.  Null ids and vectors that are null or
    empty or hold nulls or non-finite numbers take no part; a repeated id counts
    once, with its smallest vector.  Other columns are ignored."""
    points = materialize(whole_vectors(vectors.select("vec_id", "embedding", F.lit(None).alias("label")), scale))
    everything = F.lit(2**62)
    queries = points.where(asks).select(
        F.col("vec_id").alias("query_id"), F.lit(0).cast("long").alias("window"), "label", F.lit(0).alias("kind"), (-everything).alias("low"), everything.alias("high"), "vector"
    )
    return best_matches(points, queries, k, BallTree).drop("window")
