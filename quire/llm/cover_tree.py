"""Hard negatives: vectors of other labels that score nearly as high as positives."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.shipping import ship_by_value
from quire.llm.vector_search import LEAF_ROWS, Node, best_matches, whole_vectors
from quire.sources.storage import materialize

ship_by_value(__name__)

#: By how much the covering radius shrinks from a level to the next.
SHRINK = 1.3


class CoverTree:
    """Covers its rows with balls whose radius shrinks level by level.

    Each row gets one more component that gives all the same norm.  Then the
    distance from a query decides the inner product, and a ball bounds it on both
    sides.  The centres of a level are rows further apart than its radius."""

    def __init__(self, points: np.ndarray) -> None:
        squares = (points * points).sum(axis=1)
        self.square = squares.max()
        self.rows = np.column_stack([points, np.sqrt(self.square - squares)])
        self.nodes: list[Node] = []
        self.centres, self.radii, self.order = [], [], []
        everything = np.arange(len(points))
        self._cover(everything, np.linalg.norm(self.rows - self.rows[0], axis=1).max())
        self.centres, self.radii, self.order = np.array(self.centres), np.array(self.radii), np.concatenate(self.order)

    def _node(self, members: np.ndarray, leaf: bool) -> int:
        start = sum(map(len, self.order)) if leaf else 0
        self.nodes.append(Node(start, start + len(members), []))
        self.centres.append(self.rows[members[0]])
        self.radii.append(np.linalg.norm(self.rows[members] - self.rows[members[0]], axis=1).max())
        if leaf:
            self.order.append(members)
        return len(self.nodes) - 1

    def _cover(self, members: np.ndarray, radius: float) -> int:
        # equal rows can't be told apart by smaller balls
        if len(members) <= LEAF_ROWS or not radius:
            return self._node(members, True)
        number = self._node(members, False)
        groups = [members]
        while len(groups) == 1 and radius > 1e-6:
            radius /= SHRINK
            groups = self._balls(members, radius)
        wide = [group for group in groups if len(group) > LEAF_ROWS // 4]
        # rows with few others around them share leaves
        loose = np.concatenate([members[:0], *[group for group in groups if len(group) <= LEAF_ROWS // 4]])
        children = [self._cover(group, radius if len(groups) > 1 else 0.0) for group in wide]
        children += [self._node(loose[start : start + LEAF_ROWS], True) for start in range(0, len(loose), LEAF_ROWS)]
        self.nodes[number].children.extend(children)
        return number

    def _balls(self, members: np.ndarray, radius: float) -> list[np.ndarray]:
        """Takes the first row as a centre with all rows within ``radius``, and again from those left."""
        groups = []
        while len(members):
            rows = self.rows[members]
            # all rows have the same norm
            near = 2 * (self.square - rows[:LEAF_ROWS] @ rows.T) <= radius * radius
            free = np.ones(len(members), bool)
            for centre, around in enumerate(near):
                if free[centre]:
                    around &= free
                    around[centre] = True
                    groups.append(members[around])
                    free &= ~around
            members = members[free]
        return groups

    def bounds(self, nodes: list[int], queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        squares = (queries * queries).sum(axis=1) + self.square
        apart = np.sqrt(np.maximum(squares - 2 * self.centres[nodes, :-1] @ queries.T, 0))
        reach = self.radii[nodes][:, None]
        slack = 1e-9 * squares + 1e-6
        return (squares - (apart + reach) ** 2) / 2 - slack, (squares - np.maximum(apart - reach, 0) ** 2) / 2 + slack


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low_percent: int = 30, high_percent: int = 90, scale: int = 256
) -> DataFrame:
    """Rows of other labels that score nearly as high as rows of the same label.

    For each row of ``vectors(vec_id, embedding, label)`` that ``anchors`` selects,
    its positives are the ``positives`` rows of its label with the highest inner
    products.  The negatives of a positive are the ``negatives`` best rows of other
    labels that score between ``low_percent`` and ``high_percent`` of what it does.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``, equal scores by ascending id.  Components count as
    ``floor(scale * x)``, so scores are whole.  Rows with a null id, label or
    vector, or with null or non-finite components, take no part; a repeated id
    counts once, with its smallest vector.  A positive that scores below zero has
    no negatives.  Other columns are ignored."""
    points = materialize(whole_vectors(vectors.where("label is not null").select("vec_id", "embedding", "label"), scale))
    chosen = points.where(anchors).withColumnRenamed("vec_id", "query_id")
    everything = F.lit(2**62)
    same = chosen.select("query_id", F.lit(0).cast("long").alias("window"), "label", F.lit(1).alias("kind"), (-everything).alias("low"), everything.alias("high"), "vector")
    found = materialize(best_matches(points, same, positives, CoverTree).drop("window", "rank"))
    # positives of equal score have the same negatives, which are searched for once
    window = found.where("score >= 0").select("query_id", F.col("score").alias("window")).distinct()
    other = chosen.join(window, "query_id").select(
        "query_id",
        "window",
        "label",
        F.lit(-1).alias("kind"),
        F.expr(f"(window * {low_percent} + 99) div 100").alias("low"),
        F.expr(f"window * {high_percent} div 100").alias("high"),
        "vector",
    )
    near = best_matches(points, other, negatives, CoverTree).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
    pairs = found.select("query_id", F.col("score").alias("window"), F.col("vec_id").alias("positive_id"))
    return pairs.join(near, ["query_id", "window"]).select(
        F.col("query_id").alias("anchor_id"), "positive_id", "rank", "negative_id", F.col("window").alias("positive_score"), "negative_score"
    )
