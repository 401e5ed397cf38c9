"""Connected components of an edge table, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.sources.storage import materialize


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("other")).unionByName(
        edges.select(F.col("lo").alias("node"), F.col("hi").alias("other"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Every node hands the smallest node of its neighbourhood to its larger neighbours."""
    both = _both_ways(edges)
    least = both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
    return (
        both.join(least, "node")
        .where(F.col("other") > F.col("node"))
        .select(F.col("other").alias("hi"), F.col("low").alias("lo"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node links its smaller neighbours, and itself, to the smallest of them."""
    least = edges.groupBy("hi").agg(F.min("lo").alias("low"))
    moved = edges.join(least, "hi").where(F.col("lo") > F.col("low")).select(F.col("lo").alias("hi"), F.col("low").alias("lo"))
    return moved.unionByName(least.select("hi", F.col("low").alias("lo"))).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``, where ``root`` is the
    smallest node reachable from it.

    Alternates large-star and small-star steps until every component is a star
    around its smallest node, which takes a number of steps that grows with the
    logarithm of the component size.  A step moves each edge once, and a
    neighbourhood is only ever reduced to its minimum, so a node of very high
    degree is never gathered in one task.  Null ends and loops are ignored; an
    empty edge table gives an empty result.
    """
    current = materialize(
        edges.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    )
    state = _state(current)
    while state[0]:
        following = materialize(_small_star(_large_star(current)))
        reached = _state(following)
        current = following
        if reached == state:
            break
        state = reached
    roots = current.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct()
    return current.select(F.col("hi").alias("node"), F.col("lo").alias("root")).unionByName(roots)
