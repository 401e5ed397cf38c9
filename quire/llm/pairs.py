"""Exact confirmation of candidate pairs without moving a payload per pair."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.shipping import ship_by_value
from quire.sources.storage import materialize

ship_by_value(__name__)

#: Ids of either end that meet in one place.
MEETING_SIZE = 256


def _meetings(pairs: DataFrame) -> DataFrame:
    """``pairs`` with the number of the ``place`` where each is compared; ``a`` is
    now the end with fewer pairs.

    A pair meets at the best-connected neighbour of that end, so the pairs of a
    group meet in one place and share their payloads.  Large places are split by
    both ends, like a chessboard: where many ids are each paired with the same
    many others, a payload goes to a row or column of squares, not to each pair."""
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    degree = both.groupBy("b").agg(F.count("*").alias("degree"))
    # both are read again below, so stored
    known = materialize(both.join(degree, "b"))
    best = known.groupBy("a").agg(F.max(F.struct("degree", "b")).alias("around"), F.count("*").alias("own"))
    settled = materialize(best.select("a", "own", "around.degree", F.col("around.b").alias("spot")))
    lesser = settled.where(F.struct("own", "a") < F.struct("degree", "spot")).drop("degree")
    sizes = lesser.groupBy("spot").agg(F.count("*").alias("members"), F.max("own").alias("reach"))
    ends = known.join(lesser.join(sizes, "spot"), "a")

    def square(end: str, ids: str) -> Column:
        return F.pmod(F.xxhash64(end), F.lit(1) + F.floor(F.col(ids) / MEETING_SIZE))

    place = F.xxhash64("spot", square("a", "members"), square("b", "reach"))
    return ends.where(F.struct("own", "a") < F.struct("degree", "b")).select("a", "b", place.alias("place"))


def confirm_pairs(pairs: DataFrame, payloads: DataFrame, linked: Callable[[list, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """The rows of ``pairs(a, b)`` for which ``linked`` holds.

    ``pairs`` holds distinct binary ids and ``payloads(id, payload)`` one row
    for each of them.  ``linked`` gets the payloads of a meeting place and the
    positions of both ends of its pairs, and returns a boolean for each pair.
    """
    meet = materialize(_meetings(pairs))
    needed = meet.select("place", F.explode(F.array("a", "b")).alias("id")).distinct()
    nothing = F.lit(None)
    payload_type = payloads.schema["payload"].dataType
    rows = (
        needed.join(payloads, "id")
        .select("place", F.col("id").alias("a"), nothing.cast("binary").alias("b"), "payload")
        .unionByName(meet.select("place", "a", "b", nothing.cast(payload_type).alias("payload")))
        .repartition("place")
        .sortWithinPartitions("place", F.col("b").isNotNull())
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, index, held, ends = None, {}, [], []

        def settle() -> pa.RecordBatch | None:
            known = [(a, b) for a, b in ends if a in index and b in index]
            if not known:
                return None
            left = np.array([index[a] for a, _ in known])
            right = np.array([index[b] for _, b in known])
            kept = [pair for pair, ok in zip(known, linked(held, left, right)) if ok]
            if not kept:
                return None
            return pa.RecordBatch.from_arrays([pa.array([p[k] for p in kept], pa.binary()) for k in (0, 1)], names=["a", "b"])

        for batch in batches:
            payload = batch.column(3)
            keys = zip(*(batch.column(k).to_pylist() for k in range(3)))
            for row, (spot, a, b) in enumerate(keys):
                if spot != place:
                    if (found := settle()) is not None:
                        yield found
                    place, index, held, ends = spot, {}, [], []
                if b is None:
                    index[a] = len(held)
                    held.append(payload[row].as_py())
                else:
                    ends.append((a, b))
        if (found := settle()) is not None:
            yield found

    return rows.mapInArrow(compare, "a binary, b binary")
