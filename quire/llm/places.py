"""Rows that meet other rows at a numbered place, one side held and one side streamed."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.shipping import ship_by_value

ship_by_value(__name__)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.StructArray]]:
    """``(place, asks, rows)`` for neighbouring rows of one place and side."""
    for batch in batches:
        places, asks = batch.column(0).to_numpy(), batch.column(2).is_valid().to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((places[1:] != places[:-1]) | (asks[1:] != asks[:-1])) + 1
        for start, end in pairwise([0, *cuts.tolist(), len(places)]):
            if end > start:
                yield int(places[start]), bool(asks[start]), batch.column(2 if asks[start] else 1).slice(start, end - start)


def meet(
    held: DataFrame, asking: DataFrame, work: Callable[[pa.StructArray, Iterator[pa.StructArray]], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """What ``work`` yields for each ``place`` that has rows of both tables.

    It gets all rows of ``held`` at the place, which have to fit in memory, and
    an iterator over those of ``asking``, however many there are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, parts in groupby(_runs(batches), key=lambda part: part[0]):
            own, first = [], None
            for _, asks, rows in parts:
                if asks:
                    first = rows
                    break
                own.append(rows)
            if own and first is not None:
                yield from work(pa.concat_arrays(own), chain([first], (rows for _, _, rows in parts)))

    sides = [table.select("place", F.struct(*[c for c in table.columns if c != "place"]).alias("row")) for table in (held, asking)]
    kinds = [side.schema["row"].dataType for side in sides]
    rows = sides[0].select("place", F.col("row").alias("held"), F.lit(None).cast(kinds[1]).alias("asks")).unionByName(
        sides[1].select("place", F.lit(None).cast(kinds[0]).alias("held"), F.col("row").alias("asks"))
    )
    return rows.repartition("place").sortWithinPartitions("place", F.col("asks").isNotNull()).mapInArrow(run, schema)


def keep_best(scores: np.ndarray, ids: np.ndarray, more_scores: np.ndarray, more_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best rows of each column of ``scores`` and ``more_scores``, as many as
    ``scores`` has: highest first, equal ones by ascending id."""
    ids_there = np.broadcast_to(more_ids[:, None], more_scores.shape)
    both, names = np.vstack([scores, more_scores]), np.vstack([ids, ids_there])
    order = np.lexsort((names, -both), axis=0)[: len(scores)]
    return np.take_along_axis(both, order, 0), np.take_along_axis(names, order, 0)
