"""Near-duplicate vectors by cosine, found with a pigeonhole join of subspaces."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.shipping import ship_by_value
from quire.llm.graph import connected_components
from quire.llm.pairs import confirm_pairs
from quire.sources.storage import materialize

ship_by_value(__name__)

#: Blocks of coordinates, and cell width in radii (at least 2, so that a radius touches two cells at most).
BLOCKS, CELL = 8, 4.0
#: Vectors that a cell should hold, which sets how many coordinates the cells divide.
CELL_ROWS = 4096
_CHUNK = 1024


def _rotation(size: int) -> np.ndarray:
    """A fixed random rotation, which spreads differences evenly over the blocks."""
    q, r = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def _matrix(vectors: list) -> np.ndarray:
    return np.array(vectors, np.float64)


def _vector_classes(vectors: DataFrame) -> DataFrame:
    """``(vec_id, id)`` with a binary ``id`` per distinct label and vector; null
    for vectors that can't be linked."""

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = []
            for vector, label in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                usable = vector and label is not None and None not in vector
                numbers = np.array(vector if usable else [0.0], np.float64) + 0.0
                usable = np.isfinite(numbers).all() and numbers.any()
                ids.append(xxhash.xxh3_128_digest(label.encode() + b"\0" + numbers.tobytes()) if usable else None)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())], names=["vec_id", "vector", "label", "id"])

    return vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), F.col("label").cast("string").alias("label")
    ).mapInArrow(identify, "vec_id long, vector array<double>, label string, id binary")


def _blocks(classes: DataFrame, min_cosine: float) -> DataFrame:
    """A row for each block of each vector, and one more for each further cell
    that its search radius touches: ``(cell, probe, id, block)``.

    Unit vectors at a cosine of ``min_cosine`` or more are at most ``2 - 2 *
    min_cosine`` apart, squared, so in at least one block they are within that
    block's share of it."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(1).to_pylist()
            salts = [xxhash.xxh3_64_intdigest(f"{label}\0{len(v)}") for v, label in zip(vectors, batch.column(2).to_pylist())]
            depth = np.array([0 if n <= CELL_ROWS else int(np.ceil(np.log2(n / CELL_ROWS))) for n in batch.column(3).to_pylist()])
            sizes = np.array([len(v) for v in vectors])
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                unit = _matrix([vectors[k] for k in rows])
                unit /= np.abs(unit).max(axis=1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                turned = unit @ _rotation(int(size))
                for number, columns in enumerate(np.array_split(np.arange(size), min(BLOCKS, size))):
                    radius = _radius(min_cosine, len(columns), int(size))
                    yield from _cells(turned[:, columns], batch.column(0).take(pa.array(rows)), np.array([salts[k] for k in rows], np.uint64), depth[rows], number, radius)

    return classes.select("id", "vector", "label", "peers").mapInArrow(cut, "cell long, probe boolean, id binary, radius double, block array<double>")


def _radius(min_cosine: float, width: int, size: int) -> float:
    """Root of the share of the squared distance that ``width`` of ``size``
    coordinates may take, with room for rounding."""
    return float(np.sqrt((2 - 2 * min_cosine) * width / size)) * (1 + 1e-9) + 1e-9


def _cells(block: np.ndarray, ids: pa.Array, salts: np.ndarray, depth: np.ndarray, number: int, radius: float) -> Iterator[pa.RecordBatch]:
    width = CELL * radius
    axes = min(int(depth.max(initial=0)), block.shape[1])
    home = np.floor(block[:, :axes] / width).astype(np.int64)
    low, high = (np.floor((block[:, :axes] + side * radius) / width).astype(np.int64) for side in (-1, 1))
    used = np.arange(axes)[None, :] < depth[:, None]

    def rows(cell: np.ndarray, chosen: np.ndarray, probe: bool) -> pa.RecordBatch:
        key = salts + np.uint64(number)
        for axis in range(axes):
            mixed = (key ^ cell[:, axis].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            # a key depends on the axes of its own label only, whatever else is in the batch
            key = np.where(used[:, axis], mixed ^ (mixed >> np.uint64(29)), key)
        at = pa.array(chosen)
        return pa.RecordBatch.from_arrays(
            [pa.array(key[chosen].view(np.int64)), pa.array(np.full(len(chosen), probe)), ids.take(at), pa.array(np.full(len(chosen), radius)), pa.array(list(block[chosen]), pa.list_(pa.float64()))],
            names=["cell", "probe", "id", "radius", "block"],
        )

    yield rows(home, np.arange(len(block)), False)
    for choice in range(1 << axes):
        upper = (choice >> np.arange(axes)) & 1 == 1
        # the upper cell of an axis counts only where it is another one
        valid = ~(upper & (~used | (low == high))).any(axis=1)
        cell = np.where(upper, high, low)
        elsewhere = valid & (used & (cell != home)).any(axis=1)
        if elsewhere.any():
            yield rows(cell, np.flatnonzero(elsewhere), True)


def _join_cells(blocks: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` that are within the radius in some block; the same pair
    may come from several."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, homes, probes, radius = None, [], [], 0.0

        def pairs() -> Iterator[pa.RecordBatch]:
            if not homes or len(homes) + len(probes) < 2:
                return
            ids = np.array([key for key, _ in homes], object)
            points = _matrix([point for _, point in homes])
            norms = (points * points).sum(axis=1)
            for others, own in ((homes, True), (probes, False)):
                for start in range(0, len(others), _CHUNK):
                    some = others[start : start + _CHUNK]
                    for first in range(0, len(homes), _CHUNK):
                        these = points[first : first + _CHUNK]
                        here = _matrix([point for _, point in some])
                        apart = (here * here).sum(axis=1)[:, None] + norms[None, first : first + _CHUNK] - 2 * here @ these.T
                        left, right = np.nonzero(apart <= radius * radius + 1e-12)
                        a = np.array([key for key, _ in some], object)[left]
                        b = ids[first : first + _CHUNK][right]
                        # both members of a pair search, so one direction is enough
                        once = a < b
                        if once.any():
                            yield pa.RecordBatch.from_arrays([pa.array(a[once], pa.binary()), pa.array(b[once], pa.binary())], names=["a", "b"])

        for batch in batches:
            for cell, probe, key, reach, point in zip(*(c.to_pylist() for c in batch.columns)):
                if cell != current:
                    yield from pairs()
                    current, homes, probes, radius = cell, [], [], reach
                (probes if probe else homes).append((key, point))
        yield from pairs()

    return blocks.repartition("cell").sortWithinPartitions("cell").mapInArrow(meet, "a binary, b binary")


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.98) -> DataFrame:
    """Links between vectors of equal label at a cosine of ``min_cosine`` or more.

    Unit vectors are rotated and split into blocks of coordinates.  Near ones
    are near in at least one block, by its share of the allowed squared
    distance; each block is joined by that range, over cells that divide more
    coordinates the more vectors have the label, and every candidate is
    confirmed on the whole vectors in double precision.

    Returns one row per row of ``vectors(vec_id, embedding, label)``: ``vec_id``,
    ``n_links`` (other rows linked directly), ``component_id`` (smallest id
    reachable) and ``kept`` (whether that is its own).  Equal vectors are
    searched for as one and count as linked.  Vectors that are null, empty or
    zero, hold nulls or non-finite numbers or have no label stay alone, and
    vectors of different lengths never link.  Other columns are ignored.
    """
    rows = materialize(_vector_classes(vectors))
    grouped = rows.where("id is not null").groupBy("id").agg(
        F.first("vector").alias("vector"), F.first("label").alias("label"), F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    classes = materialize(grouped)
    peers = classes.groupBy("label").agg(F.count("*").alias("peers"))
    candidates = materialize(_join_cells(_blocks(classes.join(peers, "label"), min_cosine)).distinct())

    def close(held: list, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        out = np.zeros(len(left), bool)
        points = _matrix(held)
        points /= np.abs(points).max(axis=1, keepdims=True)
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        for start in range(0, len(left), _CHUNK):
            some = slice(start, start + _CHUNK)
            out[some] = np.einsum("ij,ij->i", points[left[some]], points[right[some]]) >= min_cosine
        return out

    links = materialize(confirm_pairs(candidates, classes.select("id", F.col("vector").alias("payload")), close))
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    others = both.join(classes.select(F.col("id").alias("b"), "copies"), "b").groupBy(F.col("a").alias("id")).agg(F.sum("copies").alias("linked"))
    groups = classes.select("id", "first_id", "copies").join(connected_components(links).withColumnRenamed("node", "id"), "id", "left")
    lowest = groups.where("root is not null").groupBy("root").agg(F.min("first_id").alias("lowest"))
    known = groups.join(lowest, "root", "left").join(others, "id", "left").select(
        "id", F.coalesce("lowest", "first_id").alias("component"), (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("links")
    )
    # rows without an id look up their own vec_id, so that they don't meet in one task
    return (
        rows.select("vec_id", F.coalesce("id", F.encode(F.col("vec_id").cast("string"), "utf-8")).alias("id"))
        .join(known, "id", "left")
        .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
