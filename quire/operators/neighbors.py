"""Exact k-nearest neighbours by cosine similarity, for every item.

Items are unit-normalized sparse vectors (at most ``num_features`` entries
each).  Both sides are cut into a few blocks, and every (left block, right
block) pair is one ``applyInPandas`` group.  Each item travels once to every
block of the other side, so what is shuffled grows with the number of items and
not with its square: the number of blocks stays the same until they would hold
more than ``block_size`` items.  A group densifies and multiplies small parts of
its blocks in turn and keeps only each left item's ``k`` best right items; the
final ranking merges ``k`` candidates per block per item.  The comparisons are
quadratic in the number of items by nature; they are spread over all groups.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.shipping import ship_by_value

ship_by_value(__name__)


def unit_vectors(weights: DataFrame, items: DataFrame, key: str = "file_name") -> DataFrame:
    """``key, idx, val``: each item's weights divided by its norm, as sparse
    arrays; items of ``items`` without weights get empty arrays."""
    norms = weights.groupBy(key).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    unit = weights.join(norms, key).filter(F.col("norm") > 0).select(
        key, "bucket", (F.col("weight") / F.col("norm")).alias("u")
    )
    packed = unit.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("bucket", "u"))).alias("e"))
    return items.select(key).distinct().join(packed, key, "left").select(
        F.col(key).alias("key"),
        F.coalesce(F.col("e.bucket"), F.array().cast("array<int>")).alias("idx"),
        F.coalesce(F.col("e.u"), F.array().cast("array<double>")).alias("val"),
    )


def _dense(rows: pd.DataFrame, width: int, weights: np.ndarray | None = None) -> np.ndarray:
    """``rows`` as a matrix; counts become unit vectors by ``weights``."""
    m = np.zeros((len(rows), width))
    for i, (idx, val) in enumerate(zip(rows["idx"], rows["val"])):
        if len(idx):
            m[i, np.asarray(idx, dtype=np.int64)] = np.asarray(val, dtype=np.float64)
    if weights is None:
        return m
    m *= weights
    norms = np.linalg.norm(m, axis=1, keepdims=True)
    return np.divide(m, norms, out=m, where=norms > 0)


# Blocks of one side, as long as none gets too large.
BLOCKS = 8

# Most items of a block.
BLOCK_SIZE = 32768

# Fewer items than this are not worth another block.
LEAST_ITEMS = 256

# Items of each side that are multiplied at once.
PART = 1024

# Partitions per group, so that groups seldom share a task.
TASKS_PER_GROUP = 4


def block_count(items: int, block_size: int) -> int:
    """How many blocks ``items`` are cut into."""
    return max(1, min(BLOCKS, -(-items // LEAST_ITEMS)), -(-items // block_size))


def _short(width: int):
    """``idx`` in the smallest type that holds every component's number."""
    return F.col("idx").cast("array<smallint>" if width <= 1 << 15 else "array<int>").alias("idx")


def _parts(rows: np.ndarray) -> list[np.ndarray]:
    return [rows[i : i + PART] for i in range(0, len(rows), PART)]


def _top_k(sims: np.ndarray, raw: np.ndarray, left: np.ndarray, right: np.ndarray, k: int) -> np.ndarray:
    """Left row, right row, rounded and full similarity of the ``k`` best columns
    of every row of ``sims``, the first of equal ones; ``left`` and ``right`` number its rows and columns."""
    take = min(k, sims.shape[1])
    order = np.argsort(-sims, axis=1, kind="stable")[:, :take]
    best = np.take_along_axis(sims, order, axis=1)
    keep = np.isfinite(best)
    full = np.take_along_axis(raw, order, axis=1)
    return np.stack([np.repeat(left, take).reshape(-1, take)[keep], right[order[keep]], best[keep], full[keep]])


def _merged(found: list[np.ndarray], left: pd.DataFrame, right: pd.DataFrame, k: int, round_output: bool) -> pd.DataFrame:
    """The ``k`` best of all that was ``found`` for each left row; ``right`` is sorted by key."""
    if not found:
        return pd.DataFrame({"key": [], "neighbor": [], "similarity": []})
    lrow, rrow, sims, full = np.concatenate(found, axis=1)
    order = np.lexsort((rrow, -sims, lrow))
    place = np.arange(len(order)) - np.searchsorted(lrow[order], lrow[order])
    order = order[place < k]
    values = sims if round_output else full
    return pd.DataFrame(
        {
            "key": left["key"].to_numpy()[lrow[order].astype(np.int64)],
            "neighbor": right["key"].to_numpy()[rrow[order].astype(np.int64)],
            "similarity": np.clip(values[order], 0.0, 1.0),
        }
    )


def _to_compare(left: pd.DataFrame, right: pd.DataFrame):
    """Row numbers of both sides that are compared: all, or those of each group
    with the left rows that name it in ``groups``."""
    if right["group"].isna().all():
        yield np.arange(len(left)), np.arange(len(right))
        return
    named = left["groups"].map(len).to_numpy()
    rows, groups = np.repeat(np.arange(len(left)), named), np.concatenate(left["groups"].to_numpy())
    for group, members in right.reset_index(drop=True).groupby("group").indices.items():
        yield rows[groups == group], members


def _block_scorer(k: int, width: int, exclude_same_key: bool, round_output: bool, weights: np.ndarray | None):
    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        left = pdf[pdf["side"] == 0]
        # sorted, so that the first of equal columns has the smallest key
        right = pdf[pdf["side"] == 1].sort_values("key", kind="stable")
        found = []
        if left.empty or right.empty:
            return _merged(found, left, right, k, round_output)
        lkeys, rkeys = left["key"].to_numpy(), right["key"].to_numpy()
        for lrows, rrows in _to_compare(left, right):
            for r in _parts(rrows):
                columns = _dense(right.iloc[r], width, weights).T
                for l in _parts(lrows):
                    raw = _dense(left.iloc[l], width, weights) @ columns
                    sims = np.round(raw, 6)
                    if exclude_same_key:
                        sims[lkeys[l][:, None] == rkeys[r][None, :]] = -np.inf
                    found.append(_top_k(sims, raw, l, r, k))
        return _merged(found, left, right, k, round_output)

    return score


def _ranked(scored: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("key").orderBy(F.desc(F.round("similarity", 6)), F.col("neighbor"))
    ranked = scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("key", F.col("rank").cast("int").alias("rank"), "neighbor", "similarity")


def top_k_neighbors(
    left: DataFrame,
    right: DataFrame,
    k: int,
    width: int,
    exclude_same_key: bool = True,
    block_size: int = BLOCK_SIZE,
    grouped: bool = False,
    round_output: bool = True,
    weights: np.ndarray | None = None,
) -> DataFrame:
    """``key, rank, neighbor, similarity``: each left item's ``k`` right items
    with the highest cosine (ranked on values rounded to 6 decimals), ties by
    neighbor.

    ``left`` and ``right`` are unit vectors from :func:`unit_vectors` or, with
    ``weights`` for each of the ``width`` components, vectors of counts, which take
    less room on their way and are weighted where they are compared.  When
    ``grouped``, a left item is only compared with right items whose ``group``
    is among its ``groups``.  Blocks don't follow the groups, so an item is copied
    no more often for being compared with many, and a large group is shared."""
    lb, rb = block_count(left.count(), block_size), block_count(right.count(), block_size)
    groups, group = (F.col("groups"), F.col("group")) if grouped else (F.lit(None), F.lit(None))
    lrows = left.select(
        "key", _short(width), "val", F.lit(0).alias("side"), groups.cast("array<int>").alias("groups"), F.lit(None).cast("int").alias("group"),
        F.pmod(F.xxhash64("key"), F.lit(lb)).cast("int").alias("lblock"),
        F.explode(F.sequence(F.lit(0), F.lit(rb - 1))).alias("rblock"),
    )
    rrows = right.select(
        "key", _short(width), "val", F.lit(1).alias("side"), F.lit(None).cast("array<int>").alias("groups"), group.cast("int").alias("group"),
        F.explode(F.sequence(F.lit(0), F.lit(lb - 1))).alias("lblock"),
        F.pmod(F.xxhash64("key"), F.lit(rb)).cast("int").alias("rblock"),
    )
    blocks = lrows.unionByName(rrows).repartition(TASKS_PER_GROUP * lb * rb, "lblock", "rblock")
    scored = blocks.groupBy("lblock", "rblock").applyInPandas(
        _block_scorer(k, width, exclude_same_key, round_output, weights), "key string, neighbor string, similarity double"
    )
    return _ranked(scored, k)


def nearest_centroids(vectors: DataFrame, centers: np.ndarray, n_probe: int) -> DataFrame:
    """``key, idx, val, groups``: each item with its ``n_probe`` nearest
    centroids by cosine.  ``centers`` (clusters x features) travels
    with the task code; its size is set by the number of clusters."""
    norms = np.linalg.norm(centers, axis=1, keepdims=True)
    unit = centers / np.where(norms == 0, 1.0, norms)
    width = unit.shape[1]
    probe = min(n_probe, unit.shape[0])

    def assign(batches):
        for pdf in batches:
            for rows in _parts(np.arange(len(pdf))):
                out = pdf.iloc[rows].reset_index(drop=True)
                scores = _dense(out, width) @ unit.T
                out["groups"] = list(np.argsort(-scores, axis=1, kind="stable")[:, :probe].astype("int32"))
                yield out

    return vectors.mapInPandas(assign, "key string, idx array<int>, val array<double>, groups array<int>")


def _pair_scorer(k: int, width: int, weights: np.ndarray | None):
    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        lo, hi = int(pdf["lo"].iloc[0]), int(pdf["hi"].iloc[0])
        low = pdf[pdf["blk"] == lo].sort_values("key", kind="stable")
        high = low if lo == hi else pdf[pdf["blk"] == hi].sort_values("key", kind="stable")
        forth, back = [], []
        for i, l in enumerate(_parts(np.arange(len(low)))):
            rows = _dense(low.iloc[l], width, weights)
            for j, h in enumerate(_parts(np.arange(len(high)))):
                if lo == hi and j < i:
                    continue
                raw = rows @ _dense(high.iloc[h], width, weights).T
                sims = np.round(raw, 6)
                if lo == hi and i == j:
                    np.fill_diagonal(sims, -np.inf)
                    forth.append(_top_k(sims, raw, l, h, k))
                    continue
                # One product serves both directions.
                forth.append(_top_k(sims, raw, l, h, k))
                (forth if lo == hi else back).append(_top_k(sims.T, raw.T, h, l, k))
        return pd.concat([_merged(forth, low, high, k, True), _merged(back, high, low, k, True)], ignore_index=True)

    return score


def top_k_within(
    items: DataFrame, k: int, width: int, block_size: int = BLOCK_SIZE, weights: np.ndarray | None = None
) -> DataFrame:
    """``key, rank, neighbor, similarity``: each item's ``k`` most similar
    other items of the same set (keys unique), ties by neighbor.  ``weights`` as
    for :func:`top_k_neighbors`.

    Cosine is symmetric, so each unordered pair of blocks is scored once:
    every item travels to the groups that pair its block with each block, and
    the group emits the top ``k`` in both directions of its matrix products."""
    n_blocks = block_count(items.count(), block_size)
    spread_rows = items.select(
        "key", _short(width), "val", F.pmod(F.xxhash64("key"), F.lit(n_blocks)).cast("int").alias("blk")
    ).select("key", "idx", "val", "blk", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("other"))
    pairs = spread_rows.select(
        "key", "idx", "val", "blk", F.least("blk", "other").alias("lo"), F.greatest("blk", "other").alias("hi")
    ).repartition(TASKS_PER_GROUP * n_blocks * (n_blocks + 1) // 2, "lo", "hi")
    scored = pairs.groupBy("lo", "hi").applyInPandas(
        _pair_scorer(k, width, weights), "key string, neighbor string, similarity double"
    )
    return _ranked(scored, k)
