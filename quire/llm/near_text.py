"""Near-duplicate documents by word shingles, found with an LSH forest."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.shipping import ship_by_value
from quire.llm.graph import connected_components
from quire.llm.pairs import confirm_pairs
from quire.llm.places import meet
from quire.llm.words import bin_sketch, minhash, minhash_seeds, shingle_set
from quire.sources.storage import materialize

ship_by_value(__name__)

#: Sorted orders of the forest, values in a label, and bytes of a value.
ORDERS, DEPTH, WIDTH = 16, 8, 4
#: Values that the members of a region share at first.
SHALLOW = 3
#: Members outside a region's main group up to which it is compared as it is;
#: the bound doubles with each split.
OTHERS = 64
#: Members that one task compares with those others.
BLOCK = 4096
#: Partitions of one region in which next neighbours are taken, in members.
STRETCH = 4096
#: Bytes of the sketch by which the members of a region are compared.
BINS = 1024


def fingerprints(docs: DataFrame, size: int = 5) -> DataFrame:
    """``(doc_id, text_hash, n_shingles, set_key, signature)`` per document.

    ``set_key`` identifies the shingle set; ``signature`` holds the labels of
    all orders one after another.  Both are null for a document without words."""
    seeds = minhash_seeds(ORDERS * DEPTH, seed=7)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, signatures = [], [], []
            for text in batch.column(2).to_pylist():
                shingles = shingle_set(text, size)
                counts.append(len(shingles))
                keys.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                signatures.append(minhash(shingles, seeds).astype(">u4").tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), pa.array(signatures, pa.binary())],
                names=["doc_id", "text_hash", "n_shingles", "set_key", "signature"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(describe, "doc_id long, text_hash long, n_shingles long, set_key binary, signature binary")


def _forest(classes: DataFrame) -> DataFrame:
    """``(id, region, label, size)`` of ``classes(set_key, signature)`` in every
    order.  Labels that start with the same values form a region; those that stand
    alone in theirs are left out."""
    label_bytes = DEPTH * WIDTH
    labels = F.transform(
        F.sequence(F.lit(0), F.lit(ORDERS - 1)),
        lambda k: F.struct(k.alias("order"), F.substring("signature", k * label_bytes + 1, F.lit(label_bytes)).alias("label")),
    )
    forest = classes.select(F.col("set_key").alias("id"), F.explode(labels).alias("at")).select(
        "id", F.xxhash64("at.order", F.substring("at.label", 1, SHALLOW * WIDTH)).alias("region"), "at.label"
    )
    sizes = forest.groupBy("region").agg(F.count("*").alias("size")).where("size > 1")
    return materialize(forest.join(sizes, "region"))


def _neighbours(forest: DataFrame) -> DataFrame:
    """Distinct pairs ``(a, b)`` that connect most groups cheaply.

    Each text is paired with the next one in sorted order, which shares the
    longest prefix, and with its region's member that is at home in the largest
    regions over all orders: the text that most of the others were copied from.
    Large regions are sorted in several stretches."""
    stretch = F.pmod(F.xxhash64("label"), F.lit(1) + F.floor(F.col("size") / STRETCH))
    ordered = Window.partitionBy("region", stretch).orderBy("label", "id")
    beside = forest.select("id", F.lead("id").over(ordered).alias("other")).where("other is not null")
    standing = forest.groupBy("id").agg(F.sum("size").alias("standing"))
    crowded = forest.where("size > 2")
    centre = crowded.join(standing, "id").groupBy("region").agg(F.max(F.struct("standing", "id")).getField("id").alias("other"))
    central = crowded.join(centre, "region").select("id", "other").where("id != other")
    return beside.unionByName(central).select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def _regions(forest: DataFrame, groups: DataFrame, classes: DataFrame) -> DataFrame:
    """Regions ``(id, mark, region, main, size)`` in which all pairs from different
    ``groups(node, root)`` can be compared; ``mark`` names the group of a member
    and ``main`` the largest group of its region.

    A region of one group needs no more comparing.  One with many members outside
    its main group is split by further values of the signature, which the path to
    the region picks.  Similar texts may differ in one value, so each member moves
    on to two regions, by different values: a pair of similar texts then meets in
    more than one of them on average, however deep the split goes."""
    marks = groups.select(F.col("node").alias("id"), F.xxhash64("root").alias("mark"))
    members = forest.select("id", "region").join(marks, "id", "left").select("id", "region", F.coalesce("mark", F.xxhash64("id")).alias("mark"))
    ready, signatures, bound = [], None, OTHERS
    while True:
        members = materialize(members)
        parts = members.groupBy("region", "mark").agg(F.count("*").alias("own"))
        largest = parts.groupBy("region").agg(F.sum("own").alias("size"), F.max(F.struct("own", "mark")).alias("main"))
        mixed = largest.where(F.col("size") > F.col("main.own"))
        mixed = mixed.select("region", "size", F.col("main.mark").alias("main"), (F.col("size") - F.col("main.own") > bound).alias("crowded"))
        met = materialize(members.join(mixed, "region"))
        ready.append(met.where("not crowded").select("id", "mark", "region", "main", "size"))
        crowded = met.where("crowded")
        if crowded.isEmpty():
            return reduce(DataFrame.unionByName, ready)
        if signatures is None:
            signatures = materialize(classes.select(F.col("set_key").alias("id"), "signature").join(crowded.select("id").distinct(), "id", "left_semi"))

        def value(branch: int, turn: int) -> Column:
            place = F.pmod(F.xxhash64("region", F.lit(branch), F.lit(turn)), F.lit(ORDERS * DEPTH)).cast("int")
            return F.substring("signature", place * WIDTH + 1, F.lit(WIDTH))

        deeper = F.array(*[F.xxhash64("region", F.lit(branch), value(branch, 0), value(branch, 1)) for branch in (0, 1)])
        members = crowded.join(signatures, "id").select("id", "mark", F.explode(deeper).alias("region"))
        bound *= 2


def _sketches(payloads: DataFrame, size: int) -> DataFrame:
    """``(id, n_shingles, sketch)`` of ``payloads(id, payload)``."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, size) for text in batch.column(1).to_pylist()]
            sketches = [bin_sketch(shingles, BINS).tobytes() for shingles in sets]
            columns = [batch.column(0), pa.array(map(len, sets), pa.int64()), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_shingles", "sketch"])

    return payloads.select("id", "payload").mapInArrow(describe, "id binary, n_shingles long, sketch binary")


def _alike(size: int, sketch: np.ndarray, sizes: np.ndarray, sketches: np.ndarray, similarity: float) -> np.ndarray:
    """Which of ``sketches`` may belong to sets of the given ``similarity`` to one set.

    The least shingles of the filled ranges are a random draw, without return,
    from the union of two sets.  Fewer of them are shared than this asks for in
    one of thirty thousand pairs that are similar enough."""

    def ones(flags: np.ndarray) -> np.ndarray:
        return np.bitwise_count(np.packbits(flags, axis=1).view(np.uint64)).sum(axis=1, dtype=np.int64)

    filled = ones((sketches | sketch) != 0)
    shared = ones(sketches == sketch) - (BINS - filled)
    union = (sizes + size) / (1 + similarity)
    spread = np.sqrt(similarity * (1 - similarity) * filled * np.maximum(union - filled, 0) / np.maximum(union - 1, 1))
    return shared >= similarity * filled - 4 * spread - 1e-6


def _across(regions: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """Distinct pairs ``(a, b)`` from different groups that meet in ``regions`` and
    whose ``sketches(id, n_shingles, sketch)`` are :func:`_alike`.

    A pair that meets in several regions is reported by the first of them."""

    def compare(own: pa.StructArray, arriving: Iterator[pa.StructArray]) -> Iterator[pa.RecordBatch]:
        def read(rows: pa.StructArray) -> tuple:
            sketch = np.frombuffer(b"".join(rows.field("sketch").to_pylist()), np.uint8).reshape(len(rows), BINS)
            return rows.field("id").to_pylist(), rows.field("mark").to_numpy(), rows.field("n_shingles").to_numpy(), sketch, rows.field("homes")

        region, main = own.field("region")[0].as_py(), own.field("main")[0].as_py()
        ids, marks, sizes, known, homes = read(own)
        own_homes = [set(home) for home in homes.to_pylist()]
        for rows in arriving:
            others, other_marks, other_sizes, other_known, other_homes = read(rows)
            pairs = []
            for row, name in enumerate(ids):
                fits = np.minimum(other_sizes, sizes[row]) >= similarity * np.maximum(other_sizes, sizes[row])
                near = np.flatnonzero(fits & (other_marks != marks[row]))
                near = near[_alike(sizes[row], known[row], other_sizes[near], other_known[near], similarity)]
                for k in near.tolist():
                    # two members outside the main group meet twice, once from each side
                    once = other_marks[k] == main or name < others[k]
                    if once and region == min(own_homes[row].intersection(other_homes[k].as_py())):
                        pairs.append((min(name, others[k]), max(name, others[k])))
            if pairs:
                yield pa.RecordBatch.from_arrays([pa.array(ends, pa.binary()) for ends in zip(*pairs)], names=["a", "b"])

    homes = regions.groupBy("id").agg(F.collect_set("region").alias("homes"))
    rows = regions.join(homes.join(sketches, "id"), "id")
    parts = F.floor(F.col("size") / BLOCK)
    held = rows.where("mark != main").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts)))
    asking = rows.withColumn("part", F.pmod(F.xxhash64("id"), parts + 1))
    columns = ["id", "mark", "n_shingles", "sketch", "homes"]
    place = F.xxhash64("region", "part").alias("place")
    return meet(held.select(place, "region", "main", *columns), asking.select(place, *columns), compare, "a binary, b binary")


def near_duplicates(docs: DataFrame, similarity_percent: int = 75, size: int = 5) -> DataFrame:
    """Groups of near-duplicate documents.

    Two documents are linked when ``100 * |A & B| >= similarity_percent * |A | B|``
    for their sets of ``size``-word shingles; a document of fewer words has its
    whole word sequence as its one shingle.  Candidates come from the forest and
    every link is confirmed on the full sets.

    Returns one row per row of ``docs(doc_id, text)``, whatever else it holds:
    ``doc_id``, ``n_shingles``, ``component_id`` (smallest id reachable over
    links), ``kept`` (whether that is the document itself) and ``text_hash``
    (xxhash64 of the text, telling apart rows that share an id).  Documents with
    equal sets count as one while pairs are searched, so copies cost nothing.
    Null, empty and blank texts have no shingles and stay alone.  Rows that
    repeat an id are judged by their own text.  A null id never becomes a
    component's id unless the component has no other.
    """
    marks = materialize(fingerprints(docs, size))
    classes = marks.where("set_key is not null").groupBy("set_key").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("first"), F.first("signature").alias("signature")
    )
    classes = materialize(classes)
    forest = _forest(classes)

    wanted = (
        forest.select(F.col("id").alias("set_key"))
        .distinct()
        .join(classes, "set_key")
        .select("set_key", F.coalesce("first.doc_id", F.lit(-1)).alias("named"), F.col("first.text_hash").alias("text_hash"))
    )
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("named"), F.xxhash64("text").alias("text_hash"), F.col("text").alias("payload"))
    payloads = materialize(wanted.join(texts, ["named", "text_hash"]).select(F.col("set_key").alias("id"), "payload"))

    def similar(held: list, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        sets = [shingle_set(text, size) for text in held]
        out = np.zeros(len(left), bool)
        for k, (i, j) in enumerate(zip(left, right)):
            a, b = (sets[i], sets[j]) if len(sets[i]) <= len(sets[j]) else (sets[j], sets[i])
            if 100 * len(a) < similarity_percent * len(b):
                continue
            common = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
            out[k] = 100 * common >= similarity_percent * (len(a) + len(b) - common)
        return out

    groups = connected_components(confirm_pairs(materialize(_neighbours(forest)), payloads, similar))
    # only what could still connect two groups is left to compare
    rest = materialize(_across(_regions(forest, groups, classes), _sketches(payloads, size), similarity_percent / 100))
    found = groups.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(confirm_pairs(rest, payloads, similar))
    groups = connected_components(found)
    linked = classes.select("set_key", F.col("first.doc_id").alias("first_id")).join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
    lowest = linked.where("root is not null").groupBy("root").agg(F.min("first_id").alias("lowest"))
    components = linked.join(lowest, "root", "left").select("set_key", F.coalesce("lowest", "first_id").alias("component"))

    # documents without shingles look up their own id, so that they don't meet in one task
    by_set = F.coalesce("set_key", F.encode(F.col("doc_id").cast("string"), "utf-8"))
    return (
        marks.select("doc_id", "n_shingles", "text_hash", by_set.alias("set_key"))
        .join(components, "set_key", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"), "text_hash")
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "text_hash")
    )


def without_near_duplicates(docs: DataFrame, similarity_percent: int = 75, size: int = 5) -> DataFrame:
    """``docs``, all columns, with one document of each group that
    :func:`near_duplicates` finds: the one with the smallest id.  Rows that repeat
    both id and text are one document and stay once."""
    kept = near_duplicates(docs, similarity_percent, size).where("kept")
    chosen = kept.select(F.coalesce("doc_id", F.lit(-1)).alias("__id"), F.col("text_hash").alias("__hash")).distinct()
    named = docs.withColumns({"__id": F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)), "__hash": F.xxhash64("text")})
    return named.join(chosen, ["__id", "__hash"], "left_semi").dropDuplicates(["__id", "__hash"]).select(*[F.col(f"`{c}`") for c in docs.columns])
