"""Ranked lexical search of many texts for many items, scoring equal bags of words once."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.shipping import ship_by_value
from quire.llm.places import keep_best, meet
from quire.sources.storage import materialize

ship_by_value(__name__)

#: Bits of the filter of item terms, items scored together, and bags scored together.
FILTER_BITS, ITEMS, BAGS = 1 << 23, 512, 512

# ASCII characters other than letters and digits separate terms; only A-Z are lower-cased
_TERMS = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))


def term_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct terms of ``text``, ascending, and how often each occurs."""
    counts = Counter((text or "").encode("utf-8").translate(_TERMS).split())
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, counts), np.uint64, len(counts)).view(np.int64)
    order = np.argsort(hashes)
    return hashes[order], np.fromiter(counts.values(), np.int32, len(counts))[order]


def _item_terms(items: DataFrame) -> DataFrame:
    """Distinct ``(item_id, term)``."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [term_counts(text)[0] for text in batch.column(1).to_pylist()]
            owner = np.repeat(np.arange(len(terms)), [len(own) for own in terms])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), pa.array(np.concatenate([np.empty(0, np.int64), *terms]))], names=["item_id", "term"])

    known = items.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    return known.mapInArrow(split, "item_id long, term long").distinct()


def _filter(terms: DataFrame) -> np.ndarray:
    """A bit for each possible value of a term's lowest bits, set for ``terms``.

    It has the same size for any number of terms, so it can go to all executors."""
    place = F.col("term").bitwiseAND(FILTER_BITS - 1)
    words = terms.groupBy(F.shiftright(place, 5).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(term & 31 as int))")).alias("bits"))
    bits = np.zeros(FILTER_BITS // 32, np.uint32)
    for word, value in words.collect():
        bits[word] = value
    return bits


def _bags(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``(doc_id, length, terms, counts)`` for each document that has a term, with
    those of its terms that the filter of ``terms`` lets through."""
    wanted = docs.sparkSession.sparkContext.broadcast(_filter(terms))

    def restrict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = wanted.value
        for batch in batches:
            rows, lengths, names, counts = [], [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                own, often = term_counts(text)
                if len(own):
                    place = own & (FILTER_BITS - 1)
                    known = (bits[place >> 5] >> (place & 31).astype(np.uint32)) & 1 == 1
                    rows.append(row)
                    lengths.append(int(often.sum()))
                    names.append(own[known])
                    counts.append(often[known])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(lengths, pa.int64()), pa.array(names, pa.list_(pa.int64())), pa.array(counts, pa.list_(pa.int32()))],
                names=["doc_id", "length", "terms", "counts"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(restrict, "doc_id long, length long, terms array<long>, counts array<int>")


def _score(k: int):
    def work(held: pa.StructArray, asking: Iterator[pa.StructArray]) -> Iterator[pa.RecordBatch]:
        """The ``k`` best bags of this place for each item, equal scores by the first document of the bag."""
        items, number = np.unique(held.field("item_id").to_numpy(), return_inverse=True)
        order = np.argsort(held.field("term").to_numpy())
        terms, weights, number = held.field("term").to_numpy()[order], held.field("weight").to_numpy()[order], number[order]
        scores, found = np.zeros((k, len(items)), np.int64), np.full((k, len(items)), np.iinfo(np.int64).max)
        for rows in asking:
            for start in range(0, len(rows), BAGS):
                some = rows.slice(start, BAGS)
                own, often = some.field("terms").flatten().to_numpy(), some.field("counts").flatten().to_numpy().astype(np.int64)
                bag = np.repeat(np.arange(len(some)), some.field("terms").value_lengths().to_numpy())
                share = 1_000_000_000 * often // (1000 * often + 20 * some.field("m").to_numpy()[bag])
                # each term meets its neighbouring rows in the sorted terms of the items
                first = np.searchsorted(terms, own)
                times = np.searchsorted(terms, own, "right") - first
                at = np.arange(times.sum()) + np.repeat(first - np.cumsum(times) + times, times)
                totals = np.zeros(len(some) * len(items), np.int64)
                np.add.at(totals, np.repeat(bag, times) * len(items) + number[at], weights[at] * np.repeat(share, times))
                totals = totals.reshape(len(some), len(items))
                better = (totals > 0) & (totals >= scores[-1])
                useful = better.any(axis=1)
                if useful.any():
                    scores, found = keep_best(scores, found, np.where(better, totals, 0)[useful], some.field("first_id").to_numpy()[useful])
        rank, item = np.nonzero(scores)
        yield pa.RecordBatch.from_arrays([pa.array(items[item]), pa.array(found[rank, item]), pa.array(scores[rank, item])], names=["item_id", "first_id", "score"])

    return work


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents of ``docs(doc_id, text)`` that score highest for each of
    ``items(item_id, text)``: ``item_id, rank, doc_id, score``.

    Terms are runs of ASCII letters and digits and of all non-ASCII characters,
    with A-Z lower-cased.  A document's score for an item sums, over the item's
    distinct terms, a weight that falls with the number of documents holding the
    term, times a share that rises with its occurrences in the document and falls
    with the document's length against the mean: BM25 in whole numbers, so that
    every run and every partitioning gives the same ranks.

    Documents are reduced to the terms that items have.  Those with equal counts
    of them and equal length norm form a class, which is scored once for each
    item; the best classes are then expanded to their documents by ascending id.

    Null and empty texts have no terms: such documents aren't counted and such
    items find nothing.  Scores of zero aren't returned, equal scores rank by id.
    Rows without an id count in the statistics but are never returned; rows that
    repeat a ``doc_id`` each rank, and items that repeat an id are one item with
    the terms of all.  Other columns are ignored."""
    asked = materialize(_item_terms(items))
    bags = materialize(_bags(docs, asked))
    total, length = bags.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(1))).first()
    holding = bags.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * total + 2) / (2 * F.col("df") + 1)))
    weighted = asked.join(holding, "term").select("item_id", "term", weight.alias("weight"))

    norm = F.lit(50) + F.expr(f"(50 * length * {total}L) div {length}L")
    named = bags.where(F.col("doc_id").isNotNull() & (F.size("terms") > 0)).select("doc_id", norm.alias("m"), "terms", "counts")
    named = named.withColumn("hash", F.xxhash64("m", "terms", "counts"))
    classes = materialize(named.groupBy("hash", "m", "terms", "counts").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")))

    # blocks of items meet parts of the classes
    blocks = 1 + items.count() // ITEMS
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    asking = classes.select("m", "terms", "counts", "first_id", every(blocks).alias("block")).withColumn("place", F.col("block") * parts + F.pmod(F.xxhash64("first_id"), F.lit(parts)))
    held = weighted.withColumn("part", every(parts)).withColumn("place", F.pmod(F.xxhash64("item_id"), F.lit(blocks)) * parts + F.col("part"))
    scored = meet(held.drop("part"), asking.drop("block"), _score(k), "item_id long, first_id long, score long")
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "first_id")
    # a document among the first k is in one of the first k classes
    chosen = materialize(scored.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).drop("place"))

    repeated = chosen.select("first_id").distinct().join(classes.where("copies > 1"), "first_id").drop("copies")
    same = [F.col(f"a.{name}") == F.col(f"b.{name}") for name in ("hash", "m", "terms", "counts")]
    members = named.alias("a").join(repeated.alias("b"), same).select("b.first_id", "a.doc_id")
    early = Window.partitionBy("first_id").orderBy("doc_id")
    members = members.withColumn("place", F.row_number().over(early)).where(F.col("place") <= k).drop("place")
    found = chosen.join(members, "first_id", "left").select("item_id", F.coalesce("doc_id", "first_id").alias("doc_id"), "score")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
