"""Training passages that copy benchmark items, exactly or edited."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.shipping import ship_by_value
from quire.llm.words import gram_hashes, word_hashes

ship_by_value(__name__)

#: Words in a seed, and words of benchmark items that one pass over the corpus holds.
SEED_WORDS, PASS_WORDS = 3, 1_000_000
#: Alignment scores of equal words, different words and a skipped word.
MATCH, MISMATCH, GAP = 2, -1, -1
_WORD = re.compile(r"[^ \t-\r]+")


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Smith-Waterman: the best local alignment of two word sequences as
    ``(score, start, end)``, the latter two in ``passage``."""
    width = len(passage)
    steps = np.arange(width + 1) * GAP
    score = np.zeros(width + 1, np.int64)
    begin = np.arange(width + 1)
    best = (0, 0, 0)
    for word in item:
        diagonal = score[:-1] + np.where(passage == word, MATCH, MISMATCH)
        above = score[1:] + GAP
        entry = np.zeros(width + 1, np.int64)
        entry[1:] = np.maximum(np.maximum(diagonal, above), 0)
        start = np.arange(width + 1)
        start[1:] = np.where(entry[1:] == 0, start[1:], np.where(diagonal >= above, begin[:-1], begin[1:]))
        # a skipped passage word carries the best earlier score onwards, less its cost
        lead = entry - steps
        source = np.maximum.accumulate(lead * (width + 1) + np.arange(width + 1)) % (width + 1)
        score, begin = lead[source] + steps, start[source]
        top = int(score.argmax())
        if score[top] > best[0]:
            best = (int(score[top]), int(begin[top]), top)
    return best


def _passes(benchmark: DataFrame) -> Iterator[list[tuple[int, np.ndarray]]]:
    """The items with words, as word hashes, in blocks of about ``PASS_WORDS`` words."""
    words = F.size(F.split(F.coalesce("text", F.lit("")), r"\s+"))
    sized = benchmark.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"), words.alias("words"))
    # items are numbered by size per bucket, so that no window spans the table
    buckets = sized.groupBy(F.pmod(F.xxhash64("item_id"), F.lit(1024)).alias("bucket")).agg(F.sum("words").alias("words")).orderBy("bucket").collect()
    block, total, blocks = [], 0, []
    for row in buckets:
        if block and total + row["words"] > PASS_WORDS:
            blocks.append(block)
            block, total = [], 0
        block.append(row["bucket"])
        total += row["words"]
    for chosen in [*blocks, block] if block else []:
        rows = sized.where(F.pmod(F.xxhash64("item_id"), F.lit(1024)).isin(chosen)).select("item_id", "text").collect()
        items = [(row["item_id"], word_hashes(row["text"])) for row in rows]
        yield [(key, words) for key, words in items if len(words)]


def _seeds(items: list[tuple[int, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All n-grams of the items: sorted hashes, item numbers and positions in the item."""
    grams = [gram_hashes(words, SEED_WORDS) for _, words in items]
    owner = np.repeat(np.arange(len(grams)), [len(own) for own in grams])
    place = np.concatenate([np.arange(len(own)) for own in grams])
    hashes = np.concatenate(grams)
    order = np.argsort(hashes, kind="stable")
    return hashes[order], owner[order], place[order]


def _windows(grams: np.ndarray, seeds: np.ndarray, owner: np.ndarray, place: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``(item number, start, end)`` of the stretches of a document around its
    seeds, those of one item that overlap as one."""
    first = np.searchsorted(seeds, grams)
    count = np.searchsorted(seeds, grams, "right") - first
    position = np.repeat(np.arange(len(grams)), count)
    seed = np.arange(len(position)) + np.repeat(first - np.cumsum(count) + count, count)
    number, before = owner[seed], place[seed]
    # room for the words before and after the seed, and as many added ones again
    low = np.maximum(position - 2 * before - 4, 0)
    high = position + 2 * (lengths[number] - before) + 4
    order = np.lexsort((low, number))
    current = None
    for item, start, end in zip(number[order].tolist(), low[order].tolist(), high[order].tolist()):
        if current and current[0] == item and start <= current[2]:
            current = (item, current[1], max(current[2], end))
        else:
            if current:
                yield current
            current = (item, start, end)
    if current:
        yield current


def _may_reach(least: float, item: np.ndarray, passage: np.ndarray) -> bool:
    """Whether an alignment could score ``least``, if word order didn't matter.

    No word of either side matches more than once, and each word of the passage
    that the item lacks costs at least as much as a gap or a mismatch."""
    if MATCH * np.isin(item, passage).sum() < least:
        return False
    gain = np.cumsum(np.where(np.isin(passage, item), MATCH, max(MISMATCH, GAP)))
    return (gain - np.minimum(np.minimum.accumulate(gain), 0)).max() >= least


def contaminated(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Passages of ``docs(doc_id, text)`` that copy items of ``benchmark(item_id, text)``.

    All three-word n-grams of an item are its seeds, so an edited copy is found by
    any that its edits left.  Where a document holds one, the text around it is
    aligned with the item by Smith-Waterman over words, unless the words that
    both have can't add up to ``min_score``.  The score is divided
    by that of a full copy; changed, added and dropped words lower it, so edited
    copies score between ``min_score`` and 1.

    Returns ``doc_id, item_id, score, start, end`` (character offsets) and
    ``text_hash`` (xxhash64 of the text): the best passage per document and item,
    for scores of at least ``min_score``.  Case
    is ignored.  Null and empty texts and items match nothing, as do items with
    a null id.  Items that share an id count as versions of one item.  Repeated
    documents are reported once.  A benchmark of any size works: items are taken
    in blocks of bounded size, with one pass over the documents for each.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.xxhash64("text").alias("text_hash"))
    schema = "doc_id long, item_id long, score double, start int, end int, text_hash long"
    found = docs.sparkSession.createDataFrame([], schema)
    for items in _passes(benchmark):
        if items:
            found = found.unionByName(_align_all(rows, items, min_score, schema))
    best = F.max_by(F.struct("score", "start", "end"), F.struct("score", -F.col("start"), "end"))
    return found.groupBy("doc_id", "text_hash", "item_id").agg(best.alias("at")).select("doc_id", "item_id", "at.*", "text_hash")


def _align_all(docs: DataFrame, items: list[tuple[int, np.ndarray]], min_score: float, schema: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast((items, *_seeds(items)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, seeds, owner, place = shared.value
        lengths = np.array([len(item) for _, item in held])
        for batch in batches:
            out: list[tuple] = []
            for doc_id, text, text_hash in zip(*(column.to_pylist() for column in batch.columns)):
                words = word_hashes(text)
                ends = None
                for number, low, high in _windows(gram_hashes(words, SEED_WORDS), seeds, owner, place, lengths):
                    item_id, item = held[number]
                    least = min_score * MATCH * len(item)
                    if not _may_reach(least, item, words[low:high]):
                        continue
                    score, start, end = align(item, words[low:high])
                    if score >= least:
                        ends = ends or [match.span() for match in _WORD.finditer(text)]
                        out.append((doc_id, item_id, score / (MATCH * len(item)), ends[low + start][0], ends[low + end - 1][1], text_hash))
            columns = list(zip(*out)) or [()] * 6
            types = (pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "item_id", "score", "start", "end", "text_hash"])

    return docs.mapInArrow(search, schema)
