"""Removal of passages that repeat within and across documents."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from quire.functions.shipping import ship_by_value
from quire.llm.words import gram_hashes, word_hashes
from quire.sources.storage import materialize

ship_by_value(__name__)

_WORD = re.compile(r"\w+")
#: Numbers of 64 bits in the filter that tells documents apart.
FILTER_WORDS = 1 << 17
#: Punctuation that goes with the word before it.
_TAIL = re.compile(r"[^\w\s]*(?=\s|$)")


def _windows(text: str | None, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of ``size`` words of ``text``, and its anchor: the least
    hash of the shorter runs within it, which neighbouring runs mostly share.

    Case, punctuation and spacing don't matter."""
    words = word_hashes(" ".join(_WORD.findall(text or "")).lower())
    if len(words) < size:
        return words[:0], words[:0]
    short = gram_hashes(words, (size + 1) // 2)
    anchors = np.lib.stride_tricks.sliding_window_view(short, size - (size + 1) // 2 + 1).min(axis=1)
    return gram_hashes(words, size), anchors


def _chunks(docs: DataFrame, size: int) -> DataFrame:
    """``(doc_id, text_hash, place, windows, anchor, chunk)`` for each stretch of
    neighbouring runs of ``size`` words with the same anchor; ``chunk`` is a hash
    of all of them.  A stretch that repeats a run has two rows that differ in it."""

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [[np.empty(0, np.int64)] for _ in range(5)]
            for row, text in enumerate(batch.column(2).to_pylist()):
                runs, anchors = _windows(text, size)
                if not len(runs):
                    continue
                starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
                lengths = np.diff(np.append(starts, len(runs)))
                chunk = np.add.reduceat(runs * (2 * (np.arange(len(runs)) - np.repeat(starts, lengths)) + 1).astype(np.uint64), starts)
                order = np.argsort(runs, kind="stable")
                stretch = np.repeat(np.arange(len(starts)), lengths)[order]
                again = np.unique(stretch[1:][(runs[order][1:] == runs[order][:-1]) & (stretch[1:] == stretch[:-1])])
                at = np.append(np.arange(len(starts)), again)
                chunk = np.append(chunk, chunk[again] + np.uint64(1))
                for part, values in zip(parts, (np.full(len(at), row), starts[at], lengths[at], anchors[starts[at]].view(np.int64), chunk.view(np.int64))):
                    part.append(values)
            row, place, windows, anchor, chunk = map(np.concatenate, parts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(place, pa.int32()), pa.array(windows, pa.int32()), pa.array(anchor), pa.array(chunk)],
                names=["doc_id", "text_hash", "place", "windows", "anchor", "chunk"],
            )

    return docs.select("doc_id", "text_hash", "text").mapInArrow(divide, "doc_id long, text_hash long, place int, windows int, anchor long, chunk long")


def _single_windows(docs: DataFrame, size: int) -> DataFrame:
    """``(doc_id, text_hash, place, windows, run)`` for each run of ``size`` words
    in the stretches ``(place, windows)`` of ``docs(doc_id, text_hash, text, stretches)``."""

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, hashes = ([np.empty(0, kind)] for kind in (np.int64, np.int64, np.uint64))
            for row, (text, stretches) in enumerate(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())):
                runs, _ = _windows(text, size)
                at = np.concatenate([np.arange(s["place"], s["place"] + s["windows"]) for s in stretches])
                rows.append(np.full(len(at), row))
                places.append(at)
                hashes.append(runs[at])
            row, place, run = map(np.concatenate, (rows, places, hashes))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(place, pa.int32()), pa.array(np.ones(len(row)), pa.int32()), pa.array(run.view(np.int64))],
                names=["doc_id", "text_hash", "place", "windows", "run"],
            )

    return docs.select("doc_id", "text_hash", "text", "stretches").mapInArrow(divide, "doc_id long, text_hash long, place int, windows int, run long")


def _divided(docs: DataFrame, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` in two parts by ``__id`` and ``__hash``: those that ``found`` may hold,
    with few others, and those that it doesn't.

    A bit for each possible value of a hash decides it.  All bits take some MB,
    however many documents there are, so they can go to every executor, and the
    texts of the second part are never moved."""
    key = F.xxhash64("__id", "__hash")
    word, bit = key.bitwiseAND(FILTER_WORDS - 1), F.shiftrightunsigned(key, 58).cast("int")
    bits = found.select(word.alias("__word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bit")).groupBy("__word").agg(F.bit_or("bit").alias("__bits"))
    marked = docs.withColumn("__word", word).join(F.broadcast(bits), "__word", "left")
    may = F.coalesce(F.getbit("__bits", bit) == 1, F.lit(False))
    return marked.where(may).drop("__word", "__bits"), marked.where(~may).drop("__word", "__bits")


def _by_document(rows: DataFrame, values: Column, name: str) -> DataFrame:
    """``values`` of ``rows`` as a set per document, whose id is -1 for null."""
    return rows.groupBy(F.coalesce("doc_id", F.lit(-1)).alias("__id"), F.col("text_hash").alias("__hash")).agg(F.collect_set(values).alias(name))


def _repeats(named: DataFrame, size: int) -> DataFrame:
    """``(__id, __hash, __spans)``: the words ``(start, end)`` of each document
    that lie in a run of ``size`` words that occurs earlier."""
    # hashed twice rather than stored: the stretches of all texts take about as much space as the texts
    chunks = _chunks(named, size)
    groups = chunks.groupBy("anchor").agg(F.count("*").alias("copies"), (F.min("chunk") != F.max("chunk")).alias("mixed"))
    shared = materialize(chunks.drop("chunk").join(groups.where("copies > 1").drop("copies"), "anchor"))

    # where all stretches with an anchor are equal they are compared whole, elsewhere run by run
    stretches = materialize(_by_document(shared.where("mixed"), F.struct("place", "windows"), "stretches"))
    some, _ = _divided(named.withColumns({"__id": F.coalesce("doc_id", F.lit(-1)), "__hash": F.col("text_hash")}), stretches)
    texts = some.join(stretches, ["__id", "__hash"])
    whole = shared.where(~F.col("mixed")).select("doc_id", "text_hash", "place", "windows", F.col("anchor").alias("run"), "mixed")
    pieces = materialize(whole.unionByName(_single_windows(texts, size).withColumn("mixed", F.lit(True))))
    rank = F.struct("doc_id", "text_hash", "place")
    firsts = pieces.groupBy("run", "mixed").agg(F.min(rank).alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    later = pieces.join(firsts, ["run", "mixed"]).where(rank != F.col("first"))

    # an original that reaches into its own repetition stays whole
    same = F.col("first.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("first.text_hash") == F.col("text_hash"))
    start = F.when(same, F.greatest("place", F.col("first.place") + size)).otherwise(F.col("place"))
    return _by_document(later, F.struct(start.alias("start"), (F.col("place") + F.col("windows") + (size - 1)).alias("end")), "__spans")


def remove_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` with later occurrences of repeated passages cut from ``text``.

    A passage is a run of ``min_words`` words or more, wherever it begins and
    ends; case, punctuation and spacing don't matter.  Each word that lies in a
    run of ``min_words`` words that occurs earlier in the table, by
    ``(doc_id, place)``, is cut; shorter repeats, such as common phrases and
    headings, stay.

    All columns are kept and ``removed`` is added: the cut passages as
    ``(start, end)`` character offsets into the original text, empty where
    nothing was cut.  (An input column named ``removed`` is replaced.)  Null and
    empty texts stay as they are, and so does white space around cuts.  Rows
    with the same id and text are one document and are treated alike; a null id
    ranks first.
    """
    keyed = docs.drop("removed").withColumn("text", F.col("text").cast("string"))
    named = keyed.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    repeats = materialize(_repeats(named, min_words))
    some, others = _divided(keyed.withColumns({"__id": F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)), "__hash": F.xxhash64("text")}), repeats)
    joined = some.join(repeats, ["__id", "__hash"], "left").unionByName(others, allowMissingColumns=True)
    columns = keyed.columns
    rows = joined.select(*[F.col(f"`{c}`") for c in columns], "__spans")
    text_at, spans_at = columns.index("text"), len(columns)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = [], []
            for text, words in zip(batch.column(text_at).to_pylist(), batch.column(spans_at).to_pylist()):
                gone = passages(text, [(w["start"], w["end"]) for w in words], min_words) if words else []
                for start, end in reversed(gone):
                    text = text[:start] + text[end:]
                texts.append(text)
                spans.append([{"start": start, "end": end} for start, end in gone])
            arrays = [batch.column(k) for k in range(spans_at)]
            arrays[text_at] = pa.array(texts, pa.string())
            span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(spans, span_type)], names=[*columns, "removed"])

    span = StructType([StructField("start", IntegerType()), StructField("end", IntegerType())])
    schema = StructType([*keyed.schema.fields, StructField("removed", ArrayType(span))])
    return rows.mapInArrow(cut, schema)


def passages(text: str, spans: list[tuple[int, int]], min_words: int) -> list[tuple[int, int]]:
    """Character offsets of the words ``spans`` of ``text``, joined where they
    touch, that have at least ``min_words`` words."""
    runs: list[list[int]] = []
    for start, end in sorted(spans):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    words = [match.span() for match in _WORD.finditer(text)]
    found = []
    for start, end in runs:
        if end - start >= min_words:
            last = words[end - 1][1]
            tail = _TAIL.match(text, last)
            found.append((words[start][0], tail.end() if tail else last))
    return found
