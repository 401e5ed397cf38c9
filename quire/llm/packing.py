"""Best-fit packing of tokenized documents into sequences of fixed length."""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.shipping import ship_by_value
from quire.sources.storage import materialize

ship_by_value(__name__)

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_encoders: dict[int, tiktoken.Encoding] = {}


def _encoder(ranks: bytes) -> tiktoken.Encoding:
    """The byte-level BPE of a rank file's content, built once per worker."""
    key = zlib.crc32(ranks)
    if key not in _encoders:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        _encoders[key] = tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=table, special_tokens={})
    return _encoders[key]


def token_pieces(docs: DataFrame, capacity: int, ranks_file: str | None = None, end_id: int = 0) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)`` per piece of each document.

    A document is its text's token ids and ``end_id``.  Those longer than
    ``capacity`` are cut so that all pieces but the first are full.  The rank
    file (default: ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``) is read once
    here and sent to the tasks; it gives the ids of the tokenizer file that goes
    with it."""
    with open(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks.value)
        for batch in batches:
            rows, pieces, starts, lengths, sums = [], [], [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                ids = np.array([*encoder.encode_ordinary(text or ""), end_id], "<u4")
                begin, end = 0, (len(ids) - 1) % capacity + 1
                piece = 0
                while begin < len(ids):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(begin)
                    lengths.append(end - begin)
                    sums.append(zlib.crc32(ids[begin:end].tobytes()))
                    begin, end, piece = end, end + capacity, piece + 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), *(pa.array(x, pa.int64()) for x in (starts, lengths, sums))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def best_fit_runs(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the documents of each length go, as runs of equal treatment.

    ``counts`` holds the number of documents per length.  Returns ``(length,
    rank, documents, sequence, offset, each)``: the documents of that length from
    ``rank`` on fill the sequences from ``sequence`` on, ``each`` to a sequence,
    the first at ``offset``.

    Lengths are taken in descending order.  In a sweep, the documents of a length
    meet the gaps that succeed it in size order: they enter the smallest gaps
    that hold them, by rank, until either side runs out; the gaps are updated and
    the sweep repeats; what no gap holds opens new sequences.  Gaps of equal size
    and documents of equal length are interchangeable, so both stand in runs, and
    the work depends on ``capacity`` alone, not on the number of documents."""
    runs, opened = [], 0
    gaps: list[tuple[int, int, int]] = []  # (gap, first sequence, sequences), by size
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect_left(gaps, (length, -1, -1))
            fresh = at == len(gaps)
            gap, first, width = (capacity, opened, left) if fresh else gaps.pop(at)
            each = min(gap // length, left)
            used = min(width, left // each)
            runs.append((length, rank, used * each, first, capacity - gap, each))
            rank, left = rank + used * each, left - used * each
            if fresh:
                opened += used
            elif used < width:
                insort(gaps, (gap, first + used, width - used))
            if gap > each * length:
                insort(gaps, (gap - each * length, first, used))
    return runs


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` added: a best-fit packing
    into sequences of at most ``capacity`` tokens, gapless from offset 0.

    ``pieces`` has a ``length`` from 1 to ``capacity`` in each row; any other
    columns are kept, except that the two new ones replace columns of their
    names.  Rows are ranked within their length by sorted partitions and the
    counts before them, so a length shared by most rows is no bottleneck.  Only
    the counts per length, at most ``capacity`` numbers, are planned on the
    driver.  An empty table gives an empty result."""
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    held = materialize(pieces.select(*columns).withColumn("__part", F.spark_partition_id()))
    per_part = held.groupBy("length", "__part").agg(F.count("*").alias("__count"))
    before = F.sum("__count").over(Window.partitionBy("length").orderBy("__part")) - F.col("__count")
    ranked = (
        held.withColumn("__own", F.row_number().over(Window.partitionBy("length", "__part").orderBy(*columns)) - 1)
        .join(per_part.withColumn("__before", before), ["length", "__part"])
        .withColumn("__rank", F.col("__before") + F.col("__own"))
    )
    counts = {row["length"]: row["n"] for row in held.groupBy("length").agg(F.count("*").alias("n")).collect()}
    schema = "length long, first long, documents long, sequence long, at long, each long"
    runs = held.sparkSession.createDataFrame(best_fit_runs(counts, capacity), schema)
    # as many runs as lengths and splits of gaps, which the capacity bounds
    placed = ranked.join(F.broadcast(runs), "length").where("__rank >= first and __rank < first + documents")
    within = F.col("__rank") - F.col("first")
    return placed.select(
        *columns,
        (F.col("sequence") + F.floor(within / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("at") + F.col("length") * (within % F.col("each"))).cast("long").alias("offset"),
    )


def pack_documents(docs: DataFrame, capacity: int = 2048, ranks_file: str | None = None) -> DataFrame:
    """``docs(doc_id, text)`` tokenized, cut where longer than ``capacity``, and
    packed into sequences; see :func:`token_pieces` and :func:`pack`.

    Null texts count as empty, and every row is packed, repeated ones too."""
    return pack(token_pieces(docs, capacity, ranks_file), capacity)
