"""Exact duplicates among stored books and landed files.

Texts are grouped by a SHA-256 digest plus their length rather than by the
text itself, so the shuffle carries 40 bytes per book instead of the book.
Group statistics come from a partial aggregate, so a hot group (say a third
of the corpus being one text) reaches the reducer as one row per map task;
the join back to the members is an equi-join whose skewed side AQE splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.paths import base_name
from quire.sources.landing import book_lines
from quire.sources.storage import materialize


def _digest(text) -> F.Column:
    return F.concat_ws(":", F.sha2(text, 256), F.length(text).cast("string"))


def exact_duplicate_books(books: DataFrame) -> DataFrame:
    """``file_name, first_file_name, copies`` for books whose non-NULL text
    equals another book's."""
    keyed = materialize(books.filter(F.col("text").isNotNull()).select("file_name", _digest(F.col("text")).alias("digest")))
    groups = keyed.groupBy("digest").agg(
        F.min("file_name").alias("first_file_name"), F.count("*").alias("copies")
    ).filter(F.col("copies") >= 2)
    return keyed.join(groups, "digest").select("file_name", "first_file_name", "copies")


def duplicate_file_report(lines: DataFrame) -> DataFrame:
    """Landed book files with identical content: ``file_path, file_name,
    first_path, copies``.

    A file's content is its set of distinct ``(byte_offset, text)`` lines.
    Each file gets an order-independent fingerprint (line count, total length
    and two sums of independent 64-bit line hashes), accumulated by a partial
    aggregate so no file's lines are ever gathered in one place.  Lines are
    hashed before copies of them are dropped, so no text is shuffled."""
    h1 = F.xxhash64(F.col("byte_offset"), F.col("text"))
    h2 = F.xxhash64(F.lit("line"), F.col("text"), F.col("byte_offset"))
    hashed = lines.select("file_path", "byte_offset", h1.alias("h1"), h2.alias("h2"), F.length("text").alias("chars"))
    per_file = book_lines(hashed).groupBy("file_path").agg(
        F.count("*").alias("n"),
        F.sum(F.col("h1").cast("decimal(38,0)")).alias("s1"),
        F.sum(F.col("h2").cast("decimal(38,0)")).alias("s2"),
        F.sum(F.col("chars").cast("bigint") + F.col("byte_offset")).alias("s3"),
    )
    keyed = materialize(per_file.select("file_path", F.concat_ws(":", "n", "s1", "s2", "s3").alias("content")))
    groups = keyed.groupBy("content").agg(F.min("file_path").alias("first_path"), F.count("*").alias("copies"))
    groups = groups.filter(F.col("copies") >= 2)
    return keyed.join(groups, "content").select(
        "file_path", base_name(F.col("file_path")).alias("file_name"), "first_path", "copies"
    )
