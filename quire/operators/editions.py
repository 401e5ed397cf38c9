"""Editions of books: which stored book one revises, and what changed between two."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.paths import base_name, is_book_file
from quire.operators.set_join import best_set_matches, shingles
from quire.sources import landing as L


def near_duplicate_editions(lines: DataFrame, books: DataFrame, min_overlap: float = 0.5, size: int = 5) -> DataFrame:
    """``file_path, file_name, jaccard``: for each edition of ``lines(file_path,
    byte_offset, text)`` the stored book of ``books(file_name, text)`` that shares
    most of its ``size``-word shingles, by the Jaccard similarity of both sets.

    Case and line breaks don't matter.  Both values are NULL for an edition that
    no book overlaps by ``min_overlap``, and for one with fewer words than a
    shingle; of equally similar books the first by name is taken."""
    editions = L.assemble_text(L.distinct_lines(lines.select("file_path", "byte_offset", "text")), "file_path", ["byte_offset"])
    found = best_set_matches(
        editions.select(F.col("file_path").alias("name"), shingles("text", size).alias("members")),
        books.select(F.col("file_name").alias("name"), shingles("text", size).alias("members")),
        min_overlap,
    )
    return found.select(F.col("name").alias("file_path"), F.col("match").alias("file_name"), "jaccard")


def edition_changes(lines: DataFrame) -> DataFrame:
    """``file_path, previous_path, text, change``: the lines that each edition of a
    landed book has more or less often than the edition before it.

    Editions of a base name follow each other by modification time, then path;
    empty lines and files without any other don't count.  A line counts for its
    own edition and against the next one, so both texts are only ever summed, and
    moved lines cancel out.  Books with a single edition are left out before
    anything of their text is moved."""
    filled = lines.where((F.col("text") != "") & is_book_file(base_name("file_path")))
    files = filled.groupBy("file_path").agg(F.max("modified_at").alias("modified_at"))
    in_order = Window.partitionBy(base_name("file_path")).orderBy("modified_at", "file_path")
    neighbours = files.select("file_path", F.lag("file_path").over(in_order).alias("before"), F.lead("file_path").over(in_order).alias("after"))

    own = F.struct(F.col("file_path").alias("file_path"), F.col("before").alias("previous_path"), F.lit(1).alias("sign"))
    following = F.struct(F.col("after").alias("file_path"), F.col("file_path").alias("previous_path"), F.lit(-1).alias("sign"))
    counted = F.filter(F.array(own, following), lambda c: c["file_path"].isNotNull() & c["previous_path"].isNotNull())
    compared = neighbours.select("file_path", counted.alias("counted")).where(F.size("counted") > 0)

    rows = L.distinct_lines(filled.select("file_path", "byte_offset", "text").join(compared.select("file_path"), "file_path", "left_semi"))
    signed = rows.join(compared, "file_path").select("text", F.inline("counted"))
    changes = signed.groupBy("file_path", "previous_path", "text").agg(F.sum("sign").alias("change"))
    return changes.where("change != 0")
