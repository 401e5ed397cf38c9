"""The landing area: book files, their editions and the current edition.

A base name can land several times.  Its *current edition* is the book file
with the greatest ``modified_at`` (then the greatest ``file_path``) among the
files that have at least one non-empty line; an older edition that lands late
never replaces it.

Everything here is per-file summary work: ``text_lines`` is reduced to one
row per file with a partial aggregate before any shuffle, so the hot
collected edition costs one row per map task, not a skewed group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.paths import base_name, is_book_file, is_hidden


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(file_path, byte_offset)``; re-run copies are dropped.

    Rows equal in those two columns are exact copies, so a plain ``distinct``
    over all columns gives the same rows.  Unlike ``dropDuplicates`` on the
    two keys, which keeps ``first(text)`` and plans as a sort-based aggregate,
    a key-only distinct is a hash aggregate that also removes copies inside
    each map task before the shuffle.  On a stream the state is keyed on the
    two columns only, so it never holds line text as a key."""
    if lines.isStreaming:
        return lines.dropDuplicates(["file_path", "byte_offset"])
    return lines.distinct()


def with_base_name(df: DataFrame, path_col: str = "file_path", out_col: str = "file_name") -> DataFrame:
    return df.withColumn(out_col, base_name(F.col(path_col)))


def book_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines of book files (``*.txt``, not hidden), with ``file_name``."""
    named = with_base_name(lines)
    return distinct_lines(named.filter(is_book_file(F.col("file_name"))))


def visible_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines of every non-hidden file, any extension."""
    named = with_base_name(lines)
    return distinct_lines(named.filter(~is_hidden(F.col("file_name"))))


def file_summary(distinct: DataFrame) -> DataFrame:
    """One row per file of already de-duplicated lines ``(file_path,
    byte_offset, filled, modified_at)``, ``filled`` being whether the line has
    text: ``file_path, modified_at, lines, has_text`` where ``lines`` counts byte offsets and
    ``has_text`` says whether some line is non-empty.  A partial aggregate, so
    a very large file adds one row per map task to the shuffle."""
    return distinct.groupBy("file_path").agg(
        F.max("modified_at").alias("modified_at"),
        F.count("*").alias("lines"),
        F.max("filled").alias("has_text"),
    )


def current_editions(files: DataFrame) -> DataFrame:
    """The current edition per base name from a per-file table with
    ``file_path, modified_at, has_text``: ``file_name, file_path, modified_at``.

    ``max_by`` over a ``(modified_at, file_path)`` struct is an ordinary
    partial aggregate, so it needs no window and no sort."""
    books = files.filter(F.col("has_text")).withColumn("file_name", base_name(F.col("file_path")))
    books = books.filter(is_book_file(F.col("file_name")))
    newest = books.groupBy("file_name").agg(
        F.max(F.struct("modified_at", "file_path")).alias("best"),
    )
    return newest.select(
        "file_name",
        F.col("best.file_path").alias("file_path"),
        F.col("best.modified_at").alias("modified_at"),
    )


def current_edition_files(lines: DataFrame) -> DataFrame:
    """:func:`current_editions` of ``lines``, copies included: they don't change
    which edition is current, so no line has to travel."""
    return current_editions(file_summary(lines.select("file_path", "modified_at", (F.col("text") != "").alias("filled"))))


def current_edition_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines of each base name's current edition, tagged with
    ``file_name``: ``file_name, file_path, byte_offset, text, modified_at``."""
    books = book_lines(lines)
    current = current_editions(file_summary(books.withColumn("filled", F.col("text") != ""))).select("file_path")
    # The join key is the file; the edition table has one row per book, so
    # AQE broadcasts it when its measured size is small and otherwise runs a
    # sort-merge join whose skewed partitions (the collected edition) it splits.
    return books.join(current, "file_path", "left_semi")


def assemble_text(lines: DataFrame, key: str, order: list[str], text_col: str = "text") -> DataFrame:
    """Join each group's lines with LF in the given order, no final LF.

    Returns ``key, text``.  The lines of one book have to meet in one row; the
    sort happens on the collected structs, not on a global order."""
    ordered = F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in order], F.col(text_col).alias("__t"))))
    return lines.groupBy(key).agg(
        F.array_join(F.transform(ordered, lambda s: s["__t"]), "\n").alias("text")
    )


def edition_texts(lines: DataFrame) -> DataFrame:
    """``file_name, text, source_path, modified_at`` from the distinct lines of one
    edition per base name: non-empty lines in byte order joined by LF."""
    return lines.filter(F.col("text") != "").groupBy("file_name").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("byte_offset", "text"))), lambda s: s["text"]),
            "\n",
        ).alias("text"),
        F.first("file_path").alias("source_path"),
        F.first("modified_at").alias("modified_at"),
    )


def current_books(lines: DataFrame) -> DataFrame:
    """The text of each base name's current edition, as :func:`edition_texts` returns it."""
    return edition_texts(current_edition_lines(lines))
