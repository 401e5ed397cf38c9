"""Stateful queries over a table folder: streams run to completion and
incremental jobs run over several runs; each returns the final state.

Every call keeps its state in a fresh folder under the session's checkpoint
folder (see :func:`quire.sources.storage.work_dir`).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from quire.sources.storage import work_dir
from quire.sources.tables import read_lines, read_listing
from quire.streaming import incremental_counts, ingest, landings, word_count

RUNS = 3


def stream_word_count(spark: SparkSession, folder: str) -> DataFrame:
    state = work_dir(spark, "stream-word-count")
    word_count.start_word_count_stream(spark, folder, state).awaitTermination()
    return word_count.current_counts(spark, state)


def stream_daily_landings(spark: SparkSession, folder: str) -> DataFrame:
    state = work_dir(spark, "stream-daily-landings")
    landings.start_daily_landings_stream(spark, folder, state).awaitTermination()
    return landings.current_days(spark, state).select("day", "files", "total_bytes", "late_files")


def stream_book_ingest(spark: SparkSession, folder: str) -> DataFrame:
    state = work_dir(spark, "stream-book-ingest")
    ingest.start_book_ingest_stream(spark, folder, state).awaitTermination()
    return ingest.BookStore(spark, f"{state}/store").books()


def _files_per_run(lines: DataFrame, listing: DataFrame, runs: int) -> int:
    files = lines.select("file_path").union(listing.select("file_path")).distinct().count()
    return max(1, math.ceil(files / runs))


def incremental_book_ingest(spark: SparkSession, folder: str, runs: int = RUNS) -> DataFrame:
    """Books table after ingesting all landed files in ``runs`` runs."""
    root = work_dir(spark, "incremental-book-ingest")
    lines, listing = read_lines(spark, folder), read_listing(spark, folder)
    per_run = _files_per_run(lines, listing, runs)
    while ingest.ingest_run(spark, lines, listing, root, per_run):
        pass
    return ingest.books_table(spark, root)


def incremental_word_count(spark: SparkSession, folder: str, runs: int = RUNS) -> DataFrame:
    """Word counts over current editions after ``runs`` runs."""
    root = work_dir(spark, "incremental-word-count")
    lines, listing = read_lines(spark, folder), read_listing(spark, folder)
    per_run = _files_per_run(lines, listing, runs)
    while incremental_counts.word_count_run(spark, lines, listing, root, per_run):
        pass
    return incremental_counts.current_totals(spark, root)
