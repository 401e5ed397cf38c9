"""Queries over the landing area tables ``text_lines`` and ``landing_files``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.paths import base_name, is_book_file
from quire.operators import duplicates, editions, landing, line_headers, wordcount
from quire.sources import landing as L
from quire.sources.storage import materialize
from quire.sources.tables import read_books, read_lines, read_listing, read_table


def word_count_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Raw word counts over the distinct lines of every non-hidden file."""
    lines = L.visible_lines(read_lines(spark, folder, ["file_path", "byte_offset", "text"]))
    return wordcount.word_count_raw(lines)


def word_count_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean word counts over the distinct lines of every non-hidden file."""
    lines = L.visible_lines(read_lines(spark, folder, ["file_path", "byte_offset", "text"]))
    return wordcount.word_count_clean(lines)


def scan_book_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-empty lines of book files: ``file_name, file_path,
    byte_offset, text``."""
    lines = L.book_lines(read_lines(spark, folder, ["file_path", "byte_offset", "text"]))
    return lines.filter(F.col("text") != "").select("file_name", "file_path", "byte_offset", "text")


def load_books(spark: SparkSession, folder: str) -> DataFrame:
    """One row per base name: its non-empty lines ordered by path then
    offset, joined by LF.  Every path sharing a base name feeds one book."""
    lines = scan_book_lines(spark, folder)
    return L.assemble_text(lines, "file_name", ["file_path", "byte_offset"])


def landed_books(spark: SparkSession, folder: str) -> DataFrame:
    """Current edition text of every landed book: ``file_name, text,
    source_path, modified_at``."""
    return L.current_books(read_lines(spark, folder))


def landed_book_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Header fields of each landed book's current edition.

    The patterns are matched on the lines themselves, so no edition becomes one row."""
    lines = read_lines(spark, folder).filter((F.col("text") != "") & is_book_file(base_name("file_path")))
    files = materialize(lines.groupBy("file_path").agg(F.max("modified_at").alias("modified_at"), F.max("byte_offset").alias("last_offset")))
    newest = L.current_editions(files.withColumn("has_text", F.lit(True))).select("file_path", "file_name")
    return line_headers.header_fields_from_lines(lines, materialize(newest.join(files.select("file_path", "last_offset"), "file_path")))


def landing_validation(spark: SparkSession, folder: str) -> DataFrame:
    return landing.landing_validation(read_lines(spark, folder), read_listing(spark, folder))


def book_version_history(spark: SparkSession, folder: str) -> DataFrame:
    return landing.book_version_history(read_lines(spark, folder), read_listing(spark, folder))


def out_of_order_versions(spark: SparkSession, folder: str) -> DataFrame:
    return landing.out_of_order_versions(read_listing(spark, folder))


def duplicate_file_report(spark: SparkSession, folder: str) -> DataFrame:
    return duplicates.duplicate_file_report(read_lines(spark, folder, ["file_path", "byte_offset", "text"]))


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    return landing.bad_lines(read_lines(spark, folder, ["file_path", "byte_offset", "text"]))


def edition_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that each landed edition adds and removes against the one before it."""
    return editions.edition_changes(read_lines(spark, folder))


def near_duplicate_editions(spark: SparkSession, folder: str, min_overlap: float = 0.5) -> DataFrame:
    """The stored book that each delivered edition most likely revises."""
    lines = read_table(spark, folder, "edition_lines", ["file_path", "byte_offset", "text"])
    return editions.near_duplicate_editions(lines, read_books(spark, folder), min_overlap)


def landing_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Hours from modification to landing per day of arrival."""
    return landing.landing_lag_report(read_listing(spark, folder))
