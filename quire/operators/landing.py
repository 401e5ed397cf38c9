"""Bookkeeping over the landing area: editions, validation, late files and
bad lines.

All per-file facts come from one partial aggregate over de-duplicated lines
(:func:`quire.sources.landing.file_summary`), then are joined with the
listing on ``file_path``; both sides are one row per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.paths import base_name, is_book_file, is_hidden
from quire.operators.percentiles import discrete_percentiles
from quire.sources import landing as L


def _files(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Every file_path of either table: ``file_path, file_name, listed,
    modified_at, landed_at, lines, has_text``."""
    # whether a line has text is all that is shuffled of it
    marked = lines.select("file_path", "byte_offset", (F.col("text") != "").alias("filled"), "modified_at")
    summary = L.file_summary(L.distinct_lines(marked))
    listed = listing.select(
        "file_path", F.col("modified_at").alias("listed_modified_at"), "landed_at", F.lit(True).alias("listed")
    )
    both = summary.join(listed, "file_path", "full_outer")
    return both.select(
        "file_path",
        base_name(F.col("file_path")).alias("file_name"),
        F.coalesce("listed", F.lit(False)).alias("listed"),
        F.coalesce("modified_at", "listed_modified_at").alias("modified_at"),
        "landed_at",
        F.coalesce("lines", F.lit(0).cast("bigint")).alias("lines"),
        F.coalesce("has_text", F.lit(False)).alias("has_text"),
    )


def _with_current(files: DataFrame) -> DataFrame:
    """Adds ``is_current``: the file is its base name's current edition."""
    current = L.current_editions(files).select("file_path", F.lit(True).alias("is_current"))
    return files.join(current, "file_path", "left").withColumn(
        "is_current", F.coalesce("is_current", F.lit(False))
    )


def landing_validation(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """``file_path, file_name, listed, lines, status`` with status one of
    hidden, not_txt, empty, current, superseded (first that applies)."""
    files = _with_current(_files(lines, listing))
    name = F.col("file_name")
    status = (
        F.when(is_hidden(name), "hidden")
        .when(~name.endswith(".txt"), "not_txt")
        .when(~F.col("has_text"), "empty")
        .when(F.col("is_current"), "current")
        .otherwise("superseded")
    )
    return files.select("file_path", "file_name", "listed", "lines", status.alias("status"))


def quarantined_files(validation: DataFrame) -> DataFrame:
    """Rejected files with their status (everything not current)."""
    return validation.filter(F.col("status") != "current")


def book_version_history(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Every edition of each book file: ``file_path, file_name, modified_at,
    landed_at, lines, version, is_current``.

    ``version`` numbers a base name's files by ``modified_at`` then path; the
    window partitions by base name, whose size is the number of editions."""
    files = _with_current(_files(lines, listing)).filter(is_book_file(F.col("file_name")))
    w = Window.partitionBy("file_name").orderBy("modified_at", "file_path")
    return files.select(
        "file_path",
        "file_name",
        "modified_at",
        "landed_at",
        "lines",
        F.row_number().over(w).cast("int").alias("version"),
        "is_current",
    )


def out_of_order_versions(listing: DataFrame) -> DataFrame:
    """Book files that landed after a newer edition of the same name:
    ``file_path, file_name, modified_at, landed_at, newest_before``.

    ``newest_before`` is a running maximum over earlier landings; a range
    frame ending just before the current ``landed_at`` excludes ties."""
    books = listing.select(
        "file_path", base_name(F.col("file_path")).alias("file_name"), "modified_at", "landed_at"
    ).filter(is_book_file(F.col("file_name")))
    books = books.withColumn("_t", F.unix_micros("landed_at"))
    w = Window.partitionBy("file_name").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    with_prev = books.withColumn("newest_before", F.max("modified_at").over(w))
    return with_prev.filter(F.col("newest_before") > F.col("modified_at")).select(
        "file_path", "file_name", "modified_at", "landed_at", "newest_before"
    )


def line_quality(distinct: DataFrame) -> DataFrame:
    """``file_path, byte_offset, text, reason`` with reason NULL for clean
    lines, else replacement_char, control_char or byte_order_mark."""
    t = F.col("text")
    reason = (
        F.when(t.contains("\ufffd"), F.lit("replacement_char"))
        .when(t.rlike(r"[\x00-\x08\x0A-\x1F\x7F]"), F.lit("control_char"))
        .when(t.contains("\ufeff"), F.lit("byte_order_mark"))
    )
    return distinct.select("file_path", "byte_offset", "text", reason.alias("reason"))


def bad_lines(lines: DataFrame) -> DataFrame:
    """``file_path, byte_offset, reason`` for each distinct bad line."""
    q = line_quality(L.distinct_lines(lines.select("file_path", "byte_offset", "text")))
    return q.filter(F.col("reason").isNotNull()).select("file_path", "byte_offset", "reason")


def landing_lag_report(listing: DataFrame) -> DataFrame:
    """``day, files, min_hours, median_hours, p90_hours, p99_hours, max_hours``: how
    long files took from modification to landing, per UTC day of arrival.

    All are lags that occur; a file modified after it landed has a negative one."""
    # days since 1970, so that the session's time zone doesn't move them
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("landed_at") / 86_400_000_000).cast("int"))
    lags = listing.select(day.alias("day"), (F.unix_micros("landed_at") - F.unix_micros("modified_at")).alias("lag"))
    found = discrete_percentiles(lags, "day", "lag", {"median": 50, "p90": 90, "p99": 99})
    values = {"min_hours": "least", "median_hours": "median", "p90_hours": "p90", "p99_hours": "p99", "max_hours": "greatest"}
    hours = [(F.col(value) / 3_600_000_000).alias(name) for name, value in values.items()]
    return found.select("day", F.col("rows").alias("files"), *hours)
