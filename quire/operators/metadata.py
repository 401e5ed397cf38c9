"""Header metadata of stored books and the reports built on it.

``book_metadata`` is one projection over ``books(file_name, text)``; every
report below is an aggregate over its result.  All regex work happens in the
scan stage, before the first shuffle, and reports carry only the few columns
they use, so column pruning removes the rest of the extraction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions import body as B
from quire.functions import header as H

METADATA_COLUMNS = ["file_name", "title", "author", "year", "language", "encoding", "release_date"]


def book_metadata(books: DataFrame) -> DataFrame:
    """``file_name, title, author, year, language, encoding, release_date``.

    One row per book.  Missing fields are NULL, except ``release_date`` which
    is ``''`` (NULL only for NULL text)."""
    release = H.release_date("text")
    return books.select(
        "file_name",
        H.title("text").alias("title"),
        H.author("text").alias("author"),
        H.year_of(release).alias("year"),
        H.language("text").alias("language"),
        H.encoding("text").alias("encoding"),
        release.alias("release_date"),
    )


def title_continuations(books: DataFrame) -> DataFrame:
    """``file_name, title, full_title`` for books whose title goes on in the lines
    after it: as far as each is indented and not blank.

    ``full_title`` joins them by one space, without outer white space.  Titles on
    one line and books without a title give no row."""
    titled = books.select("file_name", H.title("text").alias("title"), B.after_title(F.col("text")).alias("rest"))
    # few titles go on, so few texts are divided into lines
    longer = titled.where(F.col("title").isNotNull() & F.col("rest").rlike(r"^[ \t]"))
    lines = longer.select("file_name", "title", B.continuation_lines(F.col("rest")).alias("more")).where(F.size("more") > 0)
    return lines.select("file_name", "title", F.concat_ws(" ", B.trimmed(F.col("title")), "more").alias("full_title"))


def book_bodies(books: DataFrame) -> DataFrame:
    """``file_name, text, has_begin, has_end``: what lies between the marker lines
    of each book, character by character, and whether each marker was found.

    A book without a begin marker starts at its first character, one without an
    end marker after that place goes on to its last.  NULL texts stay NULL."""
    begun = books.select("file_name", B.after_begin(F.col("text")).alias("text"), B.has_line(F.col("text"), B.BEGIN_MARKERS).alias("has_begin"))
    return begun.select("file_name", B.before_end(F.col("text")).alias("text"), "has_begin", B.has_line(F.col("text"), B.END_MARKERS).alias("has_end"))


def corpus_size(books: DataFrame) -> DataFrame:
    """``total_books``: every row, NULL and empty texts included."""
    return books.agg(F.count("*").alias("total_books"))


def metadata_coverage(metadata: DataFrame) -> DataFrame:
    """One row: total, non-NULL title, author, year, language, year range."""
    return metadata.agg(
        F.count("*").alias("total_books"),
        F.count("title").alias("with_title"),
        F.count("author").alias("with_author"),
        F.count("year").alias("with_year"),
        F.count("language").alias("with_language"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
    )


def value_counts(metadata: DataFrame, column: str) -> DataFrame:
    """``column, count`` over the non-NULL values of ``column``."""
    return metadata.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("count"))


def books_per_year(metadata: DataFrame) -> DataFrame:
    """``year, count`` for every non-NULL year, oldest first."""
    return value_counts(metadata, "year").orderBy("year")


def language_distribution(metadata: DataFrame) -> DataFrame:
    """``language, count`` per exact declared value, most frequent first."""
    return value_counts(metadata, "language").orderBy(F.desc("count"), "language")


def encoding_distribution(metadata: DataFrame) -> DataFrame:
    """``encoding, count`` per exact declared value, most frequent first."""
    return value_counts(metadata, "encoding").orderBy(F.desc("count"), "encoding")


def top_values(metadata: DataFrame, column: str, k: int) -> DataFrame:
    """The ``k`` most frequent non-NULL values, ties by value ascending.

    ``orderBy().limit()`` plans as a per-partition top-k plus a merge, so no
    task ever holds more than ``k`` rows per partition."""
    return value_counts(metadata, column).orderBy(F.desc("count"), F.col(column)).limit(k)


def top_authors(metadata: DataFrame, k: int = 10) -> DataFrame:
    """``author, count`` for the ``k`` authors with most books."""
    return top_values(metadata, "author", k)


def normalized_language_distribution(metadata: DataFrame) -> DataFrame:
    """``language_key, count`` where the key is the trimmed, lower-cased value."""
    key = F.lower(F.regexp_replace(F.col("language"), r"^\s+|\s+$", ""))
    keyed = metadata.select(key.alias("language_key"))
    keyed = keyed.filter(F.col("language_key").isNotNull() & (F.col("language_key") != ""))
    return keyed.groupBy("language_key").agg(F.count("*").alias("count"))


def metadata_summary(metadata: DataFrame, k: int = 5) -> DataFrame:
    """Coverage counts with percentages, year range and the top ``k``
    languages and authors as ``section, item, value, pct``."""
    cov = metadata_coverage(metadata)
    total = F.col("total_books")
    items = ["total_books", "with_title", "with_author", "with_year", "with_language"]
    stack = F.explode(
        F.array(*[F.struct(F.lit(i).alias("item"), F.col(i).cast("bigint").alias("value")) for i in items])
    )
    coverage = cov.select(total, stack.alias("s")).select(
        F.lit("coverage").alias("section"),
        F.col("s.item").alias("item"),
        F.col("s.value").alias("value"),
        F.when(
            (F.col("s.item") != "total_books") & (total > 0),
            # Decimal arithmetic, so half-up rounding sees the exact ratio.
            F.round(F.col("s.value").cast("decimal(20,0)") * 100 / total.cast("decimal(20,0)"), 1).cast("double"),
        ).alias("pct"),
    )
    years = cov.filter(F.col("min_year").isNotNull()).select(
        F.explode(
            F.array(
                F.struct(F.lit("min_year").alias("item"), F.col("min_year").cast("bigint").alias("value")),
                F.struct(F.lit("max_year").alias("item"), F.col("max_year").cast("bigint").alias("value")),
            )
        ).alias("s")
    ).select(
        F.lit("year_range").alias("section"),
        F.col("s.item").alias("item"),
        F.col("s.value").alias("value"),
        F.lit(None).cast("double").alias("pct"),
    )

    def top(column: str, section: str) -> DataFrame:
        return top_values(metadata, column, k).select(
            F.lit(section).alias("section"),
            F.col(column).alias("item"),
            F.col("count").alias("value"),
            F.lit(None).cast("double").alias("pct"),
        )

    return coverage.unionByName(years).unionByName(top("language", "top_language")).unionByName(
        top("author", "top_author")
    )


# A label at the start of the text or right after an LF, in any case.
ANY_CASE_LABEL = r"(?:\A|(?<=\n))(?i:title|author|release date|language):"
# The same labels in their canonical case.
CANONICAL_LABEL = r"(?:\A|(?<=\n))(?:Title|Author|Release Date|Language):"


def header_anomalies(books: DataFrame) -> DataFrame:
    """Books whose header is missing, incomplete, miscased or has a year
    outside 1971-2026; one row per non-NULL book with at least one flag:
    ``file_name, no_header, missing_title, missing_author, missing_year,
    year_out_of_range, miscased_label``."""
    text = books.filter(F.col("text").isNotNull())
    md = text.select(
        "file_name",
        H.title("text").alias("title"),
        H.author("text").alias("author"),
        H.language("text").alias("language"),
        H.encoding("text").alias("encoding"),
        H.release_date("text").alias("release_date"),
        (F.regexp_count("text", F.lit(ANY_CASE_LABEL)) > F.regexp_count("text", F.lit(CANONICAL_LABEL))).alias(
            "miscased_label"
        ),
    )
    year = H.year_of(F.col("release_date"))
    flags = md.select(
        "file_name",
        (
            F.col("title").isNull()
            & F.col("author").isNull()
            & F.col("language").isNull()
            & F.col("encoding").isNull()
            & (F.col("release_date") == "")
        ).alias("no_header"),
        F.col("title").isNull().alias("missing_title"),
        F.col("author").isNull().alias("missing_author"),
        year.isNull().alias("missing_year"),
        F.coalesce((year < 1971) | (year > 2026), F.lit(False)).alias("year_out_of_range"),
        "miscased_label",
    )
    any_flag = (
        F.col("no_header")
        | F.col("missing_title")
        | F.col("missing_author")
        | F.col("missing_year")
        | F.col("year_out_of_range")
        | F.col("miscased_label")
    )
    return flags.filter(any_flag)


def encoding_mismatch(books: DataFrame) -> DataFrame:
    """Books declaring ASCII that hold non-ASCII characters, or holding
    U+FFFD: ``file_name, encoding, non_ascii, replacement``."""
    text = books.filter(F.col("text").isNotNull())
    enc = H.encoding("text")
    scored = text.select(
        "file_name",
        enc.alias("encoding"),
        F.regexp_count(F.col("text"), F.lit("[^\\x00-\\x7F]")).cast("bigint").alias("non_ascii"),
        F.regexp_count(F.col("text"), F.lit("\\x{FFFD}")).cast("bigint").alias("replacement"),
    )
    declared_ascii = F.lower(F.trim(F.col("encoding"))).isin("ascii", "us-ascii")
    return scored.filter((declared_ascii & (F.col("non_ascii") > 0)) | (F.col("replacement") > 0))


def author_profile(metadata: DataFrame) -> DataFrame:
    """Per exact author: books, dated books, first and last year, languages."""
    return (
        metadata.filter(F.col("author").isNotNull())
        .groupBy("author")
        .agg(
            F.count("*").alias("books"),
            F.count("year").alias("dated_books"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.countDistinct("language").alias("languages"),
        )
    )
