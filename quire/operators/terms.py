"""Word-level statistics over stored books: postings, n-grams, unhashed
TF-IDF, lengths and word counts by language and year.

Each book is tokenized inside its own row; every count is a ``groupBy`` with
partial aggregation, so a word that occurs everywhere adds one row per map
task to the shuffle rather than one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions import header as H
from quire.functions.text import NOT_CLEAN_CHAR, clean_words, raw_words
from quire.sources.storage import materialize


def book_words(books: DataFrame, *keep: str) -> DataFrame:
    """One row per clean word occurrence: ``*keep, word``."""
    return books.select(*keep, F.explode(clean_words("text")).alias("word"))


def inverted_index(books: DataFrame) -> DataFrame:
    """Postings ``word, file_name, count``: occurrences of each clean word in
    each book it occurs in."""
    return book_words(books, "file_name").groupBy("word", "file_name").agg(F.count("*").alias("count"))


def ngram_counts(books: DataFrame, n: int = 2) -> DataFrame:
    """``ngram, count``: runs of ``n`` adjacent clean words inside one book
    (across line ends, never across books), joined by one space."""
    if n < 1:
        raise ValueError(f"n must be at least 1, got {n}")
    words = books.select(clean_words("text").alias("w")).filter(F.size("w") >= n)
    # Each start position i yields words i .. i+n-1 joined by one space; a
    # higher-order function keeps this inside generated JVM code.
    grams = F.transform(
        F.sequence(F.lit(1), F.size("w") - (n - 1)), lambda i: F.array_join(F.slice("w", i, n), " ")
    )
    return words.select(F.explode(grams).alias("ngram")).groupBy("ngram").agg(F.count("*").alias("count"))


def term_weights(books: DataFrame) -> DataFrame:
    """Unhashed TF-IDF ``file_name, word, tfidf`` with
    ``tfidf = tf * ln((m + 1) / (df + 1))``; zero weights stay.

    ``df`` is a partial aggregate over the postings joined back on ``word``.
    A word found in every book then reaches the reducer as one row per map
    task, and its postings side of the join is a skewed partition that
    adaptive execution splits, instead of one window partition holding a row
    for every book."""
    m = books.select(F.count("*")).scalar()
    postings = materialize(inverted_index(books))
    return with_document_frequency(postings).select(
        "file_name", "word", (F.col("count") * F.log((m + 1.0) / (F.col("df") + 1.0))).alias("tfidf")
    )


def with_document_frequency(postings: DataFrame) -> DataFrame:
    """Adds ``df``, the number of postings (books) of each word."""
    df = postings.groupBy("word").agg(F.count("*").alias("df"))
    return postings.join(df, "word")


def top_terms_per_book(books: DataFrame, k: int = 10) -> DataFrame:
    """Each book's ``k`` highest-weighted words: ``file_name, rank, word,
    tfidf``, ties by word.  The rank filter lets Spark keep only the top
    ``k`` per book before the shuffle on ``file_name``."""
    w = Window.partitionBy("file_name").orderBy(F.desc("tfidf"), F.col("word"))
    ranked = term_weights(books).withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select("file_name", F.col("rank").cast("int").alias("rank"), "word", "tfidf")


def book_lengths(books: DataFrame) -> DataFrame:
    """``file_name, chars, line_feeds, raw_words, clean_words``; NULL text
    gives NULLs, empty text zeros."""
    t = F.col("text")

    def guarded(c: Column) -> Column:
        return F.when(t.isNotNull(), c.cast("bigint"))

    return books.select(
        "file_name",
        guarded(F.length(t)).alias("chars"),
        guarded(F.length(t) - F.length(F.replace(t, F.lit("\n"), F.lit("")))).alias("line_feeds"),
        guarded(F.size(raw_words(t))).alias("raw_words"),
        guarded(F.size(clean_words(t))).alias("clean_words"),
    )


def word_count_by_language(books: DataFrame) -> DataFrame:
    """``language, word, count`` over books that declare a language (exact value)."""
    tagged = books.select("text", H.language("text").alias("language")).filter(F.col("language").isNotNull())
    return book_words(tagged, "language").groupBy("language", "word").agg(F.count("*").alias("count"))


def word_frequency_by_year(books: DataFrame) -> DataFrame:
    """``year, word, count`` over books with a release year."""
    tagged = books.select("text", H.year_of(H.release_date("text")).alias("year")).filter(F.col("year").isNotNull())
    return book_words(tagged, "year").groupBy("year", "word").agg(F.count("*").alias("count"))


def word_count_by_decade(books: DataFrame) -> DataFrame:
    """``decade, word, count`` over books with a release year; 1999 is in 1990."""
    tagged = books.select("text", H.year_of(H.release_date("text")).alias("year")).filter(F.col("year").isNotNull())
    decade = (F.col("year") - F.col("year") % 10).alias("decade")
    words = book_words(tagged.select("text", decade), "decade")
    return words.groupBy("decade", "word").agg(F.count("*").alias("count"))


def word_first_year(books: DataFrame) -> DataFrame:
    """``word, first_year, dated_books``: earliest release year of a book
    using the word, and how many dated books use it."""
    tagged = books.select("file_name", "text", H.year_of(H.release_date("text")).alias("year"))
    tagged = tagged.filter(F.col("year").isNotNull())
    # Distinct words per book inside the row, so the shuffle carries each
    # (word, book) once.
    per_book = tagged.select("file_name", "year", F.explode(F.array_distinct(clean_words("text"))).alias("word"))
    return per_book.groupBy("word").agg(
        F.min("year").alias("first_year"),
        F.count("*").alias("dated_books"),
    )


def clean_term(term: str) -> str:
    """A search term under the clean-word rule (non-letters deleted, lower-cased)."""
    import re

    return re.sub(NOT_CLEAN_CHAR.replace(r"\x0B", "\x0b"), "", term).lower()


def word_search(books: DataFrame, terms: list[str]) -> DataFrame:
    """Books containing every term: ``file_name, score`` where ``score`` sums
    the terms' unhashed TF-IDF in that book."""
    if not terms:
        raise ValueError("terms must be a non-empty list")
    wanted = sorted({clean_term(t) for t in terms})
    m = books.select(F.count("*")).scalar()
    hits = book_words(books, "file_name").filter(F.col("word").isin(wanted))
    postings = materialize(hits.groupBy("word", "file_name").agg(F.count("*").alias("count")))
    weighted = with_document_frequency(postings).select(
        "file_name", "word", (F.col("count") * F.log((m + 1.0) / (F.col("df") + 1.0))).alias("w")
    )
    per_book = weighted.groupBy("file_name").agg(F.count("*").alias("n"), F.sum("w").alias("score"))
    return per_book.filter(F.col("n") == len(wanted)).select("file_name", "score")
