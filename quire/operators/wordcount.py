"""Corpus word frequencies.

Lines are exploded into words and counted with ``groupBy(word).count()``:
Spark aggregates partially inside each map task (the combiner), so a hot word
such as ``the`` sends one row per task through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import clean_words, raw_words


def explode_words(df: DataFrame, words, out_col: str = "word") -> DataFrame:
    """One row per element of the array column ``words``."""
    return df.select(F.explode(words).alias(out_col))


def count_words(words: DataFrame, word_col: str = "word") -> DataFrame:
    """``word, count`` over a one-word-per-row DataFrame."""
    return words.groupBy(word_col).agg(F.count("*").alias("count"))


def word_count_raw(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """Case-sensitive frequency of whitespace-delimited words: ``word, count``."""
    return count_words(explode_words(lines, raw_words(text_col)))


def word_count_clean(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """Frequency of clean words (ASCII letters only, lower-cased): ``word, count``."""
    return count_words(explode_words(lines, clean_words(text_col)))


def word_count_lines(word_counts: DataFrame) -> DataFrame:
    """Unquoted ``word<TAB>count`` lines sorted by the word's bytes.

    ``orderBy`` range-partitions, so the part files read in name order form
    one sorted listing."""
    return word_counts.orderBy("word").select(
        F.concat_ws("\t", F.col("word"), F.col("count").cast("string")).alias("value")
    )


def write_word_counts(word_counts: DataFrame, path: str) -> None:
    """Write ``word<TAB>count`` text files; fails if ``path`` already exists."""
    word_count_lines(word_counts).write.mode("errorifexists").text(path)
