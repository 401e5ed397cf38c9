"""Column expressions for the three tokenizations used across the library.

All of them stay JVM-side (regex and array built-ins, or MLlib feature
transformers) so they run inside whole-stage code generation with no Python
round trip per row.

* raw words: maximal runs of characters other than space, tab, LF, CR and
  form feed.  Case, punctuation, vertical tab and non-ASCII stay in the word.
* clean words: delete every character that is not an ASCII letter or one of
  space, tab, LF, VT, FF, CR; lower-case; then split as raw words.  Vertical
  tab survives cleaning but does not separate words.
* similarity tokens: replace each run of non-letters by one space, lower-case,
  split at every single white-space character (empty tokens between adjacent
  separators stay, trailing ones go) and drop the default English stop words.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Word separators for raw and clean words: space, tab, LF, CR, FF (not VT).
WORD_RUN = r"[^ \t\n\r\f]+"
# Characters kept by the clean-word rule: ASCII letters and Java's \s set.
NOT_CLEAN_CHAR = r"[^a-zA-Z \t\n\x0B\f\r]"
# Runs replaced by one space on the similarity path.
NOT_LETTER_OR_SPACE_RUN = r"[^a-zA-Z \t\n\x0B\f\r]+"
# Java's \s: one separator of the similarity tokenizer.
JAVA_SPACE = r"[ \t\n\x0B\f\r]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(text: Column | str) -> Column:
    """Text with every non-letter, non-white-space character deleted, lower-cased."""
    # Deleting whole runs gives the same text as deleting each character, with
    # far fewer replacements.
    return F.lower(F.regexp_replace(_col(text), NOT_CLEAN_CHAR + "+", ""))


def raw_words(text: Column | str) -> Column:
    """array<string> of whitespace-delimited words, case and punctuation kept.

    NULL text gives NULL (explode then yields no rows)."""
    return F.regexp_extract_all(_col(text), F.lit(WORD_RUN), 0)


def clean_words(text: Column | str) -> Column:
    """array<string> of clean words of ``text`` (see module docstring)."""
    return F.regexp_extract_all(clean_text(text), F.lit(WORD_RUN), 0)


def similarity_text(text: Column | str) -> Column:
    """Runs of characters other than ASCII letters and white space become one
    space; the result is lower-cased."""
    return F.lower(F.regexp_replace(_col(text), NOT_LETTER_OR_SPACE_RUN, " "))


def split_java_space(s: Column) -> Column:
    """Split at every single white-space character like Java's ``String.split``:
    leading and inner empty tokens stay, trailing ones go, ``''`` gives
    ``['']`` and an all-space string gives ``[]``.  NULL gives ``[]``."""
    stripped = F.regexp_replace(s, JAVA_SPACE + "+$", "")
    return (
        F.when(s.isNull(), F.array().cast("array<string>"))
        .when(s == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, JAVA_SPACE, -1))
    )


def english_stop_words() -> list[str]:
    """Spark MLlib's default English stop-word list (181 words).

    Taken from the running JVM, or without one straight from the MLlib jar
    that ships with PySpark, where the list is a resource file."""
    try:
        return StopWordsRemover.loadDefaultStopWords("english")
    except AttributeError:
        return _stop_words_from_jar("english")


def _stop_words_from_jar(language: str) -> list[str]:
    import glob
    import os
    import zipfile

    import pyspark

    jars = glob.glob(os.path.join(os.path.dirname(pyspark.__file__), "jars", "spark-mllib_*.jar"))
    with zipfile.ZipFile(jars[0]) as jar:
        text = jar.read(f"org/apache/spark/ml/feature/stopwords/{language}.txt").decode("utf-8")
    return [w for w in text.splitlines() if w]


def with_similarity_tokens(df: DataFrame, text_col: str = "text", out_col: str = "tokens") -> DataFrame:
    """Add ``out_col``: the ordered similarity tokens of ``text_col`` with the
    default English stop words removed (case-insensitive, repeats kept)."""
    tmp = "__quire_words"
    words = df.withColumn(tmp, split_java_space(similarity_text(text_col)))
    remover = StopWordsRemover(inputCol=tmp, outputCol=out_col, stopWords=english_stop_words(), caseSensitive=False)
    return remover.transform(words).drop(tmp)
