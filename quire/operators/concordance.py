"""Every occurrence of a phrase with the words around it."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import WORD_RUN

_SEPARATORS = r"[ \t\n\r\f]+"


def _plain(words: Column) -> Column:
    """Words separated by single spaces, reduced to their lower-case ASCII letters.
    A word without letters leaves its two spaces, so word numbers stay."""
    return F.lower(F.regexp_replace(words, "[^a-zA-Z ]+", ""))


def phrase_forms(phrase: str) -> list[str]:
    """The words of ``phrase`` as they are compared; each needs a letter."""
    words = re.findall(WORD_RUN, phrase)
    forms = ["".join(c for c in word if c.isascii() and c.isalpha()).lower() for word in words]
    if not forms or "" in forms:
        raise ValueError(f"a phrase needs words with letters, got {phrase!r}")
    return forms


def phrase_concordance(books: DataFrame, phrase: str, width: int = 5) -> DataFrame:
    """``file_name, position, before, match, after`` for each place in
    ``books(file_name, text)`` where the words of ``phrase`` follow each other.

    Case, punctuation and line ends don't matter; a word without letters breaks
    the phrase.  ``position`` numbers the words of a book from 0, and ``before``
    and ``after`` hold up to ``width`` words as they are written.  Overlapping
    places all count.  NULL texts give no row."""
    forms = phrase_forms(phrase)
    size = len(forms)
    if width < 0:
        raise ValueError(f"width must not be negative, got {width}")
    text = F.trim(F.regexp_replace("text", _SEPARATORS, " "))
    # a phrase that isn't there as a plain string spares the search word by word
    split = books.select("file_name", text.alias("text")).withColumn("plain", _plain(F.col("text"))).where(F.contains("plain", F.lit(" ".join(forms))))
    words = split.select("file_name", F.split("text", " ").alias("w"), F.split("plain", " ").alias("p"))

    def here(i: Column) -> Column:
        return reduce(Column.__and__, [F.get("p", i + k) == form for k, form in enumerate(forms)])

    def around(i: Column) -> Column:
        def cut(start: Column, count: Column | int) -> Column:
            return F.array_join(F.slice("w", start + 1, F.lit(count) if isinstance(count, int) else count), " ")

        first = F.greatest(i - width, F.lit(0))
        return F.struct(
            i.cast("bigint").alias("position"), cut(first, i - first).alias("before"), cut(i, size).alias("match"), cut(i + size, width).alias("after")
        )

    # only the few words around each place leave the row, never the whole list
    places = F.filter(F.sequence(F.lit(0), F.size("p") - 1), here)
    return words.select("file_name", F.inline(F.transform(places, around)))
