"""Names that are written in several ways."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.shipping import ship_by_value

ship_by_value(__name__)

_SPACE = " \t\n\x0b\f\r"


def name_key(name: str) -> str:
    """``name`` in composed Unicode form, lower-cased, without outer white space."""
    return unicodedata.normalize("NFC", name).lower().strip(_SPACE)


def _keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.assign(name_key=batch["author"].map(name_key))


def author_name_variants(books: DataFrame) -> DataFrame:
    """``file_name, author, name_key, spelling_books`` for each book whose author's
    name occurs in several spellings.

    ``books`` has ``file_name, author``.  Spellings are one name when they differ
    only in case, outer white space or Unicode form; ``spelling_books`` counts the
    books with exactly this one.  Each distinct spelling is normalized once, so
    Python sees names, not books.  NULL and blank authors are left out."""
    spellings = books.where(F.col("author").isNotNull()).groupBy("author").agg(F.count("*").alias("spelling_books"))
    keyed = spellings.mapInPandas(_keys, "author string, spelling_books long, name_key string").where("name_key != ''")
    # a spelling that is its name's only one is the least and the greatest
    several = keyed.groupBy("name_key").agg(F.min("author").alias("a"), F.max("author").alias("b")).where("a != b").select("name_key")
    variants = keyed.join(several, "name_key")
    return books.join(variants, "author").select("file_name", "author", "name_key", "spelling_books")
