"""Words that keep company: pairs that are adjacent more often than chance explains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import clean_words
from quire.sources.storage import materialize


def pair_counts(books: DataFrame) -> DataFrame:
    """``first_word, second_word, count``: two consecutive clean words of one book,
    across line ends."""
    words = books.select(clean_words("text").alias("w")).where(F.size("w") >= 2)
    # the last word is paired with nothing
    pairs = F.arrays_zip(F.col("w").alias("first_word"), F.slice("w", 2, F.size("w") - 1).alias("second_word"))
    rows = words.select(F.inline(pairs)).toDF("first_word", "second_word").where(F.col("second_word").isNotNull())
    return rows.groupBy("first_word", "second_word").agg(F.count("*").alias("count"))


def _part(observed: Column, row: Column, column: Column, total: float) -> Column:
    """A cell's share of the log-likelihood ratio; an empty cell has none."""
    return F.when(observed > 0, observed * F.log(observed * total / (row * column))).otherwise(0.0)


def collocations(books: DataFrame, min_score: float = 10.83) -> DataFrame:
    """``first_word, second_word, count, score`` for pairs of adjacent words that
    occur together more often than their separate frequencies explain.

    ``score`` is the log-likelihood ratio of the 2x2 table that sorts all pairs by
    whether their first and second words are these; above 10.83, chance explains
    less than one pair in a thousand.  Both totals of a word come from the counts
    of its pairs, so the text is read once and a word that is everywhere adds one
    row for each distinct neighbour."""
    pairs = materialize(pair_counts(books))
    total = float(pairs.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0])
    firsts = pairs.groupBy("first_word").agg(F.sum("count").cast("double").alias("r"))
    seconds = pairs.groupBy("second_word").agg(F.sum("count").cast("double").alias("c"))
    table = pairs.join(firsts, "first_word").join(seconds, "second_word")
    both, r, c = F.col("count").cast("double"), F.col("r"), F.col("c")
    score = 2 * (
        _part(both, r, c, total)
        + _part(r - both, r, total - c, total)
        + _part(c - both, total - r, c, total)
        + _part(total - r - c + both, total - r, total - c, total)
    )
    above_chance = table.where(both * total > r * c)
    return above_chance.select("first_word", "second_word", "count", score.alias("score")).where(F.col("score") >= min_score)
