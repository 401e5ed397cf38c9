"""Exact joins of texts by the overlap of their word shingles.

Two sets with a Jaccard similarity of at least ``t`` share at least ``t`` times the
size of either.  So if both are sorted in one order, they share a member among the
first ``size - ceil(t * size) + 1`` of each: the *prefix*.  Sorting by how many
sets hold a member puts phrases that everybody uses, such as licence notices, at
the end, where no pair is made from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.text import clean_words
from quire.sources.storage import materialize


def shingles(text: Column | str, size: int = 5) -> Column:
    """array<bigint>: sorted distinct hashes of all runs of ``size`` consecutive
    clean words; empty for fewer words and for NULL."""
    words = F.coalesce(clean_words(text), F.array().cast("array<string>"))
    # the words are an argument of a lambda, so that they are made once for each text
    runs = F.transform(
        F.array(words),
        lambda w: F.when(
            F.size(w) >= size,
            F.transform(F.sequence(F.lit(1), F.size(w) - (size - 1)), lambda i: F.xxhash64(*[F.get(w, i + (k - 1)) for k in range(size)])),
        ).otherwise(F.array().cast("array<bigint>")),
    )
    return F.array_sort(F.array_distinct(runs[0]))


def _set_key() -> Column:
    """128 bits for ``members``, from two hashes with different beginnings."""
    return F.struct(F.xxhash64("members").alias("a"), F.xxhash64(F.lit("set"), "members").alias("b"))


def _distinct_sets(sets: DataFrame) -> DataFrame:
    """``key, name, members, size``: one row per distinct non-empty set, named
    after the first of its owners."""
    filled = sets.where(F.size("members") > 0).withColumn("key", _set_key())
    return filled.groupBy("key").agg(F.min("name").alias("name"), F.first("members").alias("members")).withColumn("size", F.size("members"))


def _prefixes(sets: DataFrame, holding: DataFrame, min_overlap: float) -> DataFrame:
    """``key, size, member, rest`` for the prefix of each set, ``rest`` being the
    number of members after it in the common order."""
    held = sets.select("key", "size", F.explode("members").alias("member")).join(holding, "member")
    # members that no set of the other table has come first and only take up places, so they need no sorting
    of_set = Window.partitionBy("key")
    place = F.col("size") - F.count("*").over(of_set) + F.row_number().over(of_set.orderBy("sets", "member"))
    # a little less than the bound, so that rounding never shortens a prefix
    needed = F.ceil(F.col("size") * min_overlap - 1e-9)
    prefix = held.withColumn("place", place).where(F.col("place") <= F.col("size") - needed + 1)
    return prefix.select("key", "size", "member", (F.col("size") - F.col("place")).alias("rest"))


def best_set_matches(left: DataFrame, right: DataFrame, min_overlap: float) -> DataFrame:
    """``name, match, jaccard``: for each row of ``left(name, members)`` the row of
    ``right(name, members)`` whose set is most similar to its own.

    Equal similarities go to the first name; where none reaches ``min_overlap``,
    above 0 and at most 1, both are NULL.  Equal sets are compared once, so copies
    cost nothing, and pairs come only from rare members that both sets have among
    the first of their order.  Each is dropped when the sizes or the members that
    are left can't give the overlap, then confirmed on the whole sets."""
    if not 0 < min_overlap <= 1:
        raise ValueError(f"min_overlap must be above 0 and at most 1, got {min_overlap}")
    # stored, so that the members are made once and not again for each filter on them
    left, right = materialize(left), materialize(right)
    ours, theirs = materialize(_distinct_sets(left)), materialize(_distinct_sets(right))
    counts = [s.select(F.explode("members").alias("member")).groupBy("member").agg(F.count("*").alias("sets")) for s in (ours, theirs)]
    # both sides have to be sorted by the same numbers; a member of one side only never makes a pair
    both = counts[0].join(counts[1].withColumnRenamed("sets", "others"), "member")
    holding = materialize(both.select("member", (F.col("sets") + F.col("others")).alias("sets")))

    a = _prefixes(ours, holding, min_overlap).select("member", F.struct("key", "size", "rest").alias("a"))
    b = _prefixes(theirs, holding, min_overlap).select("member", F.struct("key", "size", "rest").alias("b"))
    sizes_fit = F.least("a.size", "b.size") >= F.greatest("a.size", "b.size") * min_overlap - 1e-9
    # the first common member has the most members after it
    possible = F.max(F.least("a.rest", "b.rest") + 1)
    total = F.col("size_a") + F.col("size_b")
    pairs = (
        a.join(b, "member")
        .where(sizes_fit)
        .groupBy(F.col("a.key").alias("key_a"), F.col("b.key").alias("key_b"), F.col("a.size").alias("size_a"), F.col("b.size").alias("size_b"))
        .agg(possible.alias("possible"))
        .where(F.col("possible") * (1 + min_overlap) >= total * min_overlap - 1e-6)
    )
    common = F.size(F.array_intersect("members_a", "members_b"))
    scored = (
        pairs.join(ours.select(F.col("key").alias("key_a"), F.col("members").alias("members_a")), "key_a")
        .join(theirs.select(F.col("key").alias("key_b"), F.col("name").alias("match"), F.col("members").alias("members_b")), "key_b")
        .select("key_a", "match", common.alias("common"), total.alias("total"))
        .select("key_a", "match", (F.col("common") / (F.col("total") - F.col("common"))).alias("jaccard"))
    )
    best = scored.where(F.col("jaccard") >= min_overlap).groupBy("key_a").agg(F.min(F.struct((-F.col("jaccard")).alias("distance"), "match")).alias("best"))
    named = best.select(F.col("key_a").alias("key"), F.col("best.match").alias("match"), (-F.col("best.distance")).alias("jaccard"))
    return left.select("name", _set_key().alias("key")).join(named, "key", "left").select("name", "match", "jaccard")
