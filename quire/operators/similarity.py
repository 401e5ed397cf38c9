"""Hashed TF-IDF and cosine similarity between books.

Tokens are hashed into ``num_features`` buckets by MLlib's ``HashingTF``
(MurmurHash3 x86_32 of the UTF-8 token, seed 42, non-negative modulo), so a
book's term counts are computed inside its row with no shuffle.  Vectors are
then handled in *long form* ``(file_name, bucket, value)``: the IDF fit is a
``groupBy(bucket)`` over at most ``num_features`` keys with partial
aggregation, and the IDF table itself has at most ``num_features`` rows, a
size bound that makes it safe to broadcast.  Cosine against one target joins
the target's (at most ``num_features``) weights, again broadcast by bound,
to every book on bucket.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.text import JAVA_SPACE, english_stop_words, similarity_text, with_similarity_tokens

NUM_FEATURES = 2000


def similarity_tokens(books: DataFrame) -> DataFrame:
    """``file_name, tokens``: ordered stop-word-filtered tokens per book."""
    return with_similarity_tokens(books.select("file_name", "text"), "text", "tokens").select("file_name", "tokens")


def token_rows(books: DataFrame) -> DataFrame:
    """Long form of :func:`similarity_tokens`: ``file_name, position, token``."""
    return similarity_tokens(books).select(
        "file_name", F.posexplode("tokens").alias("position", "token")
    ).select("file_name", F.col("position").cast("int").alias("position"), "token")


def _hashed(tokens: DataFrame, num_features: int, *columns: str) -> DataFrame:
    """``columns`` of ``tokens`` with ``idx, val``: the hash buckets of each row's ``tokens`` and their counts."""
    hashed = HashingTF(inputCol="tokens", outputCol="__tf", numFeatures=num_features).transform(tokens)
    sparse = hashed.select(*columns, F.unwrap_udt("__tf").alias("__v"))
    return sparse.select(
        *columns,
        F.col("__v.indices").alias("idx"),
        F.transform("__v.values", lambda n: n.cast("int")).alias("val"),
    )


def count_vectors(books: DataFrame, *columns: str, num_features: int = NUM_FEATURES) -> DataFrame:
    """``file_name, idx, val`` and ``columns`` of ``books``: token counts per hash
    bucket, made and kept in the book's own row."""
    return _hashed(with_similarity_tokens(books, "text", "tokens"), num_features, "file_name", *columns)


def vector_entries(vectors: DataFrame, *keys: str) -> DataFrame:
    """``keys, bucket, tf``: one row per non-empty bucket of each count vector."""
    return vectors.select(*keys, F.explode(F.arrays_zip("idx", "val")).alias("e")).select(
        *keys, F.col("e.idx").alias("bucket"), F.col("e.val").cast("bigint").alias("tf")
    )


def hashed_term_counts(books: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """``file_name, bucket, tf``: token count per hash bucket, one row per
    non-empty bucket of each book."""
    return vector_entries(count_vectors(books, num_features=num_features), "file_name")


def summed_vectors(entries: DataFrame, *keys: str) -> DataFrame:
    """``keys, idx, val``: the sum of the ``bucket, tf`` rows of each key as one vector."""
    summed = entries.groupBy(*keys, "bucket").agg(F.sum("tf").cast("int").alias("tf"))
    packed = summed.groupBy(*keys).agg(F.collect_list(F.struct("bucket", "tf")).alias("__e"))
    return packed.select(*keys, F.col("__e.bucket").alias("idx"), F.col("__e.tf").alias("val"))


def or_empty(*arrays: str) -> list[Column]:
    """The number ``arrays``, empty where they are missing."""
    return [F.coalesce(c, F.array().cast("array<int>")).alias(c) for c in arrays]


# Lines of a text whose offsets lie in the same span of this length are counted
# together, so that a very long text is shared among tasks.
SPAN = 1 << 20


def line_count_vectors(
    lines: DataFrame, key: str = "file_name", order: str = "byte_offset", num_features: int = NUM_FEATURES
) -> DataFrame:
    """``key, idx, val``: token counts of the text made by joining each key's
    lines with LF in ``order``, computed line by line so no text is ever
    assembled.  Lines equal in ``key`` and ``order`` are copies and count once.

    Splitting the joined text at every white-space character gives each
    line's tokens in turn, every line keeping its trailing empty tokens,
    except that the text's own trailing empty tokens are dropped: those after
    the last line holding a letter, and that line's trailing ones.

    A line is hashed where it is read, and only its counts travel: once to its
    span, where copies are dropped and the span is summed to one vector.  The
    spans' vectors then meet by key.  Empty tokens after a span's last word are
    summed apart, since they only count if a later span has a word."""
    cleaned = lines.select(key, order, similarity_text("text").alias("__s"))
    cleaned = cleaned.withColumn("__kept", F.regexp_replace("__s", JAVA_SPACE + "+$", ""))
    filled = F.col("__kept") != ""
    words = cleaned.select(
        key,
        order,
        filled.alias("__filled"),
        F.when(filled, F.split("__kept", JAVA_SPACE, -1)).otherwise(F.array().cast("array<string>")).alias("__words"),
        # a line without words has one empty token more than white space
        (F.length("__s") - F.length("__kept") + F.when(filled, 0).otherwise(1)).alias("__empty"),
    )
    remover = StopWordsRemover(inputCol="__words", outputCol="tokens", stopWords=english_stop_words(), caseSensitive=False)
    span = F.floor(F.col(order) / SPAN).alias("__span")
    counted = _hashed(remover.transform(words), num_features, key, order, "__filled", "__empty").select("*", span)
    once = counted.repartition(key, "__span").distinct()
    last = F.max(F.when(F.col("__filled"), F.col(order))).over(Window.partitionBy(key, "__span"))
    empty, trailing = F.lit(HashingTF(numFeatures=num_features).indexOf("")), F.lit(-1)
    inner = F.when(F.col(order) < F.col("__last"), empty).otherwise(trailing)
    entries = once.withColumn("__last", last).select(
        key,
        "__span",
        "__last",
        F.explode(F.concat(F.arrays_zip("idx", "val"), F.array(F.struct(inner.alias("idx"), F.col("__empty").alias("val"))))).alias("__e"),
    ).select(key, "__span", "__last", F.col("__e.idx").alias("bucket"), F.col("__e.val").alias("tf"))
    by_span = summed_vectors(entries, key, "__span", "__last").repartition(key)
    more = F.col("__span") < F.max(F.when(F.col("__last").isNotNull(), F.col("__span"))).over(Window.partitionBy(key))
    whole = vector_entries(by_span.withColumn("__more", more), key, "__more").filter(
        (F.col("tf") > 0) & ((F.col("bucket") != trailing) | F.col("__more"))
    )
    return summed_vectors(whole.withColumn("bucket", F.when(F.col("bucket") == trailing, empty).otherwise(F.col("bucket"))), key)


def line_term_counts(
    lines: DataFrame, key: str = "file_name", order: str = "byte_offset", num_features: int = NUM_FEATURES
) -> DataFrame:
    """``key, bucket, tf`` of :func:`line_count_vectors`."""
    return vector_entries(line_count_vectors(lines, key, order, num_features), key)


def idf_weights(term_counts: DataFrame, books: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """``bucket, doc_freq, idf`` for every bucket ``0..num_features-1``.

    ``m`` is the number of rows of ``books`` (books without tokens count),
    evaluated as a scalar subquery; ``idf = ln((m + 1) / (doc_freq + 1))``."""
    spark = term_counts.sparkSession
    m = books.select(F.count("*")).scalar()
    df = term_counts.groupBy("bucket").agg(F.count("*").alias("doc_freq"))
    all_buckets = spark.range(num_features).select(F.col("id").cast("int").alias("bucket"))
    full = all_buckets.join(df, "bucket", "left").select(
        "bucket", F.coalesce("doc_freq", F.lit(0).cast("bigint")).alias("doc_freq")
    )
    return full.select("bucket", "doc_freq", F.log((m + 1.0) / (F.col("doc_freq") + 1.0)).alias("idf"))


def bucket_weights(idf: DataFrame) -> np.ndarray:
    """The ``idf`` of every bucket in turn: at most ``num_features`` numbers."""
    return np.array([r.idf for r in idf.select("bucket", "idf").orderBy("bucket").collect()])


def tfidf_features(term_counts: DataFrame, idf: DataFrame, keep_zero: bool = False) -> DataFrame:
    """``file_name, bucket, weight = tf * idf``; zero weights dropped unless
    ``keep_zero``.  The IDF table has at most ``num_features`` rows."""
    w = term_counts.join(F.broadcast(idf.select("bucket", "idf")), "bucket").select(
        "file_name", "bucket", (F.col("tf") * F.col("idf")).alias("weight")
    )
    return w if keep_zero else w.filter(F.col("weight") != 0.0)


def vector_norms(weights: DataFrame) -> DataFrame:
    """``file_name, norm``: Euclidean norm of each book's weights."""
    return weights.groupBy("file_name").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))


def cosine_to_target(term_counts: DataFrame, idf: DataFrame, books: DataFrame, target: str) -> DataFrame:
    """``file_name, similarity`` for every book of ``books`` except ``target``.

    One pass over the term counts: each row is joined with a per-bucket table
    of ``(idf, target weight)`` (at most ``num_features`` rows, so broadcast by
    bound) and summed per book into the squared norm and the dot product with
    the target.  Books sharing no bucket with the target, and books with a
    zero vector, score 0.0."""
    idf_b = idf.select("bucket", "idf")
    target_w = (
        term_counts.filter(F.col("file_name") == target)
        .join(F.broadcast(idf_b), "bucket")
        .select("bucket", (F.col("tf") * F.col("idf")).alias("tw"))
    )
    tnorm = target_w.select(F.sqrt(F.sum(F.col("tw") * F.col("tw")))).scalar()
    per_bucket = idf_b.join(target_w, "bucket", "left").select(
        "bucket", "idf", F.coalesce("tw", F.lit(0.0)).alias("tw")
    )
    w = F.col("tf") * F.col("idf")
    per_book = (
        term_counts.join(F.broadcast(per_bucket), "bucket")
        .groupBy("file_name")
        .agg(F.sum(w * w).alias("nn"), F.sum(w * F.col("tw")).alias("dot"))
    )
    others = books.select("file_name").filter(F.col("file_name") != target)
    scored = others.join(per_book, "file_name", "left")
    denom = F.sqrt(F.col("nn")) * tnorm
    return scored.select(
        "file_name",
        F.when(denom > 0, F.col("dot") / denom).otherwise(F.lit(0.0)).alias("similarity"),
    )


def top_k_ranked(scores: DataFrame, k: int, score_col: str = "similarity", name_col: str = "file_name") -> DataFrame:
    """``rank, name, score`` for the ``k`` best rows, score rounded to 6
    decimals before ranking, ties by name ascending."""
    rounded = scores.select(name_col, F.round(F.col(score_col), 6).alias(score_col))
    best = rounded.orderBy(F.desc(score_col), F.col(name_col)).limit(k)
    # At most k rows reach the window.
    w = Window.orderBy(F.desc(score_col), F.col(name_col))
    return best.select(F.row_number().over(w).cast("int").alias("rank"), name_col, score_col)
