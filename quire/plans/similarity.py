"""Hashed TF-IDF similarity queries over ``book_texts`` in a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import math

import numpy as np
from pyspark.ml.clustering import KMeans

from quire.functions import header as H
from quire.functions.paths import base_name, is_book_file
from quire.operators import learning
from quire.operators import neighbors as N
from quire.operators import similarity as S
from quire.sources.storage import materialize, work_dir
from quire.sources.tables import read_books, read_table, spread


def similarity_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return S.token_rows(read_books(spark, folder))


def hashed_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    return S.hashed_term_counts(read_books(spark, folder))


def idf_weights(spark: SparkSession, folder: str) -> DataFrame:
    books = read_books(spark, folder)
    return S.idf_weights(S.hashed_term_counts(books), books)


def corpus_weights(books: DataFrame, keep_zero: bool = False) -> DataFrame:
    """TF-IDF weights of ``books`` with IDF fitted on the same books."""
    tf = materialize(S.hashed_term_counts(books))
    return S.tfidf_features(tf, S.idf_weights(tf, books), keep_zero)


def tfidf_features(spark: SparkSession, folder: str) -> DataFrame:
    return corpus_weights(read_books(spark, folder))


def resolve_target(books: DataFrame, target: str | None) -> str:
    """The named target, or the smallest ``file_name``; unknown names raise."""
    names = books.select("file_name")
    if target is None:
        row = names.agg(F.min("file_name")).first()
        if row is None or row[0] is None:
            raise ValueError("the corpus is empty, so there is no target book")
        return row[0]
    if names.filter(F.col("file_name") == target).limit(1).count() == 0:
        raise ValueError(f"unknown target book: {target!r}")
    return target


def scores_against(books: DataFrame, target: str | None) -> DataFrame:
    """Cosine of every book but the target, IDF fitted on ``books``.

    The term counts are materialized once: the IDF fit, the target's weights
    and the scoring pass all read them."""
    name = resolve_target(books, target)
    tf = materialize(S.hashed_term_counts(books))
    return S.cosine_to_target(tf, S.idf_weights(tf, books), books, name)


def cosine_to_target(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return scores_against(read_books(spark, folder), target)


def top_similar_books(spark: SparkSession, folder: str, target: str | None = None, k: int = 5) -> DataFrame:
    return S.top_k_ranked(scores_against(read_books(spark, folder), target), k)


def sample_books(books: DataFrame, n: int | None) -> DataFrame:
    """The ``n`` smallest ``file_name`` values (all books when ``n`` is None).

    The names are chosen from a name-only scan; only the chosen texts are then
    read, so the rest of the corpus never leaves the scan."""
    if n is None:
        return books
    chosen = books.select("file_name").orderBy("file_name").limit(n)
    return books.join(chosen, "file_name", "left_semi")


def limit_books(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    """The ``n`` stored books with the smallest names: the similarity sample."""
    return sample_books(read_table(spark, folder, "book_texts", ["file_name", "text"]), n)


def tfidf_similarity(
    spark: SparkSession, folder: str, n: int | None = 50, target: str | None = None, k: int = 5
) -> DataFrame:
    """Top ``k`` books of a sample of ``n`` most similar to the target, with
    IDF fitted on the sample only."""
    books = read_table(spark, folder, "book_texts", ["file_name", "text"])
    sample = materialize(spread(sample_books(books, n)))
    return S.top_k_ranked(scores_against(sample, target), k)


def similar_books_all(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Every book's ``k`` nearest other books: ``file_name, rank, neighbor,
    similarity``.  Books with a zero vector get neighbours at 0.0."""
    vectors = materialize(S.count_vectors(read_books(spark, folder)))
    idf = S.bucket_weights(S.idf_weights(S.vector_entries(vectors), vectors))
    ranked = N.top_k_within(vectors.withColumnRenamed("file_name", "key"), k, S.NUM_FEATURES, weights=idf)
    return ranked.select(F.col("key").alias("file_name"), "rank", "neighbor", "similarity")


def author_similarity(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """For each author, the ``k`` other authors whose summed book vectors are
    most similar: ``author, rank, other_author, similarity``."""
    books = read_books(spark, folder).withColumn("author", H.author("text"))
    vectors = materialize(S.count_vectors(books, "author"))
    idf = S.bucket_weights(S.idf_weights(S.vector_entries(vectors), vectors))
    # An author's summed book vectors are the weights of the summed counts.
    named = vectors.filter(F.col("author").isNotNull())
    summed = S.summed_vectors(S.vector_entries(named.repartition("author"), "author"), "author")
    authors = named.select("author").distinct().join(summed, "author", "left").select(
        F.col("author").alias("key"), *S.or_empty("idx", "val")
    )
    ranked = N.top_k_within(materialize(authors), k, S.NUM_FEATURES, weights=idf)
    return ranked.select(F.col("key").alias("author"), "rank", F.col("neighbor").alias("other_author"), "similarity")


def landed_book_neighbors(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """For each landed book (current edition), the ``k`` most similar stored
    books: ``file_name, rank, stored_file_name, similarity``.

    IDF is fitted once on the stored corpus, saved, and read back to weight
    both sides; landed books never change it.  Landed term counts come from
    the editions' lines (:func:`quire.operators.similarity.line_count_vectors`)."""
    from quire.sources import landing as L
    from quire.sources.tables import read_lines

    stored = read_books(spark, folder)
    right = materialize(S.count_vectors(stored))
    path = work_dir(spark, "stored-idf")
    S.idf_weights(S.vector_entries(right), right).write.parquet(path)
    idf = spark.read.parquet(path)
    # Every landed file is counted where its lines are read, so that choosing the
    # current editions moves one vector per file and no lines.
    lines = read_lines(spark, folder)
    books = lines.filter(is_book_file(base_name(F.col("file_path"))))
    counts = S.line_count_vectors(books.select("file_path", "byte_offset", "text").filter(F.col("text") != ""), "file_path")
    left = L.current_edition_files(lines).join(counts, "file_path", "left").select(
        F.col("file_name").alias("key"), *S.or_empty("idx", "val")
    )
    ranked = N.top_k_neighbors(
        materialize(left),
        right.withColumnRenamed("file_name", "key"),
        k,
        S.NUM_FEATURES,
        exclude_same_key=False,
        weights=S.bucket_weights(idf),
    )
    return ranked.select(
        F.col("key").alias("file_name"), "rank", F.col("neighbor").alias("stored_file_name"), "similarity"
    )


def approx_similar_books(
    spark: SparkSession, folder: str, k: int = 5, probe_share: float = 0.05, min_probe: int = 3, seed: int = 1
) -> DataFrame:
    """Approximate ``k`` nearest books for every book with an inverted-file
    index: spherical k-means splits the unit TF-IDF vectors into about
    sqrt(n) clusters, each book is compared only with the books of its
    ``max(min_probe, probe_share * clusters)`` nearest clusters, and the
    reported similarity is the exact cosine of the pair.  Books without any
    weighted term have no direction: every other book scores 0.0 against
    them, so their neighbours are the ``k`` smallest other names."""
    books = read_books(spark, folder)
    all_vectors = materialize(learning.tfidf_vectors(books))
    vectors = learning.nonzero(all_vectors)
    n = vectors.count()
    if n == 0:
        return spark.createDataFrame([], "file_name string, neighbor string, similarity double")
    n_clusters = min(1024, max(1, round(math.sqrt(n))))
    n_probe = max(min_probe, math.ceil(probe_share * n_clusters))
    km = KMeans(featuresCol="features", k=n_clusters, seed=seed, maxIter=20, distanceMeasure="cosine")
    model = km.fit(vectors)
    arrays = model.transform(vectors).select(
        F.col("file_name").alias("key"),
        F.unwrap_udt("features").indices.alias("idx"),
        F.unwrap_udt("features")["values"].alias("val"),
        F.col("prediction").cast("int").alias("group"),
    )
    arrays = materialize(arrays)
    queries = N.nearest_centroids(arrays.drop("group"), np.array(model.clusterCenters()), n_probe)
    # Books without direction form their own group, scored against the k + 1
    # smallest names (a bounded side) with empty vectors: all ties at 0.0.
    empty_idx, empty_val = F.array().cast("array<int>"), F.array().cast("array<double>")
    zero = all_vectors.join(vectors.select("file_name"), "file_name", "left_anti").select(
        F.col("file_name").alias("key"), empty_idx.alias("idx"), empty_val.alias("val"), F.array(F.lit(-1)).alias("groups")
    )
    first_names = all_vectors.select(F.col("file_name").alias("key")).orderBy("key").limit(k + 1).select(
        "key", empty_idx.alias("idx"), empty_val.alias("val"), F.lit(-1).alias("group")
    )
    ranked = N.top_k_neighbors(
        materialize(queries.unionByName(zero)),
        arrays.unionByName(first_names),
        k,
        S.NUM_FEATURES,
        exclude_same_key=True,
        grouped=True,
        round_output=False,
    )
    return ranked.select(F.col("key").alias("file_name"), "neighbor", "similarity")
