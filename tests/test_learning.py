"""Language identification measured on held-out books, and clustering
checked for coverage and stability."""

from __future__ import annotations

from pyspark.sql import functions as F

from quire.operators import learning
from quire.plans import corpus
from quire.sources.tables import read_books
from tests.conftest import table_folder


def test_language_identifier_generalizes(spark):
    books = read_books(spark, table_folder("sf0.1"))
    examples = learning.language_examples(books).cache()
    train, test = examples.randomSplit([0.7, 0.3], seed=5)
    model = learning.fit_language_model(train)
    scored = learning.predict_language(model, test).join(
        test.select("file_name", "label", F.size("words").alias("n")), "file_name"
    )
    judged = scored.filter(F.col("label").isNotNull() & (F.col("n") >= 200))
    row = judged.agg(F.avg((F.col("language") == F.col("label")).cast("double")).alias("acc"), F.count("*").alias("n")).first()
    assert row.n > 20 and row.acc >= 0.95


def test_language_identification_covers_every_book(spark):
    folder = table_folder("odd")
    got = corpus.language_identification(spark, folder)
    names = {r.file_name for r in read_books(spark, folder).filter(F.col("text").isNotNull()).collect()}
    rows = got.collect()
    assert {r.file_name for r in rows} == names and len(rows) == len(names)
    assert {r.language for r in rows} <= set(learning.LANGUAGES)


def test_language_lines_are_hidden_from_the_model(spark):
    books = spark.createDataFrame(
        [("a", "Language: French\nle la les\n"), ("b", "x\nLanguage: German\nder die das")], "file_name string, text string"
    )
    got = {r.file_name: (r.words, r.label) for r in learning.language_examples(books).collect()}
    assert got["a"] == (["le", "la", "les"], "french")
    assert got["b"] == (["x", "der", "die", "das"], "german")


def test_book_clusters_cover_every_book(spark):
    folder = table_folder("sf0.01")
    first = {r.file_name: r.cluster for r in corpus.book_clusters(spark, folder).collect()}
    again = {r.file_name: r.cluster for r in corpus.book_clusters(spark, folder).collect()}
    assert set(first) == {r.file_name for r in read_books(spark, folder).collect()}
    assert first == again
    assert set(first.values()) <= set(range(-1, 6))


def test_book_clusters_are_topical(spark):
    # Books are written in six languages; topical clusters should not mix them.
    folder = table_folder("sf0.1")
    clusters = corpus.book_clusters(spark, folder)
    labels = learning.language_examples(read_books(spark, folder)).select("file_name", "label")
    counts = clusters.join(labels, "file_name").filter("label IS NOT NULL").groupBy("cluster", "label").count()
    rows = counts.collect()
    total = sum(r["count"] for r in rows)
    majority = {}
    for r in rows:
        majority[r.cluster] = max(majority.get(r.cluster, 0), r["count"])
    assert sum(majority.values()) >= 0.9 * total


def test_books_without_weights_have_no_cluster(spark):
    # in a corpus of one book every word is in all books, so all weights are 0
    vectors = learning.tfidf_vectors(spark.createDataFrame([("a", "red fox"), ("b", "red fox")], "file_name string, text string"))
    model, clusters = learning.cluster_books(vectors)
    assert model is None and {tuple(r) for r in clusters.collect()} == {("a", -1), ("b", -1)}
