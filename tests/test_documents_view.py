"""The operators over a second corpus: the shared ``documents`` table with
headers prepended by a deterministic rule (the headers are made up for the
test: invented titles, "Writer N" authors, fixed release dates, languages
from the table and rotating encodings).  Expected figures were worked out
independently for the small scale."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quire.functions.header import inline_year
from quire.operators import metadata, network, similarity, wordcount
from quire.plans.similarity import sample_books
from tests.conftest import table_folder

BOOKS_VIEW = """
SELECT
  'book_' || lpad(CAST(doc_id AS STRING), 6, '0') || '.txt' AS file_name,
  CASE WHEN doc_id % 29 = 0 THEN ''
       ELSE 'Title: Volume ' || CAST(doc_id AS STRING) || chr(10) END
  || CASE WHEN doc_id % 23 = 0 THEN ''
          WHEN doc_id % 10 = 0 THEN 'Author: Writer ' || CAST(doc_id % 7 AS STRING) || chr(10)
          ELSE 'Author: Writer ' || CAST(doc_id % 401 AS STRING) || chr(10) END
  || CASE WHEN doc_id % 31 = 0 THEN ''
          ELSE CASE WHEN doc_id % 41 = 0 THEN 'Release date: ' ELSE 'Release Date: ' END
            || CASE WHEN doc_id % 37 = 0 THEN 'unknown'
                    ELSE 'March 1, ' || CAST(1971 + (doc_id * 13) % 47 AS STRING) END
            || ' [EBook #' || CAST(5000 + doc_id AS STRING) || ']' || chr(10) END
  || CASE WHEN doc_id % 43 = 0 THEN '' ELSE 'Language: ' || lang || chr(10) END
  || CASE WHEN doc_id % 11 = 0 THEN ''
          ELSE 'Character set encoding: '
            || CASE WHEN doc_id % 6 < 3 THEN 'ASCII' WHEN doc_id % 6 < 5 THEN 'UTF-8' ELSE 'ISO-8859-1' END
            || chr(10) END
  || text AS text
FROM documents
"""


@pytest.fixture(scope="module")
def books(spark):
    docs = spark.read.parquet(f"{table_folder('sf0.01')}/documents.parquet")
    docs.createOrReplaceTempView("documents")
    return spark.sql(BOOKS_VIEW).cache()


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(f"{table_folder('sf0.01')}/documents.parquet")


def _size_and_sum(counts):
    row = counts.agg(F.count("*").alias("n"), F.sum("count").alias("s")).first()
    return row.n, row.s


def test_word_counts(documents):
    assert _size_and_sum(wordcount.word_count_raw(documents)) == (93796, 390171)
    assert _size_and_sum(wordcount.word_count_clean(documents)) == (55897, 382043)


def test_metadata_reports(books):
    md = metadata.book_metadata(books)
    cov = metadata.metadata_coverage(md).first()
    assert tuple(cov) == (1000, 965, 956, 916, 976, 1971, 2017)
    assert metadata.books_per_year(md).count() == 47
    langs = {r.language: r["count"] for r in metadata.language_distribution(md).collect()}
    assert (langs["en"], langs["fr"], langs["de"], langs["es"]) == (605, 140, 127, 104)
    encs = {r.encoding: r["count"] for r in metadata.encoding_distribution(md).collect()}
    assert (encs["ASCII"], encs["UTF-8"], encs["ISO-8859-1"]) == (455, 303, 151)
    top = [(r.author, r["count"]) for r in metadata.top_authors(md).collect()]
    assert top == [("Writer 1", 17), ("Writer 2", 17), ("Writer 0", 16), ("Writer 3", 16), ("Writer 4", 16),
                   ("Writer 5", 16), ("Writer 6", 16), ("Writer 101", 3), ("Writer 102", 3), ("Writer 103", 3)]


def test_inline_years(books):
    row = books.select(inline_year("text").alias("y")).agg(F.count("y"), F.max("y")).first()
    assert tuple(row) == (943, 5999)


def test_network(books):
    dated = network.author_years(books)
    assert dated.count() == 902 and dated.select("author").distinct().count() == 396
    edges = network.influence_edges(dated, 10, 3)
    assert edges.count() == 59496
    metrics = network.author_metrics(dated, 10)
    out = [(r.author, r.out_degree) for r in network.top_influential(metrics).collect()]
    assert out == [("Writer 1", 389), ("Writer 2", 389), ("Writer 3", 386), ("Writer 5", 385), ("Writer 0", 383)]
    inn = [(r.author, r.in_degree) for r in network.top_influenced(metrics).collect()]
    assert inn == [("Writer 0", 391), ("Writer 6", 391), ("Writer 5", 388), ("Writer 3", 385), ("Writer 1", 384)]


def test_sampled_similarity(books):
    sample = sample_books(books, 50)
    tokens = similarity.token_rows(sample)
    row = tokens.agg(
        F.count("*"), F.sum(F.when(F.col("token") == "", 1).otherwise(0)), F.countDistinct("token")
    ).first()
    assert tuple(row) == (25105, 7801, 6952)
    tf = similarity.hashed_term_counts(sample)
    idf = similarity.idf_weights(tf, sample)
    assert similarity.tfidf_features(tf, idf).count() == 10310
    ranked = similarity.top_k_ranked(similarity.cosine_to_target(tf, idf, sample, "book_000000.txt"), 5)
    got = [(r.file_name, r.similarity) for r in ranked.orderBy("rank").collect()]
    assert got == [("book_000043.txt", 0.873707), ("book_000008.txt", 0.873556), ("book_000023.txt", 0.7963),
                   ("book_000029.txt", 0.777847), ("book_000003.txt", 0.77455)]
