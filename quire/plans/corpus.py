"""Queries over the stored corpus ``book_texts`` in a table folder.

Every function takes ``(spark, folder)`` and returns a DataFrame; nothing is
collected.  They compose the operators of :mod:`quire.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.functions import header as H
from quire.operators import collocations as pairs
from quire.operators import concordance, duplicates, learning, metadata, names, terms
from quire.sources.storage import materialize, work_dir
from quire.sources.tables import read_books


def _metadata(spark: SparkSession, folder: str) -> DataFrame:
    return metadata.book_metadata(read_books(spark, folder))


def corpus_size(spark: SparkSession, folder: str) -> DataFrame:
    """Number of stored books."""
    return metadata.corpus_size(read_books(spark, folder))


def book_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Title, author, year, language, encoding and release date of each book."""
    return _metadata(spark, folder)


def inline_release_year(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, year`` from the first four digits on the Release Date line."""
    books = read_books(spark, folder)
    return books.select("file_name", H.inline_year("text").alias("year"))


def metadata_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return metadata.metadata_coverage(_metadata(spark, folder))


def books_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return metadata.books_per_year(_metadata(spark, folder))


def language_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return metadata.language_distribution(_metadata(spark, folder))


def encoding_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return metadata.encoding_distribution(_metadata(spark, folder))


def top_authors(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return metadata.top_authors(_metadata(spark, folder), k)


def metadata_summary(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return metadata.metadata_summary(materialize(_metadata(spark, folder)), k)


def normalized_language_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return metadata.normalized_language_distribution(_metadata(spark, folder))


def header_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return metadata.header_anomalies(read_books(spark, folder))


def encoding_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return metadata.encoding_mismatch(read_books(spark, folder))


def author_profile(spark: SparkSession, folder: str) -> DataFrame:
    return metadata.author_profile(_metadata(spark, folder))


def exact_duplicate_books(spark: SparkSession, folder: str) -> DataFrame:
    return duplicates.exact_duplicate_books(read_books(spark, folder))


def inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    return terms.inverted_index(read_books(spark, folder))


def ngram_counts(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    return terms.ngram_counts(read_books(spark, folder), n)


def tfidf_terms(spark: SparkSession, folder: str) -> DataFrame:
    return terms.term_weights(read_books(spark, folder))


def top_terms_per_book(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return terms.top_terms_per_book(read_books(spark, folder), k)


def book_lengths(spark: SparkSession, folder: str) -> DataFrame:
    return terms.book_lengths(read_books(spark, folder))


def word_count_by_language(spark: SparkSession, folder: str) -> DataFrame:
    return terms.word_count_by_language(read_books(spark, folder))


def word_frequency_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return terms.word_frequency_by_year(read_books(spark, folder))


def word_first_year(spark: SparkSession, folder: str) -> DataFrame:
    return terms.word_first_year(read_books(spark, folder))


def word_count_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Clean word counts per release decade."""
    return terms.word_count_by_decade(read_books(spark, folder))


def collocations(spark: SparkSession, folder: str, min_score: float = 10.83) -> DataFrame:
    """Adjacent words that occur together more often than chance explains."""
    return pairs.collocations(read_books(spark, folder), min_score)


def phrase_concordance(spark: SparkSession, folder: str, phrase: str = "of the", width: int = 5) -> DataFrame:
    """Every occurrence of ``phrase`` with ``width`` words on both sides."""
    return concordance.phrase_concordance(read_books(spark, folder), phrase, width)


def author_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Books whose author is also written in another way."""
    return names.author_name_variants(materialize(_metadata(spark, folder).select("file_name", "author")))


def title_continuations(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, title, full_title`` for titles that go on in indented lines."""
    return metadata.title_continuations(read_books(spark, folder))


def book_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, text, has_begin, has_end``: each book without its header and closing notice."""
    return metadata.book_bodies(read_books(spark, folder))


# Default search: the two most common English function words in the corpus.
DEFAULT_SEARCH_TERMS = ["the", "and"]


def word_search(spark: SparkSession, folder: str, search_terms: list[str] | None = None) -> DataFrame:
    return terms.word_search(read_books(spark, folder), DEFAULT_SEARCH_TERMS if search_terms is None else search_terms)



def language_identification(spark: SparkSession, folder: str) -> DataFrame:
    """Body-text language of every stored book, learnt from the books that
    declare one of six languages; the fitted model is saved and reloaded."""
    from pyspark.ml import PipelineModel

    examples = materialize(learning.language_examples(read_books(spark, folder)))
    path = work_dir(spark, "language-model")
    learning.fit_language_model(examples).write().overwrite().save(path)
    return learning.predict_language(PipelineModel.load(path), examples)


def book_clusters(spark: SparkSession, folder: str, k: int = 6) -> DataFrame:
    """``file_name, cluster``: topical groups from spherical k-means over the
    books' TF-IDF vectors."""
    vectors = materialize(learning.tfidf_vectors(read_books(spark, folder)))
    return learning.cluster_books(vectors, k)[1]
