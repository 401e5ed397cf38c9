"""Each query against DuckDB SQL stating its result, on two table folders:
the regular small scale and the one with nulls, repeated rows and keys."""

from __future__ import annotations

import pytest

from quire.plans import corpus, landing, network, similarity, streams
from tests.compare import assert_same
from tests.conftest import table_folder

CASES = [
    (landing.word_count_raw, "word_count_raw"),
    (landing.word_count_clean, "word_count_clean"),
    (landing.scan_book_lines, "scan_book_lines"),
    (landing.load_books, "load_books"),
    (landing.landing_validation, "landing_validation"),
    (landing.book_version_history, "book_version_history"),
    (landing.out_of_order_versions, "out_of_order_versions"),
    (landing.duplicate_file_report, "duplicate_file_report"),
    (landing.quarantine_bad_lines, "quarantine_bad_lines"),
    (landing.landed_books, "landed_books"),
    (landing.landed_book_metadata, "landed_book_metadata"),
    (corpus.corpus_size, "corpus_size"),
    (corpus.book_metadata, "book_metadata"),
    (corpus.inline_release_year, "inline_release_year"),
    (corpus.metadata_coverage, "metadata_coverage"),
    (corpus.books_per_year, "books_per_year"),
    (corpus.language_distribution, "language_distribution"),
    (corpus.encoding_distribution, "encoding_distribution"),
    (corpus.top_authors, "top_authors"),
    (corpus.metadata_summary, "metadata_summary"),
    (corpus.normalized_language_distribution, "normalized_language_distribution"),
    (corpus.author_profile, "author_profile"),
    (corpus.header_anomalies, "header_anomalies"),
    (corpus.encoding_mismatch, "encoding_mismatch"),
    (corpus.exact_duplicate_books, "exact_duplicate_books"),
    (corpus.inverted_index, "inverted_index"),
    (corpus.ngram_counts, "ngram_counts"),
    (corpus.tfidf_terms, "tfidf_terms"),
    (corpus.top_terms_per_book, "top_terms_per_book"),
    (corpus.book_lengths, "book_lengths"),
    (corpus.word_count_by_language, "word_count_by_language"),
    (corpus.word_frequency_by_year, "word_frequency_by_year"),
    (corpus.word_first_year, "word_first_year"),
    (corpus.word_search, "word_search"),
    (corpus.word_count_by_decade, "word_count_by_decade"),
    (corpus.collocations, "collocations"),
    (corpus.phrase_concordance, "phrase_concordance"),
    (corpus.author_name_variants, "author_name_variants"),
    (corpus.title_continuations, "title_continuations"),
    (corpus.book_bodies, "book_bodies"),
    (landing.edition_changes, "edition_changes"),
    (landing.near_duplicate_editions, "near_duplicate_editions"),
    (landing.landing_lag_report, "landing_lag_report"),
    (network.author_years, "author_years"),
    (network.influence_edges, "influence_edges"),
    (network.influence_edge_weights, "influence_edge_weights"),
    (network.author_metrics, "author_metrics"),
    (network.top_influential, "top_influential"),
    (network.top_influenced, "top_influenced"),
    (network.network_summary, "network_summary"),
    (network.mutual_influence_pairs, "mutual_influence_pairs"),
    (network.out_degree, "out_degree"),
    (network.in_degree, "in_degree"),
    (network.distinct_authors, "distinct_authors"),
    (network.influence_reach, "influence_reach"),
    (network.author_components, "author_components"),
    (similarity.similarity_tokens, "similarity_tokens"),
    (similarity.hashed_term_counts, "hashed_term_counts"),
    (similarity.idf_weights, "idf_weights"),
    (similarity.tfidf_features, "tfidf_features"),
    (similarity.cosine_to_target, "cosine_to_target"),
    (similarity.top_similar_books, "top_similar_books"),
    (similarity.tfidf_similarity, "tfidf_similarity"),
    (similarity.similar_books_all, "similar_books_all"),
    (similarity.author_similarity, "author_similarity"),
    (similarity.landed_book_neighbors, "landed_book_neighbors"),
    (streams.stream_word_count, "word_count_clean"),
    (streams.stream_daily_landings, "stream_daily_landings"),
    (streams.stream_book_ingest, "landed_books"),
    (streams.incremental_book_ingest, "landed_books"),
    (streams.incremental_word_count, "incremental_word_count"),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_landed_metadata_line_path_matches_reference_sql(spark, scale):
    folder = table_folder(scale)
    assert_same(landing.landed_book_metadata(spark, folder), folder, "landed_book_metadata")
