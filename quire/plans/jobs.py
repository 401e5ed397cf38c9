"""End-to-end jobs: read a source, run the analysis, write the results.

Each job is a function of an existing session and explicit paths, and also
runs from the command line (``python -m quire <job> ...``).  Tables read more
than once by a job are materialized once (see :mod:`quire.sources.storage`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quire.functions.paths import is_book_file
from quire.operators import metadata, network, wordcount
from quire.operators import similarity as S
from quire.sources import landing as L
from quire.sources.storage import materialize
from quire.sources.tables import spread, write_csv, write_parquet
from quire.sources.text_files import read_text_lines, split_size


def word_count_job(
    spark: SparkSession, input_path: str, output_path: str, split_bytes: int | None = None, clean: bool = True
) -> None:
    """Count words of every non-hidden file under ``input_path`` and write
    ``word<TAB>count`` lines sorted by word to ``output_path``, which must not
    exist.  ``split_bytes`` sets the input split size; it changes parallelism,
    never the counts."""
    with split_size(spark, split_bytes):
        lines = read_text_lines(spark, input_path)
        counts = wordcount.word_count_clean(lines) if clean else wordcount.word_count_raw(lines)
        wordcount.write_word_counts(counts, output_path)


def text_file_books(spark: SparkSession, input_path: str) -> DataFrame:
    """Books from ``*.txt`` files: ``file_name, text`` with the non-empty
    lines of every file sharing a base name, in file order, joined by LF."""
    lines = read_text_lines(spark, input_path)
    lines = lines.filter(is_book_file(F.col("file_name")) & (F.col("text") != ""))
    return L.assemble_text(lines, "file_name", ["file_path", "split_start", "line_id"])


def load_books_job(spark: SparkSession, input_path: str, output_path: str, split_bytes: int | None = None) -> int:
    """Store the ``*.txt`` files under ``input_path`` as a books table at
    ``output_path`` (replacing it) and return the number of books."""
    with split_size(spark, split_bytes):
        write_parquet(text_file_books(spark, input_path), output_path)
    return spark.read.parquet(output_path).count()


@dataclass
class MetadataReport:
    metadata: DataFrame
    coverage: DataFrame
    books_per_year: DataFrame
    language_distribution: DataFrame
    top_authors: DataFrame
    encoding_distribution: DataFrame
    summary: DataFrame


def metadata_report(books: DataFrame, top_k: int = 10, summary_k: int = 5) -> MetadataReport:
    """All metadata reports over one materialized metadata table."""
    md = materialize(metadata.book_metadata(spread(books)))
    return MetadataReport(
        metadata=md,
        coverage=metadata.metadata_coverage(md),
        books_per_year=metadata.books_per_year(md),
        language_distribution=metadata.language_distribution(md),
        top_authors=metadata.top_authors(md, top_k),
        encoding_distribution=metadata.encoding_distribution(md),
        summary=metadata.metadata_summary(md, summary_k),
    )


def metadata_report_job(spark: SparkSession, books_path: str, output_dir: str) -> MetadataReport:
    """Read a books table, write the metadata table and reports under
    ``output_dir``: ``metadata`` and ``summary`` as Parquet, books per year
    and languages as CSV with a header."""
    report = metadata_report(spark.read.parquet(books_path).select("file_name", "text"))
    write_parquet(report.metadata, f"{output_dir}/metadata")
    write_csv(report.books_per_year, f"{output_dir}/books_per_year")
    write_csv(report.language_distribution, f"{output_dir}/language_distribution")
    write_parquet(report.top_authors, f"{output_dir}/top_authors")
    write_parquet(report.encoding_distribution, f"{output_dir}/encoding_distribution")
    write_parquet(report.summary, f"{output_dir}/summary")
    return report


@dataclass
class BodyReport:
    books: int
    without_begin: int
    without_end: int


def store_bodies_job(spark: SparkSession, books_path: str, output_path: str) -> BodyReport:
    """Store a books table without headers and closing notices, in the same form
    (``file_name, text``), so that every other job can read it instead.

    Returns how many books there are and how many lack each marker line; these
    are counted while the bodies are written."""
    bodies = metadata.book_bodies(spread(spark.read.parquet(books_path).select("file_name", "text")))
    seen = Observation()
    counted = bodies.observe(
        seen,
        F.count("*").alias("books"),
        F.count_if(~F.coalesce("has_begin", F.lit(False))).alias("without_begin"),
        F.count_if(~F.coalesce("has_end", F.lit(False))).alias("without_end"),
    )
    write_parquet(counted.select("file_name", "text"), output_path)
    return BodyReport(**seen.get)


@dataclass
class NetworkReport:
    author_years: DataFrame
    edges: DataFrame
    metrics: DataFrame
    summary: DataFrame


def network_report(books: DataFrame, window: int = 10, k: int = 5) -> NetworkReport:
    dated = materialize(network.author_years(spread(books)))
    salts = network.join_salts(dated.select("author", "year").distinct().count())
    edges = materialize(network.influence_edges(dated, window, salts))
    metrics = network.author_metrics(dated, window)
    return NetworkReport(dated, edges, metrics, network.network_summary(dated, metrics, window, k))


def network_job(spark: SparkSession, books_path: str, output_dir: str, window: int = 10, k: int = 5) -> NetworkReport:
    """Read a books table and write influence edges, author metrics and the
    summary as Parquet under ``output_dir``."""
    report = network_report(spark.read.parquet(books_path).select("file_name", "text"), window, k)
    write_parquet(report.edges, f"{output_dir}/influence_edges")
    write_parquet(report.metrics, f"{output_dir}/author_metrics")
    write_parquet(report.summary, f"{output_dir}/summary")
    return report


def similarity_job(
    spark: SparkSession,
    books_path: str,
    output_dir: str,
    sample: int | None = 50,
    target: str | None = None,
    k: int = 5,
    num_features: int = S.NUM_FEATURES,
) -> DataFrame:
    """Weight a sample of books by hashed TF-IDF, rank the ``k`` most similar
    to the target and write the sample's vectors and the report as Parquet."""
    from quire.plans.similarity import resolve_target, sample_books

    books = spark.read.parquet(books_path).select("file_name", "text")
    # names are chosen first, so that only the sample's texts leave the scan
    chosen = materialize(spread(sample_books(books, sample)))
    name = resolve_target(chosen, target)
    tf = materialize(S.hashed_term_counts(chosen, num_features))
    idf = S.idf_weights(tf, chosen, num_features)
    write_parquet(S.tfidf_features(tf, idf, keep_zero=True), f"{output_dir}/tfidf_features")
    ranked = S.top_k_ranked(S.cosine_to_target(tf, idf, chosen, name), k)
    report = ranked.select(
        F.lit(name).alias("target"),
        F.lit(num_features).alias("num_features"),
        chosen.select(F.count("*")).scalar().alias("sample_size"),
        "rank",
        "file_name",
        "similarity",
    )
    write_parquet(report, f"{output_dir}/similarity_report")
    return ranked


def landing_validation_job(spark: SparkSession, tables: str, output_dir: str) -> DataFrame:
    """Classify every landed file and write the classification and the
    rejected files (with their status) as Parquet under ``output_dir``."""
    from quire.operators import landing as landing_ops
    from quire.sources.tables import read_lines, read_listing

    validation = materialize(landing_ops.landing_validation(read_lines(spark, tables), read_listing(spark, tables)))
    write_parquet(validation, f"{output_dir}/landing_validation")
    write_parquet(landing_ops.quarantined_files(validation), f"{output_dir}/quarantine")
    return validation


def line_quarantine_job(spark: SparkSession, tables: str, output_dir: str) -> None:
    """Split the distinct landed lines into ``clean_lines`` and ``bad_lines``
    tables (Parquet) under ``output_dir``; one pass classifies every line."""
    from quire.operators import landing as landing_ops
    from quire.sources.tables import read_lines

    lines = read_lines(spark, tables, ["file_path", "byte_offset", "text"])
    classified = materialize(landing_ops.line_quality(L.distinct_lines(lines)))
    write_parquet(classified.filter(F.col("reason").isNull()).drop("reason"), f"{output_dir}/clean_lines")
    write_parquet(
        classified.filter(F.col("reason").isNotNull()).select("file_path", "byte_offset", "reason"),
        f"{output_dir}/bad_lines",
    )


def ingest_job(spark: SparkSession, tables: str, state_dir: str, max_files: int | None = None) -> int:
    """One incremental ingest run: the next ``max_files`` landed files into
    the books table under ``state_dir``.  Returns the files taken (0 when
    everything has been ingested)."""
    from quire.sources.tables import read_lines, read_listing
    from quire.streaming.ingest import ingest_run

    return ingest_run(spark, read_lines(spark, tables), read_listing(spark, tables), state_dir, max_files)


def count_landed_job(spark: SparkSession, tables: str, state_dir: str, max_files: int | None = None) -> int:
    """One incremental run of clean word counts: the next ``max_files`` landed
    files into the totals under ``state_dir``, from which the counts of editions
    that they replace are taken off.  Returns the files taken."""
    from quire.sources.tables import read_lines, read_listing
    from quire.streaming.incremental_counts import word_count_run

    return word_count_run(spark, read_lines(spark, tables), read_listing(spark, tables), state_dir, max_files)
