"""Readers and writers for the Parquet tables the library works on.

Stored tables live in one folder as ``<name>.parquet``:

* ``book_texts(file_name, text)``: the stored corpus, one row per book.
* ``text_lines(file_path, byte_offset, text, modified_at)``: lines of landed
  files; rows with equal ``(file_path, byte_offset)`` are copies.
* ``edition_lines``, with the same columns: lines of editions that were
  delivered for stored books.
* ``landing_files(file_path, size_bytes, modified_at, landed_at)``: the
  listing of the landing area.

Readers select only the needed columns so the scan prunes the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, keeping only ``columns`` if given."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's default parallelism when its scan
    yields fewer partitions than that.

    Text work (regexes, tokenizing) is CPU-bound per row; a corpus stored in a
    few large row groups would otherwise run on a few cores.  A large input
    already has many splits and is left untouched, so no shuffle is added at
    scale."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_books(spark: SparkSession, folder: str) -> DataFrame:
    """The stored corpus: ``book_texts(file_name, text)``, spread over the
    cluster for the per-book text work."""
    return spread(read_table(spark, folder, "book_texts", ["file_name", "text"]))


def read_lines(spark: SparkSession, folder: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Landed lines: ``text_lines``."""
    return read_table(spark, folder, "text_lines", columns or ["file_path", "byte_offset", "text", "modified_at"])


def read_listing(spark: SparkSession, folder: str) -> DataFrame:
    """The landing listing: ``landing_files``."""
    return read_table(spark, folder, "landing_files", ["file_path", "size_bytes", "modified_at", "landed_at"])


def write_parquet(df: DataFrame, path: str) -> None:
    """Overwrite a Parquet dataset at ``path``."""
    df.write.mode("overwrite").parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a CSV folder at ``path`` with a header row; values keep their outer spaces."""
    as_they_are = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.write.mode("overwrite").options(header=True, **as_they_are).csv(path)


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder``.

    ``<folder>/<name>.parquet`` may be one file or a folder of part files;
    files that appear later are picked up by later micro-batches."""
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(location).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
