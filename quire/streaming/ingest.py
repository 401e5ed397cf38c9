"""Keeping a books table current from landed lines.

* ``start_book_ingest_stream``: ``text_lines`` read as a stream; each
  micro-batch goes through :class:`~quire.streaming.book_store.BookStore`.
  Spark's checkpoint records which input files were committed, and batch
  writes are idempotent, so a restart neither loses nor repeats lines.
* ``ingest_run``: the same store fed by batch runs that take the next landed
  files in ``landed_at`` order; a progress log records the files of each
  run.  A run that stops midway is redone under the same run number with
  the same files, overwriting its partial output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quire.sources.storage import materialize
from quire.sources.tables import stream_table
from quire.streaming.book_store import BookStore, _exists


def start_book_ingest_stream(
    spark: SparkSession, source_folder: str, state_dir: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    store = BookStore(spark, f"{state_dir}/store")
    lines = stream_table(spark, source_folder, "text_lines", max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        store.add(batch, batch_id)

    return (
        lines.writeStream.option("checkpointLocation", f"{state_dir}/checkpoint")
        .foreachBatch(apply)
        .trigger(availableNow=True)
        .start()
    )


class RunLog:
    """Files processed per run: ``<root>/progress/run_id=<n>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/progress"

    def done(self) -> DataFrame | None:
        if not _exists(self.spark, self.path):
            return None
        return self.spark.read.parquet(self.path)

    def next_run(self) -> int:
        done = self.done()
        if done is None:
            return 0
        last = done.agg(F.max("run_id")).first()[0]
        return 0 if last is None else last + 1

    def pending(self, lines: DataFrame, listing: DataFrame) -> DataFrame:
        """Files not yet processed, ``file_path, landed_at``; files seen only
        in the lines count as landed and come after listed ones."""
        files = lines.select("file_path").distinct().join(
            listing.select("file_path", "landed_at"), "file_path", "full_outer"
        )
        done = self.done()
        if done is not None:
            files = files.join(done.select("file_path"), "file_path", "left_anti")
        return files

    def record(self, files: DataFrame, run_id: int) -> None:
        files.select("file_path").write.mode("overwrite").parquet(f"{self.path}/run_id={run_id}")


def next_files(log: RunLog, lines: DataFrame, listing: DataFrame, max_files: int | None) -> DataFrame:
    pending = log.pending(lines, listing).orderBy(F.col("landed_at").asc_nulls_last(), "file_path")
    return pending.limit(max_files) if max_files else pending


def ingest_run(
    spark: SparkSession, lines: DataFrame, listing: DataFrame, root: str, max_files: int | None = None
) -> int:
    """Process the next ``max_files`` landed files (all when None) into the
    books table under ``root``; returns the number of files taken."""
    log = RunLog(spark, root)
    run_id = log.next_run()
    # Fixed before anything is written, so the progress log read by
    # ``pending`` is not read again while this run writes to it.
    chosen = materialize(next_files(log, lines, listing, max_files).select("file_path"))
    taken = chosen.count()
    if taken == 0:
        return 0
    store = BookStore(spark, f"{root.rstrip('/')}/store")
    store.add(lines.join(chosen, "file_path", "left_semi"), run_id)
    log.record(chosen, run_id)
    return taken


def books_table(spark: SparkSession, root: str) -> DataFrame:
    return BookStore(spark, f"{root.rstrip('/')}/store").books()
