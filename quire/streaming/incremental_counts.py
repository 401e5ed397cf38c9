"""Clean word counts over the current edition of every landed book, kept up
to date run by run.

Each run takes the next landed files (see :class:`quire.streaming.ingest.RunLog`)
and stores, under ``<root>``:

* ``editions/run_id=<n>``: word counts per book file (per edition);
* ``files/run_id=<n>``: one summary row per book file (``modified_at``,
  whether it has text);
* ``totals/run_id=<n>``: the corpus counts after the run.

A run finds the base names whose current edition changed, subtracts the
stored counts of the replaced editions and adds those of the new ones, so
the totals never need a pass over unchanged books.  Outputs of a run are
overwritten if the run is redone, which makes restarts safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import clean_words
from quire.sources import landing as L
from quire.sources.storage import materialize
from quire.streaming.book_store import _exists
from quire.streaming.ingest import RunLog, next_files


def _read(spark: SparkSession, path: str, run_id: int | None = None) -> DataFrame | None:
    if not _exists(spark, path):
        return None
    df = spark.read.parquet(path)
    return df if run_id is None else df.filter(F.col("run_id") <= run_id)


def word_count_run(
    spark: SparkSession, lines: DataFrame, listing: DataFrame, root: str, max_files: int | None = None
) -> int:
    """Process the next ``max_files`` landed files; returns how many."""
    root = root.rstrip("/")
    log = RunLog(spark, root)
    run_id = log.next_run()
    chosen = materialize(next_files(log, lines, listing, max_files).select("file_path"))
    taken = chosen.count()
    if taken == 0:
        return 0
    new_lines = L.book_lines(lines.join(chosen, "file_path", "left_semi").select(
        "file_path", "byte_offset", "text", "modified_at"))
    new_lines = materialize(new_lines)
    edition_counts = (
        new_lines.select("file_path", F.explode(clean_words("text")).alias("word"))
        .groupBy("file_path", "word")
        .agg(F.count("*").alias("count"))
    )
    edition_counts.write.mode("overwrite").parquet(f"{root}/editions/run_id={run_id}")
    L.file_summary(new_lines.withColumn("filled", F.col("text") != "")).write.mode("overwrite").parquet(f"{root}/files/run_id={run_id}")

    files_now = _read(spark, f"{root}/files", run_id)
    files_before = files_now.filter(F.col("run_id") < run_id)
    cur_now = L.current_editions(files_now).select("file_name", F.col("file_path").alias("now"))
    cur_before = L.current_editions(files_before).select("file_name", F.col("file_path").alias("before"))
    changed = cur_now.join(cur_before, "file_name", "full_outer").filter(
        ~F.col("now").eqNullSafe(F.col("before"))
    )
    editions = _read(spark, f"{root}/editions", run_id)
    added = editions.join(changed.select(F.col("now").alias("file_path")), "file_path", "left_semi").select(
        "word", "count"
    )
    removed = editions.join(changed.select(F.col("before").alias("file_path")), "file_path", "left_semi").select(
        "word", (-F.col("count")).alias("count")
    )
    delta = added.unionByName(removed)
    previous = _read(spark, f"{root}/totals")
    if previous is not None:
        previous = previous.filter(F.col("run_id") == run_id - 1).select("word", "count")
        delta = delta.unionByName(previous)
    totals = delta.groupBy("word").agg(F.sum("count").alias("count")).filter(F.col("count") != 0)
    totals.write.mode("overwrite").parquet(f"{root}/totals/run_id={run_id}")
    log.record(chosen, run_id)
    return taken


def current_totals(spark: SparkSession, root: str) -> DataFrame:
    """``word, count`` after the last completed run."""
    root = root.rstrip("/")
    done = RunLog(spark, root).done()
    if done is None:
        return spark.createDataFrame([], "word string, count bigint")
    last = done.agg(F.max("run_id")).first()[0]
    totals = spark.read.parquet(f"{root}/totals").filter(F.col("run_id") == last)
    return totals.select("word", F.col("count").cast("bigint").alias("count"))
