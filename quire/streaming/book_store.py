"""A stored books table kept current as landed lines arrive.

Three append-only logs under one root, each written per batch into its own
``batch_id=<n>`` folder (a replayed batch overwrites its folders, so every
write is idempotent):

* ``lines``: the distinct lines of book files seen in each batch;
* ``files``: one summary row for each of these files;
* ``books``: the text of each base name's current edition, for those that the
  batch changed.

The summaries tell which edition is current, so no text is read to find out.  A
batch can only make its own files current; only these are assembled, from the
batches that hold lines of them.  An older edition that lands late costs its own
lines and a summary.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.sources import landing as L
from quire.sources.storage import materialize


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet dataset has been written at ``path``."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


class BookStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.lines_path = f"{self.root}/lines"
        self.files_path = f"{self.root}/files"
        self.books_path = f"{self.root}/books"

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Store a batch's book lines and upsert the books that they change."""
        folder = f"batch_id={batch_id}"
        batch = L.book_lines(lines.select("file_path", "byte_offset", "text", "modified_at"))
        batch.write.mode("overwrite").parquet(f"{self.lines_path}/{folder}")
        stored = self.spark.read.schema(batch.schema).parquet(f"{self.lines_path}/{folder}")
        summary = L.file_summary(stored.withColumn("filled", F.col("text") != ""))
        L.with_base_name(summary).write.mode("overwrite").parquet(f"{self.files_path}/{folder}")

        files = self.spark.read.parquet(self.files_path)
        landed = files.filter(F.col("batch_id") == batch_id)
        rivals = files.join(landed.select("file_name").distinct(), "file_name", "left_semi")
        current = L.current_editions(rivals).select("file_path").join(landed, "file_path", "left_semi")
        current = materialize(current)
        # a file's lines may have come in several batches
        batches = [r.batch_id for r in files.join(current, "file_path", "left_semi").select("batch_id").distinct().collect()]
        if batches:
            held = self.spark.read.parquet(self.lines_path).filter(F.col("batch_id").isin(batches)).drop("batch_id")
            texts = L.edition_texts(L.distinct_lines(held.join(current, "file_path", "left_semi")))
            texts.write.mode("overwrite").parquet(f"{self.books_path}/{folder}")

    def books(self) -> DataFrame:
        """``file_name, text, source_path, modified_at``: the current table."""
        if not _exists(self.spark, self.books_path):
            schema = "file_name string, text string, source_path string, modified_at timestamp"
            return self.spark.createDataFrame([], schema)
        log = self.spark.read.parquet(self.books_path)
        # names and batches alone decide which text is the latest
        latest = log.groupBy("file_name").agg(F.max("batch_id").alias("batch_id"))
        return log.join(latest, ["file_name", "batch_id"], "left_semi").select("file_name", "text", "source_path", "modified_at")
