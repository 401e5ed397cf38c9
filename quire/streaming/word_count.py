"""Clean word counts over landed lines read as a stream.

Lines are de-duplicated on ``(file_path, byte_offset)`` in streaming state
(a re-run copy can arrive in any later batch), exploded into clean words and
counted in update mode.  Every micro-batch writes the counts it changed to
``<output>/batch_id=<n>``, overwriting that folder if the batch is replayed
after a failure, so the output is exactly-once; the current count of a word
is its value in the latest batch that changed it.

For large state, run the session with the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quire.operators import wordcount
from quire.sources import landing as L
from quire.sources.tables import stream_table


def clean_word_counts(lines: DataFrame) -> DataFrame:
    """``word, count`` over distinct lines of non-hidden files (batch or stream)."""
    visible = L.visible_lines(lines.select("file_path", "byte_offset", "text"))
    return wordcount.word_count_clean(visible)


def write_batch(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    return write


def start_word_count_stream(
    spark: SparkSession,
    source_folder: str,
    state_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start counting; progress and state go to ``<state_dir>/checkpoint``,
    changed counts to ``<state_dir>/counts``.  Restarting with the same
    ``state_dir`` resumes where the last committed batch ended."""
    lines = stream_table(spark, source_folder, "text_lines", max_files_per_trigger)
    writer = (
        clean_word_counts(lines)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .foreachBatch(write_batch(f"{state_dir}/counts"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest_values(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Rows of a per-batch output folder, keeping each key's latest batch."""
    df = spark.read.parquet(path)
    values = [c for c in df.columns if c not in keys and c != "batch_id"]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def current_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """``word, count``: the counts as of the last committed batch."""
    return latest_values(spark, f"{state_dir}/counts", ["word"])
