"""Daily landing statistics from the landing listing read as a stream.

Event time is ``landed_at``; no row is dropped as late, so the state holds
one small row per calendar day.  Each micro-batch writes the days it changed
to ``<output>/batch_id=<n>`` (replays overwrite), and a day's current value
is the one from its latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quire.sources.tables import stream_table
from quire.streaming.word_count import latest_values, write_batch

LATE_AFTER = "7 days"
MICROS_PER_DAY = 86_400_000_000


def daily_landings(listing: DataFrame) -> DataFrame:
    """``day, files, total_bytes, late_files`` per UTC day of ``landed_at``
    (batch or stream).  A file is late when modified more than 7 days before
    it landed."""
    late = F.col("modified_at") < F.col("landed_at") - F.expr(f"INTERVAL {LATE_AFTER}")
    # The UTC calendar day from the instant itself, whatever the session's time zone.
    day = F.date_from_unix_date(F.floor(F.unix_micros("landed_at") / F.lit(MICROS_PER_DAY)).cast("int"))
    return listing.groupBy(day.alias("day")).agg(
        F.count("*").alias("files"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("late_files"),
    )


def start_daily_landings_stream(
    spark: SparkSession, source_folder: str, state_dir: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    listing = stream_table(spark, source_folder, "landing_files", max_files_per_trigger)
    return (
        daily_landings(listing)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .foreachBatch(write_batch(f"{state_dir}/days"))
        .trigger(availableNow=True)
        .start()
    )


def current_days(spark: SparkSession, state_dir: str) -> DataFrame:
    return latest_values(spark, f"{state_dir}/days", ["day"])
