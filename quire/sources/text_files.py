"""Plain-text files read as lines.

``read_text_lines`` is the file-system counterpart of the ``text_lines``
table: one row per line, tagged with the file's full path and base name.
Spark's line reader splits at LF, CRLF and CR and skips files whose names
start with ``_`` or ``.``.  Line order inside a file is kept by recording the
split start and a scan-time increasing id, which together sort lines of one
file in file order even when the file is read in several splits.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.paths import base_name

SPLIT_CONF = "spark.sql.files.maxPartitionBytes"


@contextmanager
def split_size(spark: SparkSession, max_split_bytes: int | None):
    """Temporarily set the bytes per input split; ``None`` leaves it alone.

    The setting is read when an action plans its scan, so hold it across the
    action (for example a write)."""
    if max_split_bytes is None:
        yield
        return
    old = spark.conf.get(SPLIT_CONF, None)
    spark.conf.set(SPLIT_CONF, str(int(max_split_bytes)))
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(SPLIT_CONF)
        else:
            spark.conf.set(SPLIT_CONF, old)


def read_text_lines(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Lines of every non-hidden file under ``path`` (a folder, file or glob).

    Columns: ``file_path`` (URL-encoded as Spark reports it), ``file_name``
    (its base name), ``split_start``, ``line_id`` and ``text``.  Sorting on
    ``(file_path, split_start, line_id)`` gives file order."""
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    df = reader.text(path)
    return df.select(
        F.col("_metadata.file_path").alias("file_path"),
        base_name(F.col("_metadata.file_path")).alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value").alias("text"),
    )
