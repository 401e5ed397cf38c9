"""Materializing intermediate tables that several stages read.

A table read by more than one later stage (for example term counts, read by
the IDF fit and by the weighting) is written once to the cluster's shared
checkpoint folder (``spark.checkpoint.dir``) so it is computed once and its
lineage is cut.  Without a checkpoint folder it is persisted instead, which
Spark recomputes from lineage if an executor is lost.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once: checkpointed when a checkpoint folder is set,
    persisted to memory and disk otherwise."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        configured = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
    if sc.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's state (stream checkpoints, stored tables).

    It lives under the cluster's shared checkpoint folder or, without one, in
    the session's warehouse, which executors share as well."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    root = root or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/quire-{name}-{uuid.uuid4().hex}"
