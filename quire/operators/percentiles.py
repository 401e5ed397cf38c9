"""Exact percentiles of groups of any size."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.sources.storage import materialize


def discrete_percentiles(rows: DataFrame, group: str, value: str, percents: Mapping[str, int]) -> DataFrame:
    """``group, rows, least, greatest`` and a column for each of ``percents``: the
    smallest value that occurs such that at least so many percent of the group's
    rows have one no greater.

    Rows are first reduced to counts of distinct values.  These are sorted across
    the cluster, and each sorted part adds up its own counts on top of what the
    parts before it hold, so a group that is most of the table is still spread
    over all parts.  NULL groups and values are left out."""
    counts = rows.where(F.col(group).isNotNull() & F.col(value).isNotNull()).groupBy(group, value).agg(F.count("*").alias("n"))
    # stored, because a repeated sort may cut the parts elsewhere
    parts = materialize(counts.repartitionByRange(group, value).withColumn("part", F.spark_partition_id()))
    sums = parts.groupBy(group, "part").agg(F.sum("n").alias("held"))
    by_part = Window.partitionBy(group)
    before = sums.select(
        group,
        "part",
        F.sum("held").over(by_part).alias("rows"),
        (F.sum("held").over(by_part.orderBy("part")) - F.col("held")).alias("before"),
    )
    within = Window.partitionBy(group, "part").orderBy(value)
    placed = parts.withColumn("upto", F.sum("n").over(within)).join(before, [group, "part"])
    upto = F.col("before") + F.col("upto")
    return placed.groupBy(group, "rows").agg(
        F.min(value).alias("least"),
        F.max(value).alias("greatest"),
        *[F.min(F.when(upto * 100 >= F.col("rows") * percent, F.col(value))).alias(name) for name, percent in percents.items()],
    )
