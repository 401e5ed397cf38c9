"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Columns of ``docs`` and ``labels`` for at most ``max_rows`` labelled documents.

    The choice depends on a hash of ``doc_id`` alone, so it is spread evenly over
    the table and the same on every run.  Rows without an id are left out, and an
    id labelled twice counts once."""
    chosen = (
        labels.where("doc_id is not null")
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    # at most max_rows ids and labels
    return docs.join(F.broadcast(chosen), "doc_id")
