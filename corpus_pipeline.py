"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)``, where ``docs`` is what the stage
before it kept and ``folder`` holds the tables ``labels`` and ``benchmark``.
All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.decontamination import contaminated
from quire.llm.near_text import without_near_duplicates
from quire.llm.packing import pack_documents
from quire.llm.queries import toxicity_chain
from quire.llm.repeated_text import remove_repeats
from quire.llm.toxicity import score_toxicity
from quire.sources.storage import work_dir
from quire.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier chain doesn't reject."""
    chain = toxicity_chain(docs, read_table(spark, folder, "labels"))
    return score_toxicity(docs, chain).where(~F.col("toxic")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, less passages that an earlier one has; ``n_chars`` follows the text."""
    cut = remove_repeats(docs)
    shorter = F.when(F.size("removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return cut.withColumn("n_chars", shorter).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no copy of a benchmark item."""
    found = contaminated(docs, read_table(spark, folder, "benchmark"))
    leaks = found.select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__hash"))
    return docs.join(leaks, same, "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents`` of ``folder``; each result is stored in the
    shared checkpoint folder and read by the next stage."""
    docs = read_table(spark, folder, "documents")
    target = work_dir(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
