"""Streams and incremental runs must end in the same state as the batch
queries, whatever the batching, stops and restarts."""

from __future__ import annotations

import os
import shutil

import duckdb
import pytest
from pyspark.sql import functions as F

from quire.plans import landing as landing_plans
from quire.plans import streams
from quire.sources import landing as L
from quire.sources.tables import read_lines, read_listing
from quire.streaming import incremental_counts, ingest, word_count
from tests.compare import normalize
from tests.conftest import table_folder


def rows(df):
    return normalize([tuple(r) for r in df.collect()])


@pytest.fixture(scope="module")
def parted(spark, tmp_path_factory):
    """The odd tables with text_lines shuffled into 6 part files, staged in
    two folders: the first three parts, then all six plus a repeated part."""
    src = table_folder("odd")
    root = str(tmp_path_factory.mktemp("parted"))
    staged = os.path.join(root, "all")
    lines = spark.read.parquet(f"{src}/text_lines.parquet")
    lines.orderBy(F.rand(11)).repartition(6).write.parquet(os.path.join(staged, "text_lines.parquet"))
    spark.read.parquet(f"{src}/landing_files.parquet").repartition(3).write.parquet(
        os.path.join(staged, "landing_files.parquet"))
    parts = sorted(p for p in os.listdir(os.path.join(staged, "text_lines.parquet")) if p.endswith(".parquet"))
    first = os.path.join(root, "live")
    os.makedirs(os.path.join(first, "text_lines.parquet"))
    shutil.copytree(os.path.join(staged, "landing_files.parquet"), os.path.join(first, "landing_files.parquet"))
    for p in parts[:3]:
        shutil.copy(os.path.join(staged, "text_lines.parquet", p), os.path.join(first, "text_lines.parquet", p))

    def land_rest():
        for p in parts[3:]:
            shutil.copy(os.path.join(staged, "text_lines.parquet", p), os.path.join(first, "text_lines.parquet", p))
        # a failed copy re-run: one part lands again under another name
        shutil.copy(os.path.join(staged, "text_lines.parquet", parts[0]),
                    os.path.join(first, "text_lines.parquet", "again-" + parts[0]))

    return src, first, land_rest


def test_stream_word_count_survives_restart(spark, parted, tmp_path):
    src, live, land_rest = parted
    state = str(tmp_path / "wc")
    word_count.start_word_count_stream(spark, live, state, max_files_per_trigger=1).awaitTermination()
    land_rest()
    word_count.start_word_count_stream(spark, live, state, max_files_per_trigger=2).awaitTermination()
    got = word_count.current_counts(spark, state)
    assert rows(got) == rows(landing_plans.word_count_clean(spark, src))


def test_stream_book_ingest_survives_restart(spark, parted, tmp_path):
    src, live, land_rest = parted
    state = str(tmp_path / "books")
    ingest.start_book_ingest_stream(spark, live, state, max_files_per_trigger=1).awaitTermination()
    land_rest()
    ingest.start_book_ingest_stream(spark, live, state, max_files_per_trigger=1).awaitTermination()
    got = ingest.BookStore(spark, f"{state}/store").books()
    assert rows(got) == rows(landing_plans.landed_books(spark, src))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_daily_landings(spark, scale):
    folder = table_folder(scale)
    want = duckdb.sql(f"""
        SELECT CAST(landed_at AS DATE) AS day, count(*)::BIGINT, coalesce(sum(size_bytes), 0)::BIGINT,
               count(*) FILTER (WHERE modified_at < landed_at - INTERVAL 7 DAY)::BIGINT
        FROM read_parquet('{folder}/landing_files.parquet') GROUP BY 1""").fetchall()
    assert rows(streams.stream_daily_landings(spark, folder)) == normalize(want)


@pytest.mark.parametrize("per_run", [1, 5, None])
def test_incremental_ingest_equals_single_pass(spark, tmp_path, per_run):
    folder = table_folder("odd")
    lines, listing = read_lines(spark, folder), read_listing(spark, folder)
    root = str(tmp_path / "ingest")
    while ingest.ingest_run(spark, lines, listing, root, per_run):
        pass
    assert ingest.ingest_run(spark, lines, listing, root, per_run) == 0
    assert rows(ingest.books_table(spark, root)) == rows(landing_plans.landed_books(spark, folder))


def test_incremental_ingest_redoes_an_interrupted_run(spark, tmp_path):
    folder = table_folder("odd")
    lines, listing = read_lines(spark, folder), read_listing(spark, folder)
    root = str(tmp_path / "ingest")
    ingest.ingest_run(spark, lines, listing, root, 4)
    # a run that wrote its books but stopped before recording progress
    log = ingest.RunLog(spark, root)
    chosen = ingest.next_files(log, lines, listing, 4).select("file_path")
    ingest.BookStore(spark, f"{root}/store").add(lines.join(chosen, "file_path", "left_semi"), log.next_run())
    while ingest.ingest_run(spark, lines, listing, root, 4):
        pass
    assert rows(ingest.books_table(spark, root)) == rows(landing_plans.landed_books(spark, folder))


@pytest.mark.parametrize("per_run", [2, None])
def test_incremental_word_count_retracts_replaced_editions(spark, tmp_path, per_run):
    folder = table_folder("odd")
    lines, listing = read_lines(spark, folder), read_listing(spark, folder)
    root = str(tmp_path / "counts")
    while incremental_counts.word_count_run(spark, lines, listing, root, per_run):
        pass
    want = word_count.wordcount.word_count_clean(L.current_edition_lines(lines))
    assert rows(incremental_counts.current_totals(spark, root)) == rows(want)


def test_daily_landings_use_utc_days_in_any_session_zone(spark):
    from quire.streaming.landings import daily_landings

    rows = spark.createDataFrame(
        [("/l/a.txt", 5, "2026-03-01 23:30:00", "2026-03-01 23:50:00"), ("/l/b.txt", None, "2026-01-01 00:00:00", "2026-03-02 00:10:00")],
        "file_path string, size_bytes long, modified_at string, landed_at string",
    ).select("file_path", "size_bytes", F.to_timestamp("modified_at").alias("modified_at"), F.to_timestamp("landed_at").alias("landed_at"))
    rows = rows.cache()
    rows.count()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = {str(r.day): (r.files, r.total_bytes, r.late_files) for r in daily_landings(rows).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == {"2026-03-01": (1, 5, 0), "2026-03-02": (1, 0, 1)}
