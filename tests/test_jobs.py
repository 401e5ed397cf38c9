"""Round trips through real files: reading text files, assembling books and
writing word counts.  Each test works in a fresh temporary folder."""

from __future__ import annotations

import os

import pytest

from quire.plans import jobs


def _write(folder: str, name: str, data: bytes) -> None:
    with open(os.path.join(folder, name), "wb") as f:
        f.write(data)


@pytest.fixture()
def text_folder(scratch_dir):
    src = os.path.join(scratch_dir, "in")
    os.makedirs(os.path.join(src, "sub"))
    _write(src, "a.txt", b"\xef\xbb\xbfone\r\n\r\n  \r\ntwo\rthree\n")
    _write(src, "my book.txt", b"caf\xe9\n")
    _write(src, "empty.txt", b"")
    _write(src, "blank.txt", b"\n\n")
    _write(src, "_h.txt", b"hidden words\n")
    _write(src, "n.md", b"markdown words\n")
    _write(os.path.join(src, "sub"), "deep.txt", b"The cat, the HAT.\ndon't stop well-known\n")
    return src


def test_load_books_assembles_files(spark, text_folder, scratch_dir):
    out = os.path.join(scratch_dir, "books")
    n = jobs.load_books_job(spark, text_folder, out)
    rows = {r.file_name: r.text for r in spark.read.parquet(out).collect()}
    assert n == 3
    assert rows["a.txt"] == "one\n  \ntwo\nthree"
    assert rows["my%20book.txt"] == "caf\ufffd"
    assert rows["deep.txt"] == "The cat, the HAT.\ndon't stop well-known"


def test_big_file_read_in_many_splits_keeps_line_order(spark, scratch_dir):
    src = os.path.join(scratch_dir, "big")
    os.makedirs(src)
    lines = [f"{i:06d}" for i in range(20000)]
    _write(src, "big.txt", ("\n".join(lines) + "\n").encode())
    out = os.path.join(scratch_dir, "books")
    assert jobs.load_books_job(spark, src, out, split_bytes=20000) == 1
    assert spark.read.parquet(out).first().text == "\n".join(lines)


def test_word_count_job_writes_sorted_tab_lines(spark, text_folder, scratch_dir):
    out = os.path.join(scratch_dir, "counts")
    jobs.word_count_job(spark, text_folder, out, split_bytes=8, clean=True)
    got = [r.value for r in spark.read.text(out).collect()]
    # files read in name order give the global order; the reader may reorder
    # parts, so compare as a set and check sortedness of the sorted parts
    expected = {
        "caf\t1", "cat\t1", "dont\t1", "hat\t1", "one\t1", "stop\t1", "the\t2", "three\t1", "two\t1",
        "wellknown\t1", "markdown\t1", "words\t1",
    }
    assert set(got) == expected
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    ordered = [line for p in parts for line in open(os.path.join(out, p), encoding="utf-8").read().splitlines()]
    assert ordered == sorted(ordered, key=lambda s: s.split("\t")[0].encode())


def test_word_count_job_refuses_existing_output(spark, text_folder, scratch_dir):
    out = os.path.join(scratch_dir, "counts")
    os.makedirs(out)
    with pytest.raises(Exception):
        jobs.word_count_job(spark, text_folder, out)


def test_raw_word_count_keeps_case_and_punctuation(spark, text_folder, scratch_dir):
    out = os.path.join(scratch_dir, "raw")
    jobs.word_count_job(spark, text_folder, out, clean=False)
    got = dict(r.value.split("\t") for r in spark.read.text(out).collect())
    assert got["The"] == "1" and got["the"] == "1" and got["HAT."] == "1" and got["cat,"] == "1"
    # the reader drops the byte-order mark at the start of a file
    assert got["one"] == "1" and not any(w.startswith("\ufeff") for w in got)


def test_landing_and_line_quarantine_jobs(spark, scratch_dir):
    import duckdb

    from tests.conftest import table_folder

    folder = table_folder("odd")
    out = os.path.join(scratch_dir, "landing")
    validation = jobs.landing_validation_job(spark, folder, out)
    rejected = spark.read.parquet(os.path.join(out, "quarantine"))
    assert rejected.count() == validation.filter("status <> 'current'").count() > 0
    assert {r.status for r in rejected.collect()} <= {"hidden", "not_txt", "empty", "superseded"}
    jobs.line_quarantine_job(spark, folder, out)
    clean = spark.read.parquet(os.path.join(out, "clean_lines")).count()
    bad = spark.read.parquet(os.path.join(out, "bad_lines")).count()
    distinct = duckdb.sql(
        f"SELECT count(*) FROM (SELECT DISTINCT file_path, byte_offset FROM read_parquet('{folder}/text_lines.parquet'))"
    ).fetchall()[0][0]
    assert clean + bad == distinct and bad > 0


def test_command_line_word_count(text_folder, scratch_dir):
    import subprocess
    import sys

    out = os.path.join(scratch_dir, "cli-counts")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo, PYSPARK_SUBMIT_ARGS="--master local[2] --conf spark.ui.enabled=false pyspark-shell")
    subprocess.run([sys.executable, "-m", "quire", "wordcount", text_folder, out, "64"], check=True, env=env,
                   timeout=600, capture_output=True)
    lines = []
    for part in sorted(p for p in os.listdir(out) if p.startswith("part-")):
        lines += open(os.path.join(out, part), encoding="utf-8").read().splitlines()
    assert "the\t2" in lines and "dont\t1" in lines
    assert lines == sorted(lines, key=lambda s: s.split("\t")[0].encode())


def test_csv_keeps_outer_spaces(spark, scratch_dir):
    from quire.sources.tables import write_csv

    write_csv(spark.createDataFrame([("English ", 3), ("English", 142), (" Dutch", 1)], "language string, books int"), f"{scratch_dir}/csv")
    back = spark.read.option("header", True).csv(f"{scratch_dir}/csv")
    assert {(row["language"], row["books"]) for row in back.collect()} == {("English ", "3"), ("English", "142"), (" Dutch", "1")}


def test_network_job_writes_what_it_reports(spark, scratch_dir):
    from quire.plans.jobs import network_job

    books = [(f"{k}.txt", f"Author: Writer {k}\nRelease Date: {year}\n") for k, year in enumerate([1990, 1995, 2010])]
    spark.createDataFrame(books, "file_name string, text string").write.parquet(f"{scratch_dir}/books")
    network_job(spark, f"{scratch_dir}/books", f"{scratch_dir}/out")
    edges = spark.read.parquet(f"{scratch_dir}/out/influence_edges").collect()
    assert ("Writer 0", "Writer 1") in {tuple(row) for row in edges}
    assert not any("Writer 2" in tuple(row) for row in edges)


def test_similarity_job_writes_vectors_and_report(spark, scratch_dir):
    texts = {"a": "red red fox", "b": "red fox runs", "c": "green tea", "d": "red fox outside the sample"}
    spark.createDataFrame(list(texts.items()), "file_name string, text string").write.parquet(f"{scratch_dir}/books")
    jobs.similarity_job(spark, f"{scratch_dir}/books", f"{scratch_dir}/out", sample=3, target="a")
    report = [tuple(r) for r in spark.read.parquet(f"{scratch_dir}/out/similarity_report").orderBy("rank").collect()]
    assert [(r[0], r[2], r[3], r[4]) for r in report] == [("a", 3, 1, "b"), ("a", 3, 2, "c")]
    assert report[0][5] > 0 == report[1][5]
    vectors = spark.read.parquet(f"{scratch_dir}/out/tfidf_features")
    # the weights know the three books of the sample only
    assert {r.file_name for r in vectors.select("file_name").distinct().collect()} == {"a", "b", "c"}


def test_metadata_job_writes_all_reports(spark, scratch_dir):
    header = "Title: {0}\nAuthor: Writer\nRelease Date: May, {1}\nLanguage: {2}\nCharacter set encoding: ASCII\n"
    books = [("a", header.format("One", 1999, "English")), ("b", header.format("Two", 1999, "French")), ("c", None)]
    spark.createDataFrame(books, "file_name string, text string").write.parquet(f"{scratch_dir}/books")
    jobs.metadata_report_job(spark, f"{scratch_dir}/books", f"{scratch_dir}/out")
    read = lambda name: {tuple(r) for r in spark.read.parquet(f"{scratch_dir}/out/{name}").collect()}
    assert {r[:4] for r in read("metadata")} == {("a", "One", "Writer", 1999), ("b", "Two", "Writer", 1999), ("c", None, None, None)}
    assert read("encoding_distribution") == {("ASCII", 2)} and ("Writer", 2) in {r[-2:] for r in read("top_authors")}
    assert read("summary")
    csv = lambda name: {tuple(r) for r in spark.read.option("header", True).csv(f"{scratch_dir}/out/{name}").collect()}
    assert csv("books_per_year") == {("1999", "2")} and csv("language_distribution") == {("English", "1"), ("French", "1")}


def test_bodies_are_stored_as_a_books_table(spark, scratch_dir):
    books = [
        ("both", "Title: T\n*** START OF IT ***\r\nbody one\r\n*** END OF IT ***\nnotice"),
        ("no begin", "body two\n*** END OF IT"),
        ("no end", "x\n*** BEGIN OF IT\nbody three\n"),
        ("null", None),
    ]
    spark.createDataFrame(books, "file_name string, text string").write.parquet(f"{scratch_dir}/books")
    report = jobs.store_bodies_job(spark, f"{scratch_dir}/books", f"{scratch_dir}/bodies")
    assert (report.books, report.without_begin, report.without_end) == (4, 2, 2)
    stored = spark.read.parquet(f"{scratch_dir}/bodies")
    assert stored.columns == ["file_name", "text"]
    assert dict(map(tuple, stored.collect())) == {"both": "body one\r\n", "no begin": "body two\n", "no end": "body three\n", "null": None}
    # another job reads them like any corpus
    jobs.similarity_job(spark, f"{scratch_dir}/bodies", f"{scratch_dir}/out", target="both")
    assert spark.read.parquet(f"{scratch_dir}/out/similarity_report").count() == 3


def test_counting_landed_files_run_by_run(spark, scratch_dir):
    from quire.plans import landing
    from quire.streaming.incremental_counts import current_totals
    from tests.conftest import table_folder

    folder = table_folder("odd")
    assert jobs.count_landed_job(spark, folder, f"{scratch_dir}/state", 10) == 10
    while jobs.count_landed_job(spark, folder, f"{scratch_dir}/state", 10):
        pass
    counts = {r.word: r["count"] for r in current_totals(spark, f"{scratch_dir}/state").collect()}
    whole = landing.landed_books(spark, folder)
    assert counts == {r.word: r["count"] for r in _clean_counts(whole)}


def _clean_counts(books):
    from quire.operators.terms import book_words

    return book_words(books, "file_name").groupBy("word").count().collect()
