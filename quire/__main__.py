"""Command line: ``python -m quire <job> [options]``.

Jobs: wordcount, load-books, bodies, metadata, network, similarity,
validate-landing, quarantine-lines, ingest, count-landed, stream-wordcount,
stream-landings, stream-ingest.  Streams process what has landed and stop;
rerunning with the same state folder resumes from the last committed batch.  Each creates
(or joins) a Spark session; cluster settings come from spark-submit.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from quire.plans import jobs
from quire.streaming import ingest, landings, word_count


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quire")
    sub = parser.add_subparsers(dest="job", required=True)
    wc = sub.add_parser("wordcount", help="count words of every non-hidden file under a folder")
    wc.add_argument("input")
    wc.add_argument("output")
    wc.add_argument("split_bytes", nargs="?", type=int)
    wc.add_argument("--raw", action="store_true", help="keep case and punctuation")
    lb = sub.add_parser("load-books", help="store *.txt files as a books table")
    lb.add_argument("input")
    lb.add_argument("output")
    bd = sub.add_parser("bodies", help="store a books table without headers and closing notices")
    bd.add_argument("books")
    bd.add_argument("output")
    md = sub.add_parser("metadata", help="header metadata and reports of a books table")
    md.add_argument("books")
    md.add_argument("output")
    nw = sub.add_parser("network", help="author influence network of a books table")
    nw.add_argument("books")
    nw.add_argument("output")
    nw.add_argument("--window", type=int, default=10)
    sm = sub.add_parser("similarity", help="hashed TF-IDF similarity to a target book")
    sm.add_argument("books")
    sm.add_argument("output")
    sm.add_argument("--sample", type=lambda n: None if n == "all" else int(n), default=50, help="number of books, or all")
    sm.add_argument("--target")
    sm.add_argument("--k", type=int, default=5)
    lv = sub.add_parser("validate-landing", help="classify landed files and write the quarantine table")
    lv.add_argument("tables")
    lv.add_argument("output")
    lq = sub.add_parser("quarantine-lines", help="split landed lines into clean and bad tables")
    lq.add_argument("tables")
    lq.add_argument("output")
    ig = sub.add_parser("ingest", help="one incremental run of landed files into the books table")
    ig.add_argument("tables")
    ig.add_argument("state")
    ig.add_argument("--max-files", type=int)
    cl = sub.add_parser("count-landed", help="one incremental run of landed files into the word counts")
    cl.add_argument("tables")
    cl.add_argument("state")
    cl.add_argument("--max-files", type=int)
    for name, helptext in [
        ("stream-wordcount", "clean word counts over landed lines read as a stream"),
        ("stream-landings", "files, bytes and late files per landing day, read as a stream"),
        ("stream-ingest", "keep the books table current from landed lines read as a stream"),
    ]:
        st = sub.add_parser(name, help=helptext)
        st.add_argument("tables")
        st.add_argument("state")
        st.add_argument("--max-files-per-trigger", type=int)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"quire-{args.job}").getOrCreate()
    if args.job == "wordcount":
        jobs.word_count_job(spark, args.input, args.output, args.split_bytes, clean=not args.raw)
    elif args.job == "load-books":
        print(f"books stored: {jobs.load_books_job(spark, args.input, args.output)}")
    elif args.job == "bodies":
        report = jobs.store_bodies_job(spark, args.books, args.output)
        print(f"books: {report.books}, without a begin marker: {report.without_begin}, without an end marker: {report.without_end}")
    elif args.job == "metadata":
        jobs.metadata_report_job(spark, args.books, args.output)
    elif args.job == "network":
        jobs.network_job(spark, args.books, args.output, args.window)
    elif args.job == "similarity":
        jobs.similarity_job(spark, args.books, args.output, args.sample, args.target, args.k)
    elif args.job == "validate-landing":
        jobs.landing_validation_job(spark, args.tables, args.output)
    elif args.job == "quarantine-lines":
        jobs.line_quarantine_job(spark, args.tables, args.output)
    elif args.job == "stream-wordcount":
        word_count.start_word_count_stream(spark, args.tables, args.state, args.max_files_per_trigger).awaitTermination()
    elif args.job == "stream-landings":
        landings.start_daily_landings_stream(spark, args.tables, args.state, args.max_files_per_trigger).awaitTermination()
    elif args.job == "stream-ingest":
        ingest.start_book_ingest_stream(spark, args.tables, args.state, args.max_files_per_trigger).awaitTermination()
    elif args.job == "ingest":
        print(f"files ingested: {jobs.ingest_job(spark, args.tables, args.state, args.max_files)}")
    elif args.job == "count-landed":
        print(f"files counted: {jobs.count_landed_job(spark, args.tables, args.state, args.max_files)}")


if __name__ == "__main__":
    main()
