"""Hand-derived cases for tokenization, header extraction, the influence
network and TF-IDF, on small rows built here (including odd ones)."""

from __future__ import annotations

import math
import re

import pytest

from quire.functions.header import inline_year
from quire.operators import line_headers, metadata, network, similarity, terms, wordcount
from tests.compare import as_landed

LINES = ["The cat, the HAT.", "don't stop well-known", "café 42 x2", "", "a\tb  a"]


def _counts(df):
    return {r.word: r["count"] for r in df.collect()}


def test_raw_and_clean_word_counts(spark):
    lines = spark.createDataFrame([(t,) for t in LINES] + [(None,)], "text string")
    raw = _counts(wordcount.word_count_raw(lines))
    assert raw == {"a": 2, "The": 1, "cat,": 1, "the": 1, "HAT.": 1, "don't": 1, "stop": 1, "well-known": 1,
                   "café": 1, "42": 1, "x2": 1, "b": 1}
    clean = _counts(wordcount.word_count_clean(lines))
    assert clean == {"the": 2, "a": 2, "cat": 1, "hat": 1, "dont": 1, "stop": 1, "wellknown": 1, "caf": 1,
                     "x": 1, "b": 1}


def test_vertical_tab_stays_inside_a_word(spark):
    lines = spark.createDataFrame([("a\x0bb",)], "text string")
    assert _counts(wordcount.word_count_raw(lines)) == {"a\x0bb": 1}
    assert _counts(wordcount.word_count_clean(lines)) == {"a\x0bb": 1}


def test_similarity_tokens_keep_inner_empty_tokens(spark):
    books = spark.createDataFrame(
        [("x", "Don't stop, well-known café."), ("e", ""), ("s", "   "), ("n", None)], "file_name string, text string"
    )
    got = {r.file_name: r.tokens for r in similarity.similarity_tokens(books).collect()}
    assert got["x"] == ["stop", "", "well", "known", "caf"]
    assert got["e"] == [""]
    assert got["s"] == []
    assert got["n"] == []


HEADER_CASES = [
    ("Title: Sea Tales\nAuthor: Ann Lee\nRelease Date: May 5, 2004 [EBook #12]\nx",
     "Sea Tales", "Ann Lee", "May 5, 2004 ", 2004, 2004),
    ("no header", None, None, "", None, None),
    ("Title:\nAuthor: Bo\nx", "Author: Bo", "Bo", "", None, None),
    ("Title: A \r\nAuthor: Bo", "A ", None, "", None, None),
    ("Release Date: unknown [EBook #12345]\nx", None, None, "unknown ", None, 1234),
    ("Release Date: [EBook #1234]\nx", None, None, "[EBook #1234]", 1234, 1234),
    ("Release Date:\nMay 1999\nx", None, None, "May 1999", 1999, None),
    ("Release Date: May 1999", None, None, "", None, 1999),
    ("Release date: May 1999\nx", None, None, "", None, None),
]


def test_header_fields_and_year_rules(spark):
    rows = [(f"b{i}", c[0]) for i, c in enumerate(HEADER_CASES)] + [("null", None)]
    books = spark.createDataFrame(rows, "file_name string, text string")
    md = {r.file_name: r for r in metadata.book_metadata(books).collect()}
    inl = {r.file_name: r.y for r in books.select("file_name", inline_year("text").alias("y")).collect()}
    for i, (_, title, author, release, year, iyear) in enumerate(HEADER_CASES):
        r = md[f"b{i}"]
        assert (r.title, r.author, r.release_date, r.year) == (title, author, release, year), i
        assert inl[f"b{i}"] == iyear, i
    assert md["null"].release_date is None and inl["null"] is None


def test_influence_network_small_graph(spark):
    dated = spark.createDataFrame(
        [(f"f{i}", a, y) for i, (a, y) in enumerate(
            [("A", 2000), ("A", 2012), ("B", 2005), ("C", 2010), ("D", 2010), ("E", 2021), ("F", 2050)])],
        "file_name string, author string, year int",
    )
    edges = network.influence_edges(dated, 10)
    got = {(r.influencer, r.influenced) for r in edges.collect()}
    assert got == {("A", "B"), ("A", "C"), ("A", "D"), ("A", "E"), ("B", "A"), ("B", "C"), ("B", "D"),
                   ("C", "A"), ("D", "A")}
    metrics = {r.author: (r.in_degree, r.out_degree) for r in network.author_metrics(dated, 10).collect()}
    assert metrics == {"A": (3, 4), "B": (1, 3), "C": (2, 1), "D": (2, 1), "E": (1, 0), "F": (0, 0)}
    # the band join must not plan as a nested loop or a cartesian product
    plan = edges._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    with pytest.raises(ValueError):
        network.influence_edges(dated, 0)


def test_tfidf_and_cosine_small_corpus(spark):
    books = spark.createDataFrame(
        [("d1", "cat cat dog"), ("d2", "cat fish"), ("d3", "bird"), ("d4", None)], "file_name string, text string"
    )
    tf = similarity.hashed_term_counts(books)
    idf = similarity.idf_weights(tf, books)
    by_bucket = {r.bucket: r.idf for r in idf.collect()}
    assert len(by_bucket) == 2000
    assert by_bucket[451] == pytest.approx(math.log(5 / 3))
    for b in (1564, 134, 1376):
        assert by_bucket[b] == pytest.approx(math.log(5 / 2))
    sims = {r.file_name: r.similarity for r in similarity.cosine_to_target(tf, idf, books, "d1").collect()}
    assert sims == pytest.approx({"d2": 0.3624995, "d3": 0.0, "d4": 0.0}, abs=1e-6)


def test_ngrams_never_cross_books(spark):
    books = spark.createDataFrame([("a", "x y\nz"), ("b", "z x"), ("c", "solo"), ("d", None)],
                                  "file_name string, text string")
    got = {r.ngram: r["count"] for r in terms.ngram_counts(books, 2).collect()}
    assert got == {"x y": 1, "y z": 1, "z x": 1}
    assert {r.ngram: r["count"] for r in terms.ngram_counts(books, 3).collect()} == {"x y z": 1}


def test_word_search_requires_every_term(spark):
    books = spark.createDataFrame([("a", "Cat dog"), ("b", "cat"), ("c", "dog dog cat")],
                                  "file_name string, text string")
    got = {r.file_name for r in terms.word_search(books, ["CAT", "dog", "cat"]).collect()}
    assert got == {"a", "c"}


def test_summary_percentages_round_half_up(spark):
    # 1 of 8 is 12.5%; 3 of 8 is 37.5%: both sit exactly on a rounding edge
    rows = [(f"b{i}", "Title: T\n" if i < 3 else "x") for i in range(8)] + [("b8", None)] * 0
    books = spark.createDataFrame(rows, "file_name string, text string")
    summary = metadata.metadata_summary(metadata.book_metadata(books))
    got = {r.item: r.pct for r in summary.filter("section = 'coverage'").collect()}
    assert got["with_title"] == 37.5
    books2 = spark.createDataFrame([(f"b{i}", "Title: T\n" if i < 1 else "x") for i in range(16)], "file_name string, text string")
    got2 = {r.item: r.pct for r in metadata.metadata_summary(metadata.book_metadata(books2)).collect() if r.section == "coverage"}
    assert got2["with_title"] == 6.3 and got2["total_books"] is None


def test_salted_band_join_gives_the_same_edges(spark):
    rows = [(f"f{i}", f"A{i % 13}", 1990 + (i * 7) % 25) for i in range(60)]
    dated = spark.createDataFrame(rows, "file_name string, author string, year int")
    plain = {tuple(r) for r in network.influence_edge_weights(dated, 10, 1).collect()}
    salted = {tuple(r) for r in network.influence_edge_weights(dated, 10, 7).collect()}
    assert plain == salted and len(plain) > 20
    assert network.join_salts(0) == 1 and network.join_salts(10**9) == 20_000


def test_line_term_counts_equal_counts_of_the_joined_text(spark):
    lines = [
        ("a", 0, "Cat, dog."), ("a", 10, "   "), ("a", 20, "the fish"), ("a", 30, "bird --"), ("a", 40, "..."),
        ("b", 0, "..."), ("b", 5, " \t "),
        ("c", 0, "x\x0by"), ("c", 7, "don't stop"),
    ]
    df = spark.createDataFrame(lines, "file_name string, byte_offset long, text string")
    got = {(r.file_name, r.bucket): r.tf for r in similarity.line_term_counts(df).collect()}
    joined = {}
    for name, _, text in sorted(lines):
        joined[name] = text if name not in joined else joined[name] + "\n" + text
    books = spark.createDataFrame(sorted(joined.items()), "file_name string, text string")
    want = {(r.file_name, r.bucket): r.tf for r in similarity.hashed_term_counts(books).collect()}
    assert got == want


def test_line_counts_over_several_spans_with_copies(spark, monkeypatch):
    monkeypatch.setattr(similarity, "SPAN", 10)
    lines = [
        ("a", 0, "Cat, dog."), ("a", 10, "..."), ("a", 20, "the"), ("a", 31, "- -"),
        ("b", 0, "fish -"), ("b", 12, "... ..."), ("b", 25, "bird."), ("b", 27, "?"), ("c", 3, "..."),
    ]
    df = spark.createDataFrame(lines + lines[:3], "file_name string, byte_offset long, text string")
    counts = similarity.line_term_counts(df)
    got = {(r.file_name, r.bucket): r.tf for r in counts.collect()}
    joined = [(n, "\n".join(t for m, _, t in lines if m == n)) for n in "abc"]
    books = spark.createDataFrame(joined, "file_name string, text string")
    assert got == {(r.file_name, r.bucket): r.tf for r in similarity.hashed_term_counts(books).collect()}


def test_lines_are_counted_before_they_travel(spark):
    df = spark.createDataFrame([("a", 0, "Cat, dog.")], "file_name string, byte_offset long, text string")
    plan = similarity.line_term_counts(df)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert len(moved) == 2, "lines meet by span and the spans' vectors by key"
    assert not [m for m in moved if re.search(r"\b(text|__s|s|__words|tokens)#", m)]


LINE_BOOKS = {
    # label with its value on the next line, after blank lines
    "a": ["x", "Title:", "   ", "\t", "Sea Tales", "Author: Ann", "Release Date: May 1999 [EBook #1]", "end"],
    # a value on the last line is missed; the release date ends at '['
    "b": ["Release Date: [EBook #12]", "Author: Bo"],
    # a label with only blank lines after it, up to the end
    "c": ["Title:", "  ", " "],
    # a label alone on the last line, then a miscased one
    "d": ["Release date: 2001", "body", "Language: French  ", "Language:"],
    # values with carriage returns and a later label in the body
    "e": ["Title: A \r", "Title: B", "Character set encoding: UTF-8", "Author: \r", "x"],
    # offsets far apart: successor beyond the next bucket
    "f": ["Author:", "Ann Lee", "tail"],
}


@pytest.mark.parametrize("gap", [10, 5000])
@pytest.mark.parametrize("broadcast", [0, 100])
def test_header_fields_from_lines_match_the_joined_text(spark, monkeypatch, gap, broadcast):
    monkeypatch.setattr(line_headers, "STRETCH_BYTES", 64)
    monkeypatch.setattr(line_headers, "BROADCAST_LABELS", broadcast)
    got = {r.file_name: tuple(r) for r in line_headers.header_fields_from_lines(*as_landed(spark, LINE_BOOKS, gap)).collect()}
    books = spark.createDataFrame([(n, "\n".join(ls)) for n, ls in LINE_BOOKS.items()], "file_name string, text string")
    want = {r.file_name: tuple(r) for r in metadata.book_metadata(books).collect()}
    assert got == want
