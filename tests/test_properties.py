"""Properties over random inputs: counts add up, results ignore
partitioning, the rewritten band join equals the literal one, degree sums
equal the edge count, cosine is symmetric and within [0, 1]."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quire.operators import network, similarity, wordcount
from tests.compare import as_landed

# Letters, digits, punctuation and every kind of white space the rules treat
# differently, including vertical tab, no-break space and a combining accent.
ALPHABET = list("abcXYZ09 ,.'-\t\r\f") + ["\x0b", "\u00a0", "\u00e9", "\u0301", "\u00df"]
texts = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=12)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def raw(text):
    return re.findall(r"[^ \t\n\r\f]+", text)


def clean(text):
    return re.findall(r"[^ \t\n\r\f]+", re.sub(r"[^a-zA-Z \t\n\x0b\f\r]", "", text).lower())


@SETTINGS
@given(lines=texts)
def test_word_counts_match_and_ignore_partitioning(spark, lines):
    df = spark.createDataFrame([(t,) for t in lines], "text string")
    for parts in (1, 5):
        got_raw = {r.word: r["count"] for r in wordcount.word_count_raw(df.repartition(parts)).collect()}
        got_clean = {r.word: r["count"] for r in wordcount.word_count_clean(df.repartition(parts)).collect()}
        assert got_raw == Counter(w for t in lines for w in raw(t))
        assert got_clean == Counter(w for t in lines for w in clean(t))


author_years = st.lists(
    st.tuples(st.sampled_from(["A", "B", "C", "D", "E", "a", "A "]), st.integers(1960, 2000)), min_size=1, max_size=25
)


@SETTINGS
@given(rows=author_years, window=st.integers(1, 12), salts=st.integers(1, 4))
def test_band_join_equals_the_literal_condition(spark, rows, window, salts):
    dated = spark.createDataFrame(
        [(f"f{i}", a, y) for i, (a, y) in enumerate(rows)], "file_name string, author string, year int"
    )
    want = {
        (a, b)
        for a, ya in rows
        for b, yb in rows
        if a != b and 0 < yb - ya <= window
    }
    edges = network.influence_edges(dated, window, salts)
    got = {(r.influencer, r.influenced) for r in edges.collect()}
    assert got == want
    metrics = {r.author: (r.in_degree, r.out_degree) for r in network.author_metrics(dated, window).collect()}
    assert metrics == {a: (sum(b == a for _, b in want), sum(b == a for b, _ in want)) for a, _ in rows}


words = st.lists(st.sampled_from(["cat", "dog", "bird", "fish", "the", "owl", "", "cat-dog"]), max_size=8)


@SETTINGS
@given(docs=st.lists(words, min_size=2, max_size=6))
def test_cosine_is_symmetric_and_bounded(spark, docs):
    books = spark.createDataFrame([(f"d{i}", " ".join(d)) for i, d in enumerate(docs)], "file_name string, text string")
    tf = similarity.hashed_term_counts(books)
    idf = similarity.idf_weights(tf, books)
    names = [f"d{i}" for i in range(len(docs))]
    scores = {}
    for target in names:
        for r in similarity.cosine_to_target(tf, idf, books, target).collect():
            scores[(target, r.file_name)] = r.similarity
    for (a, b), s in scores.items():
        assert -1e-12 <= s <= 1 + 1e-12
        assert abs(s - scores[(b, a)]) < 1e-9


LINE_PIECES = ["Title:", "Author: Ann", "Release Date:", "Language: fr", "Character set encoding: ASCII",
               " ", "\t", "\r", "x", "[EBook #7]", "2001", "Title: A \r", "Release date: 1999"]
books_as_lines = st.lists(
    st.lists(st.lists(st.sampled_from(LINE_PIECES), min_size=1, max_size=3).map("".join), min_size=1, max_size=6),
    min_size=1,
    max_size=4,
)


@SETTINGS
@given(books=books_as_lines)
def test_header_fields_from_lines_equal_whole_text_matching(spark, books):
    from quire.operators import line_headers, metadata

    named = {f"b{k}": lines for k, lines in enumerate(books)}
    got = {r.file_name: tuple(r) for r in line_headers.header_fields_from_lines(*as_landed(spark, named, 40)).collect()}
    whole = spark.createDataFrame([(name, "\n".join(lines)) for name, lines in named.items()], "file_name string, text string")
    assert got == {r.file_name: tuple(r) for r in metadata.book_metadata(whole).collect()}
