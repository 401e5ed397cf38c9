"""All-pairs nearest neighbours checked against plain-Python cosine."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from quire.operators import neighbors as N
from quire.operators import similarity as S
from quire.plans import similarity as plans
from tests.bruteforce import bucket, cosine, tokens, top_k
from tests.conftest import table_folder


@pytest.fixture(scope="module")
def corpus():
    folder = table_folder("sf0.01")
    rows = duckdb.sql(f"SELECT file_name, text FROM read_parquet('{folder}/book_texts.parquet')").fetchall()
    m = len(rows)
    tf = {n: Counter(bucket(t) for t in tokens(x)) for n, x in rows}
    df = Counter(b for c in tf.values() for b in c)
    w = {n: {b: c * math.log((m + 1) / (df[b] + 1)) for b, c in cs.items()} for n, cs in tf.items()}
    return folder, rows, w


def expected_all(w, k):
    out = {}
    for a in w:
        out[a] = top_k({b: cosine(w[a], w[b]) for b in w if b != a}, k)
    return out


def test_similar_books_all(spark, corpus):
    folder, _, w = corpus
    want = expected_all(w, 5)
    got = defaultdict(list)
    for r in plans.similar_books_all(spark, folder).orderBy("file_name", "rank").collect():
        got[r.file_name].append((r.neighbor, r.similarity))
    assert dict(got) == want


def test_many_blocks_give_the_same_answer(spark, corpus):
    folder, _, w = corpus
    books = spark.read.parquet(f"{folder}/book_texts.parquet")
    tf = S.hashed_term_counts(books)
    vec = N.unit_vectors(S.tfidf_features(tf, S.idf_weights(tf, books)), books)
    for ranked in (N.top_k_neighbors(vec, vec, 5, S.NUM_FEATURES, block_size=4), N.top_k_within(vec, 5, S.NUM_FEATURES, block_size=4)):
        got = defaultdict(list)
        for r in ranked.orderBy("key", "rank").collect():
            got[r.key].append((r.neighbor, r.similarity))
        assert dict(got) == expected_all(w, 5)


def vectors_of(spark, folder):
    books = spark.read.parquet(f"{folder}/book_texts.parquet")
    tf = S.hashed_term_counts(books)
    return N.unit_vectors(S.tfidf_features(tf, S.idf_weights(tf, books)), books)


def neighbors_of(ranked):
    got = defaultdict(list)
    for r in ranked.orderBy("key", "rank").collect():
        got[r.key].append((r.neighbor, r.similarity))
    return dict(got)


def test_more_items_are_not_copied_more_often():
    # an item is copied to each block of the other side
    assert N.block_count(2_800, 16_384) == N.block_count(28_000, 16_384) == N.block_count(100_000, 16_384) == 8
    assert N.block_count(1_000_000, 16_384) == 62, "blocks stay small enough for a task"
    assert N.block_count(200_000, N.BLOCK_SIZE) == 8


def test_books_are_compared_by_vectors_made_in_their_own_rows(spark, corpus, monkeypatch):
    folder, _, w = corpus
    seen = []
    stored = plans.materialize
    monkeypatch.setattr(plans, "materialize", lambda df: seen.append(df) or stored(df))
    monkeypatch.setattr(plans, "read_books", lambda spark, folder: spark.read.parquet(f"{folder}/book_texts.parquet"))
    assert neighbors_of(plans.similar_books_all(spark, folder).withColumnRenamed("file_name", "key")) == expected_all(w, 5)
    assert seen and not [df for df in seen if "Exchange" in df._jdf.queryExecution().executedPlan().toString()]


def test_parts_of_blocks_give_the_same_answer(spark, corpus, monkeypatch):
    folder, _, w = corpus
    monkeypatch.setattr(N, "PART", 3)
    vec = vectors_of(spark, folder)
    for block_size in (10, 100):
        assert neighbors_of(N.top_k_within(vec, 5, S.NUM_FEATURES, block_size)) == expected_all(w, 5)
        assert neighbors_of(N.top_k_neighbors(vec, vec, 5, S.NUM_FEATURES, block_size=block_size)) == expected_all(w, 5)


def test_items_travel_once_for_all_their_groups(spark, corpus):
    folder, _, w = corpus
    vec = vectors_of(spark, folder)
    centers = np.eye(4, S.NUM_FEATURES)
    near = N.nearest_centroids(vec, centers, 4)
    assert near.count() == len(w)
    grouped = vec.withColumn("group", F.pmod(F.xxhash64("key"), F.lit(4)).cast("int"))
    assert neighbors_of(N.top_k_neighbors(near, grouped, 5, S.NUM_FEATURES, block_size=10, grouped=True)) == expected_all(w, 5)


def test_author_similarity(spark, corpus):
    folder, rows, w = corpus
    authors = {}
    for n, text in rows:
        m = re.search(r"Author:[ \t\n\x0b\f\r]*([^\n\r\x85\u2028\u2029]+?)\r?\n", text or "")
        if m:
            authors[n] = m.group(1)
    summed = defaultdict(lambda: defaultdict(float))
    for n, a in authors.items():
        for b, v in w[n].items():
            summed[a][b] += v
    want = {}
    for a in summed:
        want[a] = top_k({b: cosine(summed[a], summed[b]) for b in summed if b != a}, 3)
    got = defaultdict(list)
    for r in plans.author_similarity(spark, folder).orderBy("author", "rank").collect():
        got[r.author].append((r.other_author, r.similarity))
    assert dict(got) == want


def test_approx_similar_books_recall(spark, corpus):
    folder, _, w = corpus
    want = expected_all(w, 5)
    got = {}
    for r in plans.approx_similar_books(spark, folder).collect():
        got.setdefault(r.file_name, []).append((r.neighbor, r.similarity))
    assert set(got) == set(want)
    found = total = 0
    for name, exact in want.items():
        rows = got.get(name, [])
        assert len(rows) <= 5 and all(n != name for n, _ in rows)
        fifth = exact[-1][1] if exact else None
        returned = {n for n, _ in rows}
        for n, s in exact:
            total += 1
            if n in returned or any(round(v, 6) == fifth for _, v in rows if s == fifth):
                found += 1
        for n, v in rows:
            assert v == pytest.approx(cosine(w[name], w[n]), abs=1e-9)
    assert found >= 0.9 * total


def test_landed_book_neighbors(spark, corpus):
    folder, rows, _ = corpus
    from quire.plans.landing import landed_books

    m = len(rows)
    tf = {n: Counter(bucket(t) for t in tokens(x)) for n, x in rows}
    df = Counter(b for c in tf.values() for b in c)
    idf = {b: math.log((m + 1) / (df.get(b, 0) + 1)) for b in range(2000)}
    stored = {n: {b: c * idf[b] for b, c in cs.items()} for n, cs in tf.items()}
    landed = {r.file_name: r.text for r in landed_books(spark, folder).collect()}
    want = {}
    for name, text in landed.items():
        vec = {b: c * idf[b] for b, c in Counter(bucket(t) for t in tokens(text)).items()}
        want[name] = top_k({s: cosine(vec, sv) for s, sv in stored.items()}, 5)
    got = defaultdict(list)
    for r in plans.landed_book_neighbors(spark, folder).orderBy("file_name", "rank").collect():
        got[r.file_name].append((r.stored_file_name, r.similarity))
    assert dict(got) == want
