"""Hashed TF-IDF and cosine rankings checked against a plain-Python
computation (own MurmurHash3, own tokenizer) over the small-scale corpus."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pytest

from quire.plans import similarity as plans
from tests.bruteforce import bucket, cosine, tokens
from tests.conftest import table_folder


def test_bucket_vectors():
    known = {"": 1372, "a": 467, "cat": 451, "dog": 1564, "bird": 134, "fish": 1376, "whale": 945, "elephant": 1591}
    assert {t: bucket(t) for t in known} == known


@pytest.fixture(scope="module")
def corpus():
    folder = table_folder("sf0.01")
    rows = duckdb.sql(f"SELECT file_name, text FROM read_parquet('{folder}/book_texts.parquet')").fetchall()
    tf = {name: Counter(bucket(t) for t in tokens(text)) for name, text in rows}
    m = len(rows)
    df = Counter(b for c in tf.values() for b in c)
    idf = {b: math.log((m + 1) / (df.get(b, 0) + 1)) for b in range(2000)}
    weights = {name: {b: c * idf[b] for b, c in counts.items()} for name, counts in tf.items()}
    return folder, rows, tf, idf, weights


def test_term_counts_and_idf(spark, corpus):
    folder, _, tf, idf, _ = corpus
    got = {(r.file_name, r.bucket): r.tf for r in plans.hashed_term_counts(spark, folder).collect()}
    assert got == {(n, b): c for n, counts in tf.items() for b, c in counts.items()}
    got_idf = {r.bucket: r.idf for r in plans.idf_weights(spark, folder).collect()}
    assert got_idf == pytest.approx(idf, abs=1e-9)


def test_tfidf_features_drop_zero_weights(spark, corpus):
    folder, _, _, _, weights = corpus
    got = {(r.file_name, r.bucket): r.weight for r in plans.tfidf_features(spark, folder).collect()}
    want = {(n, b): w for n, ws in weights.items() for b, w in ws.items() if w != 0.0}
    assert got == pytest.approx(want, abs=1e-9)


def test_similarity_tokens_positions(spark, corpus):
    folder, rows, _, _, _ = corpus
    got = {}
    for r in plans.similarity_tokens(spark, folder).collect():
        got.setdefault(r.file_name, {})[r.position] = r.token
    want = {n: dict(enumerate(tokens(t))) for n, t in rows if tokens(t)}
    assert got == want


def test_cosine_and_top_similar(spark, corpus):
    folder, rows, _, _, weights = corpus
    target = min(n for n, _ in rows)
    want = {n: cosine(weights[target], weights[n]) for n, _ in rows if n != target}
    got = {r.file_name: r.similarity for r in plans.cosine_to_target(spark, folder).collect()}
    assert got == pytest.approx(want, abs=1e-9)
    ranked = sorted(want.items(), key=lambda kv: (-round(kv[1], 6), kv[0]))[:5]
    top = [(r["rank"], r.file_name, r.similarity) for r in plans.top_similar_books(spark, folder).collect()]
    assert top == [(i + 1, n, round(s, 6)) for i, (n, s) in enumerate(ranked)]


def test_unknown_target_is_an_error(spark, corpus):
    folder = corpus[0]
    with pytest.raises(ValueError):
        plans.cosine_to_target(spark, folder, target="no-such-book.txt")


def test_sampled_similarity_fits_idf_on_the_sample(spark, corpus):
    folder, rows, _, _, _ = corpus
    sample = sorted(rows)[:10]
    m = len(sample)
    tf = {n: Counter(bucket(t) for t in tokens(x)) for n, x in sample}
    df = Counter(b for c in tf.values() for b in c)
    w = {n: {b: c * math.log((m + 1) / (df[b] + 1)) for b, c in cs.items()} for n, cs in tf.items()}
    target = sample[0][0]
    scores = {n: cosine(w[target], w[n]) for n in w if n != target}
    ranked = sorted(scores.items(), key=lambda kv: (-round(kv[1], 6), kv[0]))[:5]
    got = [(r["rank"], r.file_name, r.similarity) for r in plans.tfidf_similarity(spark, folder, n=10).collect()]
    assert got == [(i + 1, n, round(s, 6)) for i, (n, s) in enumerate(ranked)]
