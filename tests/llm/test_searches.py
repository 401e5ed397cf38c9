"""Searches of vectors and texts against plain computations and SQL.

All vectors and texts here are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from quire.llm import lexical, queries, vector_search
from quire.llm.ball_tree import BallTree, top_matches
from quire.llm.cover_tree import CoverTree, hard_negatives
from quire.llm.lexical import ranked_search
from tests.compare import normalize
from tests.conftest import table_folder

VECTORS = "vec_id long, embedding array<double>, label int, rank string, place string"


def unusable() -> list[tuple]:
    values = [(None, [0.1] * 6, 1), (600, None, 1), (610, [], 1), (620, [0.1, None, 0.0, 0.0, 0.0, 0.0], 1), (630, [math.nan] * 6, 1), (640, [math.inf] * 6, 1)]
    return [(*row, None, "x") for row in values]


def clustered(count: int) -> list[tuple]:
    pick = np.random.default_rng(5)
    centres = pick.normal(size=(7, 6))
    rows = [(k, (centres[k % 7] + 0.2 * pick.normal(size=6)).round(2).tolist(), k % 3, None, "x") for k in range(count)]
    return rows + [(1000 + k, rows[1][1], 1, None, None) for k in range(60)] + [rows[3], rows[3]]


def whole(rows: list[tuple]) -> dict[int, tuple[list[int], int]]:
    return {row[0]: ([math.floor(256 * x) for x in row[1]], row[2]) for row in rows}


def best(scores: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
    return sorted(scores, key=lambda s: (-s[0], s[1]))[:k]


def dot(a: list[int], b: list[int]) -> int:
    return sum(x * y for x, y in zip(a, b))


@pytest.fixture()
def small_shards(monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_VALUES", 600)


def test_top_matches_equal_all_pairs_over_several_shards(spark, small_shards):
    rows = clustered(300)
    known = whole(rows)
    want = [
        (query, rank, found, score)
        for query in known
        if query % 10 == 0
        for rank, (score, found) in enumerate(best([(dot(known[query][0], v), k) for k, (v, _) in known.items() if k != query], 5), 1)
    ]
    # the one vector of another length has nothing to compare with
    table = spark.createDataFrame(rows + unusable() + [(500, [1.0, 2.0], 1, None, None)], VECTORS)
    got = top_matches(table, F.col("vec_id") % 10 == 0)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0], 1, None, None), (1, [2.0], 1, None, None)], VECTORS)
    assert [tuple(r) for r in top_matches(table, F.lit(True)).orderBy("query_id").collect()] == [(0, 1, 1, 131072), (1, 1, 0, 131072)]
    assert not top_matches(table.limit(0), F.lit(True)).collect()
    assert not hard_negatives(table, F.lit(True)).collect()
    assert not hard_negatives(table.limit(0), F.lit(True)).collect()
    assert not hard_negatives(spark.createDataFrame(unusable(), VECTORS), F.lit(True)).collect()


def test_hard_negatives_equal_all_pairs_over_several_shards(spark, small_shards):
    rows = clustered(300)
    known = whole(rows)
    want = []
    for anchor, (vector, label) in known.items():
        if anchor % 20:
            continue
        scores = [(dot(vector, v), k, own) for k, (v, own) in known.items() if k != anchor]
        for positive, name in best([(s, k) for s, k, own in scores if own == label], 5):
            near = [(s, k) for s, k, own in scores if own != label and 30 * positive <= 100 * s <= 90 * positive]
            want += [(anchor, name, rank, k, positive, s) for rank, (s, k) in enumerate(best(near, 10), 1)]
    table = spark.createDataFrame(rows + unusable() + [(2000, rows[0][1], None, None, None)], VECTORS)
    got = hard_negatives(table, F.col("vec_id") % 20 == 0)
    assert want and sorted(tuple(r) for r in got.collect()) == sorted(want)


@pytest.mark.parametrize("kind", [BallTree, CoverTree])
@pytest.mark.parametrize("spread", [0.0, 0.5, 50.0])
def test_trees_hold_every_row_once_and_bound_its_products(kind, spread):
    pick = np.random.default_rng(3)
    points = np.floor(pick.normal(size=(1500, 5)) * spread + pick.integers(-90, 90, (3, 5))[pick.integers(0, 3, 1500)])
    tree, asks = kind(points), np.floor(pick.normal(size=(20, 5)) * 100)
    assert sorted(tree.order.tolist()) == list(range(1500))
    leaves = [n for n, node in enumerate(tree.nodes) if not node.children]
    assert sum(tree.nodes[n].end - tree.nodes[n].start for n in leaves) == 1500
    least, most = tree.bounds(leaves, asks)
    for row, number in enumerate(leaves):
        node = tree.nodes[number]
        products = points[tree.order[node.start : node.end]] @ asks.T
        assert (products >= least[row]).all() and (products <= most[row]).all()


def plain_search(docs: list[tuple], items: dict[int, str], k: int) -> list[tuple]:
    def terms(text: str | None) -> Counter:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower))

    bags = [(doc_id, terms(text)) for doc_id, text, *_ in docs]
    bags = [(doc_id, bag) for doc_id, bag in bags if bag]
    length, found = sum(sum(bag.values()) for _, bag in bags), []
    df = Counter(term for _, bag in bags for term in bag)
    for item, text in items.items():
        scores = []
        for doc_id, bag in bags:
            m = 50 + 50 * sum(bag.values()) * len(bags) // length
            score = sum(math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 20 * m)) for t in terms(text) if t in bag)
            if score and doc_id is not None:
                scores.append((score, doc_id))
        found += [(item, rank, doc_id, score) for rank, (score, doc_id) in enumerate(best(scores, k), 1)]
    return found


def test_ranked_search_equals_plain_scoring(spark, monkeypatch):
    monkeypatch.setattr(lexical, "ITEMS", 2)
    pick = random.Random(4)
    words = ["the", "The", "año", "x1", "B", "\x7f", "–", "q-r", "zebra", "of", "10", "Ñu"]
    docs = [(k, " ".join(pick.choices(words, k=pick.randint(1, 9))), "x", "y") for k in range(200)]
    docs += [(300 + k, "the zebra of x1", None, None) for k in range(80)] + [(250, "the zebra", None, None)] * 3
    docs += [(None, "zebra zebra", None, None), (260, None, None, None), (261, "", None, None), (262, " -- ", None, None), (263, "zebra " * 30000, None, None)]
    items = {1: "The ZEBRA of the zoo", 2: "año Ñu – 10", 3: "nothing here", 4: "", 5: "q r b"}
    table = spark.createDataFrame(docs, "doc_id long, text string, terms string, m string")
    asked = spark.createDataFrame([*items.items(), (6, None), (None, "zebra"), (1, "zoo zebra")], "item_id long, text string")
    got = ranked_search(table, asked, 20)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in got.collect()) == sorted(plain_search(docs, items, 20))
    assert not ranked_search(table.limit(0), asked).collect() and not ranked_search(table, asked.limit(0)).collect()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", [(queries.ranked_documents, queries.RANKED_DOCUMENTS_SQL), (queries.nearest_embeddings, queries.NEAREST_EMBEDDINGS_SQL)])
def test_searches_of_tables_match_their_sql(spark, scale, query, sql):
    folder = table_folder(scale)
    con = duckdb.connect()
    for name in ("documents", "benchmark", "embeddings"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    found = query(spark, folder)
    want = con.sql(sql)
    assert found.columns == want.columns
    assert normalize([tuple(r) for r in found.collect()]) == normalize(want.fetchall())
