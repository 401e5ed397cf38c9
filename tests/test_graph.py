"""Graph algorithms checked against direct computations in Python on the
influence network (whose edges are checked against SQL elsewhere)."""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np
import pytest

from quire.operators import graph
from quire.plans import network as plans
from tests.conftest import table_folder


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def net(request, spark):
    folder = table_folder(request.param)
    authors = sorted(r.author for r in plans.author_years(spark, folder).select("author").distinct().collect())
    edges = {(r.influencer, r.influenced) for r in plans.influence_edges(spark, folder).collect()}
    return folder, authors, edges


def test_pagerank_solves_the_linear_system(spark, net):
    folder, authors, edges = net
    idx = {a: i for i, a in enumerate(authors)}
    n, d = len(authors), 0.85
    out = defaultdict(list)
    for a, b in edges:
        out[a].append(b)
    m = np.zeros((n, n))
    for a in authors:
        if out[a]:
            for b in out[a]:
                m[idx[b], idx[a]] += 1.0 / len(out[a])
        else:
            m[:, idx[a]] += 1.0 / n
    rank = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    got = {r.author: r.rank for r in plans.author_pagerank(spark, folder).collect()}
    assert set(got) == set(authors)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for a in authors:
        assert got[a] == pytest.approx(rank[idx[a]], abs=1e-9)


def test_components(spark, net):
    folder, authors, edges = net
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    comp = {}
    for a in authors:
        if a in comp:
            continue
        seen, todo = {a}, [a]
        while todo:
            x = todo.pop()
            for y in adj[x]:
                if y not in seen:
                    seen.add(y)
                    todo.append(y)
        root = min(seen)
        for x in seen:
            comp[x] = (root, len(seen))
    got = {r.author: (r.component, r.component_size) for r in plans.author_components(spark, folder).collect()}
    assert got == comp


def test_reach(spark, net):
    folder, authors, edges = net
    out = defaultdict(set)
    for a, b in edges:
        out[a].add(b)
    want = {}
    for a in authors:
        seen, todo = set(), deque(out[a])
        while todo:
            x = todo.popleft()
            if x not in seen:
                seen.add(x)
                todo.extend(out[x])
        seen.discard(a)
        want[a] = len(seen)
    got = {r.author: r.reach for r in plans.influence_reach(spark, folder).collect()}
    assert got == want


def test_small_graph(spark):
    v = spark.createDataFrame([(a, 1) for a in "ABCDEF"], "author string, size long")
    e = spark.createDataFrame([("A", "B"), ("B", "A"), ("B", "C"), ("D", "E")], "influencer string, influenced string")
    comps = {r.author: (r.component, r.component_size) for r in graph.connected_components(v, e).collect()}
    assert comps == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "D": ("D", 2), "E": ("D", 2), "F": ("F", 1)}
    reach = {r.author: r.reach for r in graph.reach_counts(v, e).collect()}
    assert reach == {"A": 2, "B": 2, "C": 0, "D": 1, "E": 0, "F": 0}


def test_authors_of_equal_years(spark, scratch_dir):
    """Groups of one year have no edges inside, groups of near years have."""
    years = {"A": [1900], "B": [1900], "C": [1950, 1955], "D": [1950, 1955], "E": [1962], "F": [1990], "G": [1990], "H": [1999], "I": [2050, 2051]}
    books = [(f"{a}{y}", f"Author: {a}\nRelease Date: {y}\n") for a, own in years.items() for y in own]
    spark.createDataFrame(books, "file_name string, text string").write.parquet(f"{scratch_dir}/book_texts.parquet")
    parts = {r.author: (r.component, r.component_size) for r in plans.author_components(spark, scratch_dir).collect()}
    assert parts == {
        "A": ("A", 1), "B": ("B", 1), "C": ("C", 3), "D": ("C", 3), "E": ("C", 3), "F": ("F", 3), "G": ("F", 3), "H": ("F", 3), "I": ("I", 1),
    }
    reach = {r.author: r.reach for r in plans.influence_reach(spark, scratch_dir).collect()}
    assert reach == {"A": 0, "B": 0, "C": 2, "D": 2, "E": 0, "F": 1, "G": 1, "H": 0, "I": 0}
    ranks = {r.author: r.rank for r in plans.author_pagerank(spark, scratch_dir).collect()}
    assert abs(sum(ranks.values()) - 1) < 1e-9 and ranks["C"] == ranks["D"] < ranks["E"]


def test_reach_lists_no_pairs_of_vertices_that_reach_each_other(spark, monkeypatch):
    """A hub linked both ways with every leaf; one vertex leads in, two lead out, two are apart."""
    leaves = [f"leaf{i}" for i in range(60)]
    links = [("hub", leaf) for leaf in leaves] + [(leaf, "hub") for leaf in leaves]
    links += [("in", "leaf0"), ("in", "side"), ("side", "out"), ("leaf1", "out"), ("out", "end"), ("x", "y")]
    v = spark.createDataFrame([(a, 2 if a == "end" else 1) for a in {a for link in links for a in link}], "author string, size long")
    e = spark.createDataFrame(links, "influencer string, influenced string")
    stored = []

    def counted(df):
        stored.append(df.count())
        return df

    monkeypatch.setattr(graph, "materialize", lambda df, keep=graph.materialize: counted(keep(df)))
    reach = {r.author: r.reach for r in graph.reach_counts(v, e).collect()}
    assert reach == {leaf: 63 for leaf in leaves} | {"hub": 63, "in": 65, "side": 3, "out": 2, "end": 0, "x": 1, "y": 0}
    assert max(stored) <= len(links)
