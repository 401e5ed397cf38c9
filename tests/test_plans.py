"""Physical-plan checks: core queries stay JVM-side, prune columns at the
scan, aggregate partially before shuffling and never plan a nested loop."""

from __future__ import annotations

import pytest

from quire.plans import corpus, landing, network, similarity
from quire.sources.storage import materialize
from quire.sources.tables import read_books, spread
from tests.conftest import table_folder

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        landing.word_count_clean,
        landing.word_count_raw,
        landing.load_books,
        corpus.book_metadata,
        corpus.metadata_summary,
        corpus.inverted_index,
        corpus.tfidf_terms,
        network.influence_edges,
        similarity.hashed_term_counts,
        similarity.top_similar_books,
    ],
    ids=lambda f: f.__name__,
)
def test_core_queries_have_no_python_in_the_plan(spark, query):
    plan = plan_of(query(spark, table_folder("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_word_count_aggregates_partially_before_the_shuffle(spark):
    plan = plan_of(landing.word_count_clean(spark, table_folder("sf0.01")))
    assert "partial_count" in plan
    assert "SortAggregate" not in plan


def test_scans_read_only_needed_columns(spark):
    counts = landing.word_count_clean(spark, table_folder("sf0.01"))
    scan = [line for line in plan_of(counts).splitlines() if "FileScan" in line][0]
    assert "text" in scan and "modified_at" not in scan
    years = corpus.inline_release_year(spark, table_folder("sf0.01"))
    scan = [line for line in plan_of(years).splitlines() if "FileScan" in line][0]
    assert "file_name" in scan and "text" in scan


def test_band_join_is_an_equi_join(spark):
    plan = plan_of(network.influence_edges(spark, table_folder("sf0.01")))
    assert "NestedLoop" not in plan and "Cartesian" not in plan


@pytest.mark.parametrize(
    "query", [network.influence_edges, network.influence_edge_weights, network.mutual_influence_pairs], ids=lambda f: f.__name__
)
def test_links_between_authors_are_not_grouped(spark, query):
    """They are far more than the authors, so a task could not hold its share."""
    plan = plan_of(query(spark, table_folder("sf0.01")))
    assert "Join" in plan and "Aggregate" not in plan


def test_spread_only_repartitions_small_scans(spark):
    books = spark.read.parquet(f"{table_folder('sf0.01')}/book_texts.parquet")
    target = spark.sparkContext.defaultParallelism
    assert spread(books).rdd.getNumPartitions() == target
    wide = books.repartition(target * 2)
    assert spread(wide) is wide


def test_materialize_keeps_rows(spark):
    books = read_books(spark, table_folder("sf0.01"))
    assert materialize(books.select("file_name")).count() == books.count()


@pytest.mark.parametrize("query", [landing.landing_validation, landing.book_version_history], ids=lambda q: q.__name__)
def test_file_facts_do_not_shuffle_line_text(spark, query):
    # a distinct is shuffled by all of its columns
    shuffles = [line for line in plan_of(query(spark, table_folder("sf0.001"))).splitlines() if "Exchange hashpartitioning" in line]
    assert any("filled#" in line for line in shuffles) and not any("text#" in line for line in shuffles)
