"""Author-network queries over ``book_texts`` in a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import graph, network
from quire.sources.storage import materialize
from quire.sources.tables import read_books

WINDOW = 10


def author_years(spark: SparkSession, folder: str) -> DataFrame:
    return network.author_years(read_books(spark, folder))


def influence_edges(spark: SparkSession, folder: str, window: int = WINDOW) -> DataFrame:
    return edges_of(dated_books(spark, folder), window)


def influence_edge_weights(spark: SparkSession, folder: str, window: int = WINDOW) -> DataFrame:
    dated = dated_books(spark, folder)
    return network.influence_edge_weights(dated, window, salts_for(dated))


def dated_books(spark: SparkSession, folder: str) -> DataFrame:
    """Author-years extracted once and materialized: the vertices and the
    edges of the network both read them.  The fields of every book (one small
    row each) are materialized before filtering, so the regex work is not
    pushed below the spread of the corpus and runs on every core."""
    fields = materialize(network.author_year_fields(read_books(spark, folder)))
    return materialize(network.dated_only(fields))


def salts_for(dated: DataFrame) -> int:
    """Salting of the band join, sized from the distinct (author, year) rows."""
    return network.join_salts(dated.select("author", "year").distinct().count())


def edges_of(dated: DataFrame, window: int = WINDOW) -> DataFrame:
    return network.influence_edges(dated, window, salts_for(dated))


def author_metrics(spark: SparkSession, folder: str, window: int = WINDOW) -> DataFrame:
    """``author, in_degree, out_degree`` of every author of a dated book."""
    return network.author_metrics(dated_books(spark, folder), window)


def top_influential(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return network.top_influential(author_metrics(spark, folder), k)


def top_influenced(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return network.top_influenced(author_metrics(spark, folder), k)


def network_summary(spark: SparkSession, folder: str, window: int = WINDOW, k: int = 5) -> DataFrame:
    dated = dated_books(spark, folder)
    return network.network_summary(dated, network.author_metrics(dated, window), window, k)


def mutual_influence_pairs(spark: SparkSession, folder: str, window: int = WINDOW) -> DataFrame:
    dated = dated_books(spark, folder)
    return network.mutual_influence_pairs(dated, window, salts_for(dated))


def author_pagerank(spark: SparkSession, folder: str, window: int = WINDOW) -> DataFrame:
    """PageRank of every author of a dated book over the influence edges."""
    net = network.grouped_network(dated_books(spark, folder), window)
    return network.of_members(net, graph.pagerank(net.groups, net.edges))


def author_components(spark: SparkSession, folder: str, window: int = WINDOW) -> DataFrame:
    """Undirected connected components of the influence network."""
    net = network.grouped_network(dated_books(spark, folder), window)
    # the authors of a group without edges are not connected to each other either
    joined = net.groups.where("in_degree + out_degree > 0").select("author", "size")
    found = network.of_members(net, graph.connected_components(joined, net.edges))
    alone = {"component": F.coalesce("component", "author"), "component_size": F.coalesce("component_size", F.lit(1))}
    return found.withColumns(alone)


def influence_reach(spark: SparkSession, folder: str, window: int = WINDOW) -> DataFrame:
    """Number of authors each author reaches through chains of edges."""
    net = network.grouped_network(dated_books(spark, folder), window)
    return network.of_members(net, graph.reach_counts(net.groups.select("author", "size"), net.edges))


def out_degree(spark: SparkSession, folder: str, window: int = WINDOW) -> DataFrame:
    """``author, out_degree`` for authors with at least one outgoing edge."""
    return network.out_degree(author_metrics(spark, folder, window))


def in_degree(spark: SparkSession, folder: str, window: int = WINDOW) -> DataFrame:
    """``author, in_degree`` for authors with at least one incoming edge."""
    return network.in_degree(author_metrics(spark, folder, window))


def distinct_authors(spark: SparkSession, folder: str) -> DataFrame:
    """The vertex set: every author of a dated book."""
    return network.distinct_authors(dated_books(spark, folder))
