"""The author influence network.

Vertices are authors of *dated* books: books whose text has an ``Author:``
value and a four-digit year on its ``Release Date:`` line.  An edge ``a -> b``
exists when some dated book of ``b`` came out 1 to ``window`` years after a
dated book of ``a`` and ``a != b``.

The band condition ``0 < year_b - year_a <= window`` has no equality key, and
Spark would plan it as a nested-loop join.  We keep one row per author with all
its years, expand the later side to the years before it that are near enough,
and equi-join on year.  Two authors often meet in several years, and nearly all
authors of a period are linked, so the links are far more than the authors.  No
table of them is ever grouped or sorted: a link is kept only where its earliest
meeting is, which both rows tell by themselves.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions import header as H
from quire.sources.storage import materialize


def author_year_fields(books: DataFrame) -> DataFrame:
    """``file_name, author, year`` of every book, ``author`` ``''`` and
    ``year`` NULL when absent."""
    return books.select(
        "file_name",
        H.first_group("text", H.AUTHOR_PATTERN).alias("author"),
        H.inline_year("text").alias("year"),
    )


def dated_only(fields: DataFrame) -> DataFrame:
    """Distinct rows of :func:`author_year_fields` with both fields present."""
    return fields.filter((F.col("author") != "") & F.col("year").isNotNull()).distinct()


def author_years(books: DataFrame) -> DataFrame:
    """Distinct dated books: ``file_name, author, year``.

    ``author`` is the exact extracted string (case and spaces kept); ``year``
    the first four digits on the Release Date line."""
    return dated_only(author_year_fields(books))


def _check_window(window: int) -> None:
    if window < 1:
        raise ValueError(f"window must be at least 1 year, got {window}")


# Target number of distinct (author, year) rows per salt of one year: years
# are few, so without salting a year's authors meet in a single join task.
ROWS_PER_SALT = 50_000


def join_salts(author_year_rows: int, rows_per_salt: int = ROWS_PER_SALT) -> int:
    """How many ways to split each year of the band join."""
    return max(1, -(-author_year_rows // rows_per_salt))


# Tasks of the band join per salt.  Its output is far larger than its input, so
# the input's size must not decide how many tasks share the work.
TASKS_PER_SALT = 32


def _careers(dated: DataFrame) -> DataFrame:
    """``author, career, years``: each author's years in order, in ``career`` with
    the number of books of each."""
    counts = dated.groupBy("author", "year").agg(F.count("*").alias("books"))
    careers = counts.groupBy("author").agg(F.array_sort(F.collect_list(F.struct("year", "books"))).alias("career"))
    return careers.withColumn("years", F.col("career.year"))


def influence_pairs(dated: DataFrame, window: int = 10, salts: int = 1) -> DataFrame:
    """Every edge once, with the years and book counts of both authors:
    ``influencer, influenced, career_a, career_b``, and ``first, ahead, gaps``: for
    each year from ``first`` on, the influenced author's books of the ``window``
    years after it and the gap to the next one (NULL where the two meet in several spans).

    The years before an influenced author's books form *spans* without gaps.  An
    influencer may have several years in them; the first one makes the edge.

    The join key is the year, which has few values.  With ``salts > 1`` the
    earlier side is split by a hash of the author into ``salts`` parts and
    every expanded later row is repeated once per part, so one year's work
    spreads over ``salts`` tasks at the cost of ``salts`` copies of the
    (small, distinct) later side."""
    _check_window(window)
    careers = materialize(_careers(dated))

    def apart(i: Column, j: Column) -> Column:
        """Whether more than ``window`` years lie between two neighbouring years, or one is missing."""
        return F.coalesce(F.get("years", j) - F.get("years", i) > window, F.lit(True))

    starts = F.filter("years", lambda y, i: apart(i - 1, i))
    ends = F.filter("years", lambda y, i: apart(i, i + 1))
    spans = F.zip_with(starts, ends, lambda a, b: F.struct((a - window).alias("first"), (b - 1).alias("last")))
    spanned = careers.select("author", "career", spans.alias("spans")).select("*", F.posexplode("spans").alias("nth", "span"))
    before = F.flatten(F.transform(F.slice("spans", F.lit(1), F.col("nth")), lambda s: F.sequence(s["first"], s["last"])))
    # counted once per span, before it is repeated for each of its years
    near = F.transform(F.sequence("span.first", "span.last"), lambda y: F.filter("career", lambda b: (b["year"] > y) & (b["year"] <= y + window)))
    counted = F.transform(near, lambda books: F.aggregate(books, F.lit(0).cast("bigint"), lambda n, b: n + b["books"]))
    to_next = F.zip_with(near, F.sequence("span.first", "span.last"), lambda books, y: F.get(books, F.lit(0))["year"] - y)
    later = spanned.select(
        F.col("author").alias("influenced"),
        F.col("career").alias("career_b"),
        F.col("span.first").alias("first"),
        F.col("span.last").alias("last"),
        F.get("spans", F.col("nth") - 1)["last"].alias("span_before"),
        F.get("spans", F.col("nth") + 1)["first"].alias("span_after"),
        before.alias("before"),
        counted.alias("ahead"),
        to_next.alias("gaps"),
    )
    later = later.withColumn("year", F.explode(F.sequence("first", "last"))).drop("last")
    later = later.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    earlier = careers.select("author", "career", "years", F.posexplode("years").alias("nth", "year")).select(
        F.col("author").alias("influencer"),
        F.col("career").alias("career_a"),
        "years",
        F.get("years", F.lit(0)).alias("since"),
        F.element_at("years", -1).alias("until"),
        "year",
        F.get("years", F.col("nth") - 1).alias("previous"),
        F.pmod(F.xxhash64("author"), F.lit(salts)).cast("int").alias("salt"),
    )
    first_in_span = F.col("previous").isNull() | (F.col("previous") < F.col("first"))
    none_before = F.coalesce(F.col("since") > F.col("span_before"), F.lit(True))
    none_after = F.coalesce(F.col("until") < F.col("span_after"), F.lit(True))
    first_span = none_before | ~F.arrays_overlap("years", "before")
    joined = earlier.join(later.repartition(TASKS_PER_SALT * salts, "year", "salt"), ["year", "salt"])
    return joined.where((F.col("influencer") != F.col("influenced")) & first_in_span & first_span).select(
        "influencer",
        "influenced",
        "career_a",
        "career_b",
        "first",
        F.when(none_before & none_after, F.col("ahead")).alias("ahead"),
        F.when(none_before & none_after, F.col("gaps")).alias("gaps"),
    )


def influence_edges(dated: DataFrame, window: int = 10, salts: int = 1) -> DataFrame:
    """Distinct directed edges ``influencer, influenced``."""
    return influence_pairs(dated, window, salts).select("influencer", "influenced")


def influence_edge_weights(dated: DataFrame, window: int = 10, salts: int = 1) -> DataFrame:
    """Edges with the number of book pairs behind them and the smallest gap:
    ``influencer, influenced, book_pairs, min_gap``."""

    none = F.lit(0).cast("bigint")

    def following(a: Column) -> Column:
        return F.filter("career_b", lambda b: (b["year"] > a["year"]) & (b["year"] - a["year"] <= window))

    def total(books: Callable[[Column], Column]) -> Column:
        return F.aggregate("career_a", none, lambda n, a: n + a["books"] * books(a))

    def smallest(gap: Callable[[Column], Column]) -> Column:
        return F.array_min(F.transform("career_a", gap))

    one_span = F.col("ahead").isNotNull()
    pairs = F.when(one_span, total(lambda a: F.coalesce(F.get("ahead", a["year"] - F.col("first")), none))).otherwise(
        total(lambda a: F.aggregate(following(a), none, lambda n, b: n + b["books"]))
    )
    gap = F.when(one_span, smallest(lambda a: F.get("gaps", a["year"] - F.col("first")))).otherwise(
        smallest(lambda a: F.get(following(a), F.lit(0))["year"] - a["year"])
    )
    return influence_pairs(dated, window, salts).select("influencer", "influenced", pairs.alias("book_pairs"), gap.alias("min_gap"))


def distinct_authors(dated: DataFrame) -> DataFrame:
    """The vertex set: ``author``."""
    return dated.select("author").distinct()


@dataclass(frozen=True)
class GroupedNetwork:
    """The network with all authors who published in the same years as one vertex.

    Such authors point to the same others and are pointed to by the same, so
    degrees, ranks and paths need no edges between single authors.  A group is
    named by its first author.

    * ``members``: ``author, group`` for every vertex.
    * ``groups``: ``author`` (the group's name), ``size``, and the ``in_degree``
      and ``out_degree`` of each of its members.
    * ``edges``: ``influencer, influenced`` between groups; an edge of a group to
      itself links each member to all other members.
    """

    members: DataFrame
    groups: DataFrame
    edges: DataFrame


def grouped_network(dated: DataFrame, window: int = 10) -> GroupedNetwork:
    _check_window(window)
    active = dated.groupBy("author").agg(F.sort_array(F.collect_set("year")).alias("years"))
    sets = materialize(active.groupBy("years").agg(F.min("author").alias("group"), F.count("*").alias("size")))
    set_years = sets.select(F.col("group").alias("author"), F.explode("years").alias("year"))
    near = F.exists("years", lambda a: F.exists("years", lambda b: (b > a) & (b - a <= window)))
    within = sets.where(near).select(F.col("group").alias("influencer"), F.col("group").alias("influenced"))
    edges = materialize(influence_edges(set_years, window, join_salts(set_years.count())).unionByName(within))

    def degree(end: str, other: str, name: str) -> DataFrame:
        """Authors at the ``other`` ends; a member of a group doesn't count itself."""
        itself = F.max((F.col(end) == F.col(other)).cast("int"))
        sizes = sets.select(F.col("group").alias(other), "size")
        return edges.join(sizes, other).groupBy(F.col(end).alias("group")).agg((F.sum("size") - itself).alias(name))

    groups = (
        sets.select("group", "size")
        .join(degree("influenced", "influencer", "in_degree"), "group", "left")
        .join(degree("influencer", "influenced", "out_degree"), "group", "left")
        .na.fill(0, ["in_degree", "out_degree"])
        .withColumnRenamed("group", "author")
    )
    return GroupedNetwork(active.join(sets, "years").select("author", "group"), materialize(groups), edges)


def of_members(network: GroupedNetwork, facts: DataFrame) -> DataFrame:
    """``facts`` about groups (``author``, ...) as facts about each member; null
    for members of groups that ``facts`` lacks."""
    return network.members.join(facts.withColumnRenamed("author", "group"), "group", "left").drop("group")


def author_metrics(dated: DataFrame, window: int = 10) -> DataFrame:
    """``author, in_degree, out_degree`` for every vertex; isolated authors get 0."""
    network = grouped_network(dated, window)
    return of_members(network, network.groups.select("author", "in_degree", "out_degree"))


def out_degree(metrics: DataFrame) -> DataFrame:
    """``author, out_degree`` of authors with an outgoing edge."""
    return metrics.where("out_degree > 0").select("author", "out_degree")


def in_degree(metrics: DataFrame) -> DataFrame:
    """``author, in_degree`` of authors with an incoming edge."""
    return metrics.where("in_degree > 0").select("author", "in_degree")


def top_by(metrics: DataFrame, column: str, k: int = 5) -> DataFrame:
    """The ``k`` authors with the highest ``column``, ties by author."""
    return metrics.orderBy(F.desc(column), F.col("author")).limit(k)


def top_influential(metrics: DataFrame, k: int = 5) -> DataFrame:
    return top_by(metrics, "out_degree", k)


def top_influenced(metrics: DataFrame, k: int = 5) -> DataFrame:
    return top_by(metrics, "in_degree", k)


def network_summary(dated: DataFrame, metrics: DataFrame, window: int = 10, k: int = 5) -> DataFrame:
    """``section, item, value``: dated books, window, edge count and the top
    ``k`` authors by out- and in-degree."""
    counts = dated.agg(F.count("*").alias("n")).select(
        F.lit("dated_books").alias("section"), F.lit("books").alias("item"), F.col("n").alias("value")
    )
    win = counts.select(
        F.lit("window").alias("section"), F.lit("years").alias("item"), F.lit(window).cast("bigint").alias("value")
    )
    n_edges = metrics.agg(F.coalesce(F.sum("out_degree"), F.lit(0)).alias("n")).select(
        F.lit("edges").alias("section"), F.lit("edges").alias("item"), F.col("n").alias("value")
    )
    top_out = top_influential(metrics, k).select(
        F.lit("top_out").alias("section"), F.col("author").alias("item"), F.col("out_degree").alias("value")
    )
    top_in = top_influenced(metrics, k).select(
        F.lit("top_in").alias("section"), F.col("author").alias("item"), F.col("in_degree").alias("value")
    )
    return counts.unionByName(win).unionByName(n_edges).unionByName(top_out).unionByName(top_in)


def mutual_influence_pairs(dated: DataFrame, window: int = 10, salts: int = 1) -> DataFrame:
    """Unordered author pairs with edges both ways: ``author_a < author_b``."""
    edges = influence_pairs(dated, window, salts).where("influencer < influenced")
    back = F.exists(
        "career_b", lambda b: F.exists("career_a", lambda a: (a["year"] > b["year"]) & (a["year"] - b["year"] <= window))
    )
    return edges.where(back).select(F.col("influencer").alias("author_a"), F.col("influenced").alias("author_b"))
