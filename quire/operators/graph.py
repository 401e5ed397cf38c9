"""Iterative algorithms over the author influence graph.

Each round is a DataFrame join and aggregate; the state after every round is
materialized (checkpointed to the shared checkpoint folder when one is set)
so lineage stays one round long and a lost executor costs one round.  Only
convergence scalars (a change count or an L1 norm) reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.sources.storage import materialize


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-11,
    max_iter: int = 300,
) -> DataFrame:
    """``author, rank``: PageRank with dangling mass spread evenly.

    A row of ``vertices(author, size, out_degree)`` stands for ``size`` authors
    with the same edges, each with ``out_degree`` outgoing ones; ``rank`` is that
    of each, and the ranks of all authors sum to 1.  An edge of
    ``edges(influencer, influenced)`` (distinct) from a row to itself links each
    of its authors to the others.

    Power iteration stops when the L1 change of a round is below ``tol``; the
    L1 distance to the exact solution is then at most
    ``tol * damping / (1 - damping)``."""
    n = vertices.agg(F.sum("size")).first()[0]
    if not n:
        return vertices.select("author", F.lit(0.0).alias("rank"))
    givers = F.col("size") - (F.col("influencer") == F.col("influenced")).cast("int")
    links = materialize(
        edges.join(vertices.where("out_degree > 0").withColumnRenamed("author", "influencer"), "influencer").select(
            "influencer", "influenced", (givers / F.col("out_degree")).alias("share")
        )
    )
    state = materialize(vertices.select("author", "size", "out_degree", F.lit(1.0 / n).alias("rank")))
    lost = F.sum(F.when(F.col("out_degree") == 0, F.col("size") * F.col("rank")).otherwise(0.0))
    dangling = state.agg(lost).first()[0]
    for _ in range(max_iter):
        contrib = (
            links.join(state.select(F.col("author").alias("influencer"), "rank"), "influencer")
            .groupBy(F.col("influenced").alias("author"))
            .agg(F.sum(F.col("rank") * F.col("share")).alias("c"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new = materialize(
            state.join(contrib, "author", "left").select(
                "author",
                "size",
                "out_degree",
                (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank"),
                F.col("rank").alias("old"),
            )
        )
        change = F.sum(F.col("size") * F.abs(F.col("rank") - F.col("old")))
        delta, dangling = new.agg(change, lost).first()
        state = new.drop("old")
        if delta < tol:
            break
    else:
        raise RuntimeError(f"PageRank has not converged after {max_iter} rounds")
    return state.select("author", "rank")


def undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge as ``src, dst``; twice for a pair linked both ways."""
    fwd = edges.select(F.col("influencer").alias("src"), F.col("influenced").alias("dst"))
    back = edges.select(F.col("influenced").alias("src"), F.col("influencer").alias("dst"))
    return fwd.unionByName(back)


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``author, component, component_size`` where ``component`` is the
    smallest author (code point order) of its undirected component, and
    ``component_size`` the sum of ``size`` over its ``vertices(author, size)``.

    Min-label propagation: every round each vertex takes the smallest label
    among itself and its neighbours; rounds stop when no label changes."""
    adj = materialize(undirected(edges))
    labels = materialize(vertices.select("author", F.col("author").alias("label")))
    while True:
        offered = adj.join(labels.select(F.col("author").alias("src"), "label"), "src").groupBy(
            F.col("dst").alias("author")
        ).agg(F.min("label").alias("offer"))
        new = materialize(
            labels.join(offered, "author", "left").select(
                "author",
                F.least("label", F.coalesce("offer", F.col("label"))).alias("label"),
                F.col("label").alias("old"),
            )
        )
        changed = new.filter(F.col("label") != F.col("old")).limit(1).count()
        labels = new.drop("old")
        if changed == 0:
            break
    sizes = labels.join(vertices, "author").groupBy("label").agg(F.sum("size").alias("component_size"))
    return labels.join(sizes, "label").select("author", F.col("label").alias("component"), "component_size")


def _reached(edges: DataFrame, start: DataFrame) -> DataFrame:
    """``author`` of all vertices at the end of a path of ``edges(src, dst)`` from ``start(author)``."""
    found = frontier = None
    while True:
        ends = edges.join((start if frontier is None else frontier).withColumnRenamed("author", "src"), "src", "left_semi")
        ends = ends.select(F.col("dst").alias("author")).distinct()
        frontier = materialize(ends if found is None else ends.join(found, "author", "left_anti"))
        if frontier.isEmpty():
            return frontier if found is None else found
        found = frontier if found is None else materialize(found.unionByName(frontier))


def reach_counts(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``author, reach``: number of other authors reachable by a directed path.

    A row of ``vertices(author, size)`` stands for ``size`` authors with the same
    edges; an edge to itself, or a path back, leads to its other authors.

    Most authors of a network usually reach each other.  What the best linked
    vertex reaches and what reaches it are found by following the edges once each
    way; whoever reaches it reaches all that it does.  Only paths beside these are
    listed as pairs, by semi-naive transitive closure: each round extends the
    pairs found in the previous round by one edge and keeps the new ones."""
    e = materialize(edges.select(F.col("influencer").alias("src"), F.col("influenced").alias("dst")))
    ends = [e.groupBy(F.col(end).alias("author")).agg(F.count("*").alias(end)) for end in ("src", "dst")]
    hub = materialize(ends[0].join(ends[1], "author").orderBy(F.desc(F.col("src") * F.col("dst")), "author").limit(1).select("author"))
    after = _reached(e, hub)
    # the hub counts among those that reach it, so that it gets the same authors
    before = materialize(_reached(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")), hub).unionByName(hub).distinct())

    marked = (
        e.join(before.select(F.col("author").alias("src"), F.lit(True).alias("leads")), "src", "left")
        .join(after.select(F.col("author").alias("dst"), F.lit(True).alias("led")), "dst", "left")
        .select("src", "dst", F.coalesce("leads", F.lit(False)).alias("leads"), F.coalesce("led", F.lit(False)).alias("led"))
    )
    beside = materialize(marked.where("not (leads and led)").distinct())
    known = frontier = beside
    while True:
        step = (
            frontier.select("src", "leads", F.col("dst").alias("mid"))
            .join(beside.select(F.col("src").alias("mid"), "dst", "led"), "mid")
            .where("not (leads and led)")
            .select("src", "dst", "leads", "led")
            .distinct()
        )
        fresh = materialize(step.join(known, ["src", "dst"], "left_anti"))
        if fresh.isEmpty():
            break
        known = materialize(known.unionByName(fresh))
        frontier = fresh
    sizes = vertices.select(F.col("author").alias("dst"), "size")
    itself = F.max((F.col("src") == F.col("dst")).cast("int"))
    listed = known.join(sizes, "dst").groupBy(F.col("src").alias("author")).agg((F.sum("size") - itself).alias("listed"))
    total = after.join(vertices, "author").agg(F.coalesce(F.sum("size"), F.lit(0)).alias("total"))
    through = before.join(after.withColumn("itself", F.lit(1)), "author", "left").crossJoin(F.broadcast(total))
    through = through.select("author", (F.col("total") - F.coalesce("itself", F.lit(0))).alias("through"))
    reach = F.coalesce("listed", F.lit(0)) + F.coalesce("through", F.lit(0))
    return vertices.join(listed, "author", "left").join(through, "author", "left").select("author", reach.cast("bigint").alias("reach"))
