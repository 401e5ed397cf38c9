"""Allow and block decisions for URLs, carried over to their aliases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.graph import connected_components
from quire.sources.storage import materialize


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z
    lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _address(url: Column) -> Column:
    """What a URL names whatever its scheme and fragment."""
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.when(url.contains("://"), F.concat(url_host(url), F.when(rest == "", "/").otherwise(rest)))


def judge(urls: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """``urls(host, path, ...)`` with ``rule`` and ``decision`` of the longest fitting rule.

    A rule is ``(decision, "host/path")``.  It fits its host and all subdomains
    for paths that start with its own.  Of equally long ones, the one with the
    longer host wins.  Both new columns are null where no rule fits."""
    parts = [(*rule.partition("/")[::2], rule, decision) for decision, rule in rules]
    table = urls.sparkSession.createDataFrame([(host, "/" + path, rule, decision) for host, path, rule, decision in parts], "on string, below string, rule string, decision string")
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    places = urls.select("host", "path").distinct()
    best = (
        places.select("host", "path", F.explode(suffixes).alias("on"))
        .join(table, "on")
        .where(F.col("path").startswith(F.col("below")))
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule").alias("size"), F.length("on").alias("on"), "rule", "decision")).alias("best"))
        .select("host", "path", "best.rule", "best.decision")
    )
    return urls.join(best, ["host", "path"], "left")


def html_aliases(pages: DataFrame) -> DataFrame:
    """``(url, other)``: where ``pages(url, html)`` say they redirect to or are canonically found.

    Reads canonical links and refresh redirects.  Targets are resolved against
    the page's host, or its folder if they are relative."""
    html = F.col("html")
    tags = F.filter(F.regexp_extract_all(html, F.lit(r"(?i)<(?:link|meta)\b[^>]*>"), F.lit(0)), lambda tag: tag.rlike(r"(?i)\bcanonical\b|\brefresh\b"))
    found = pages.where(html.rlike(r"(?i)\bcanonical\b|\brefresh\b")).select("url", F.explode(tags).alias("tag"))
    href = F.regexp_extract("tag", r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)""", 1)
    refresh = F.regexp_extract("tag", r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)""", 1)
    target = F.when(F.col("tag").rlike(r"(?i)^<link"), href).otherwise(refresh)
    scheme = F.regexp_extract("url", r"(?s)^(.*?)://", 1)
    site = F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.concat(site, F.lit("/"), F.regexp_extract("url", r"(?s)^.*?://[^/?#]*/((?:[^?#]*/)?)", 1))
    return found.select("url", target.alias("to")).where("to <> ''").select(
        "url",
        F.when(F.col("to").rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), F.col("to"))
        .when(F.col("to").startswith("//"), F.concat(scheme, F.lit(":"), "to"))
        .when(F.col("to").startswith("/"), F.concat(site, "to"))
        .otherwise(F.concat(folder, "to"))
        .alias("other"),
    )


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], aliases: DataFrame) -> DataFrame:
    """The decision on each row of ``pages(page_id, url)``.

    ``aliases(url, other)`` holds redirects and canonical links.  URLs connected
    by them, in any direction and over any number of steps, are one page under
    several names, as are URLs that differ in scheme or fragment only.  A URL
    with a fitting rule gets that rule's decision.  Any other is blocked if a
    rule blocks one of its aliases, unless a rule allows another alias, which
    takes precedence; the rest are allowed.

    Returns ``page_id, host, path, rule, verdict``.  Null URLs and those without
    ``://`` have an empty host and path, fit no rule and have no aliases, so they
    are allowed.  Repeated rows each get their verdict; other columns are ignored.
    """
    url = F.col("url").cast("string")
    located = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"), _address(url).alias("address"))
    links = materialize(aliases.select(_address(F.col("url")).alias("a"), _address(F.col("other")).alias("b")).where("a <> b").distinct())
    groups = materialize(connected_components(links))
    names = groups.select("root", F.split("node", r"[/?]", 2)[0].alias("host"), F.regexp_extract("node", r"(?s)^[^/?]*([^?]*)", 1).alias("path"))
    by_group = judge(names, rules).groupBy("root").agg(
        F.when(F.max(F.col("decision") == "allow"), "allow").when(F.max(F.col("decision") == "block"), "block").alias("shared")
    )
    shared = groups.join(by_group, "root").where("shared = 'block'").select(F.col("node").alias("address"), "shared")
    return (
        judge(located, rules)
        .join(shared, "address", "left")
        .select("page_id", "host", "path", "rule", F.coalesce("decision", "shared", F.lit("allow")).alias("verdict"))
    )
