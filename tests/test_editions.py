"""Revised editions, changed lines, exact percentiles and set joins, against
plain Python.  All texts here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quire.operators.editions import edition_changes, near_duplicate_editions
from quire.operators.landing import landing_lag_report
from quire.operators.percentiles import discrete_percentiles
from quire.operators.set_join import best_set_matches

DAY = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def grams(text: str | None) -> set[tuple]:
    words = re.findall(r"[^ \t\n\r\f]+", re.sub(r"[^a-zA-Z \t\n\x0b\f\r]", "", text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def best_match(own: set, others: dict[str, set], least: float) -> tuple[str | None, float | None]:
    scores = [(-len(own & other) / len(own | other), name) for name, other in others.items() if own and other]
    good = [(score, name) for score, name in scores if -score >= least]
    return (min(good)[1], -min(good)[0]) if good else (None, None)


@pytest.mark.parametrize("least", [0.3, 0.5, 0.7, 1.0])
def test_best_set_matches_equal_all_pairs(spark, least):
    pick = random.Random(8)
    # members 0 to 9 are in nearly every set
    sets = {f"r{k:02}": {*pick.sample(range(10), 9), *pick.sample(range(10, 60), pick.randint(0, 12))} for k in range(60)}
    asked = {f"l{k:02}": set(pick.sample(sorted(pick.choice(list(sets.values()))), 6)) | {pick.randint(10, 60)} for k in range(40)}
    asked |= {"copy": sets["r07"], "again": sets["r07"], "empty": set(), "other": {900, 901}}
    sets |= {"r99": sets["r07"], "none": set()}
    frame = lambda rows: spark.createDataFrame([(name, sorted(members)) for name, members in rows.items()], "name string, members array<bigint>")
    found = {r["name"]: (r["match"], r["jaccard"]) for r in best_set_matches(frame(asked), frame(sets), least).collect()}
    assert found == {name: best_match(own, sets, least) for name, own in asked.items()}


def test_best_set_matches_of_nothing(spark):
    none = spark.createDataFrame([], "name string, members array<bigint>")
    assert not best_set_matches(none, none, 0.5).collect()
    with pytest.raises(ValueError):
        best_set_matches(none, none, 0)


def test_sets_are_made_once(spark):
    made = spark.sparkContext.accumulator(0)

    @F.udf("array<bigint>")
    def members(n):
        made.add(1)
        return [n, n + 1]

    sets = spark.range(20).select(F.format_string("%02d", "id").alias("name"), members("id").alias("members"))
    found = best_set_matches(sets, sets, 0.5).collect()
    assert all(r["name"] == r["match"] and r["jaccard"] == 1 for r in found)
    assert made.value == 40, "20 of each side"


def test_editions_find_the_book_that_they_revise(spark):
    pick = random.Random(2)
    prose = lambda count: [pick.choice(["oak", "elm", "Ash", "fir", "yew", "box", "bay", "fig", "don't", "—"]) for _ in range(count)]
    notice = "this notice stands at the end of every book in the same words".split()
    texts = {f"b{k}.txt": " ".join(prose(80) + notice) for k in range(12)}
    texts |= {"b3-8.txt": texts["b3.txt"], "short.txt": "one two", "null.txt": None}
    lines = []
    for k in range(12):
        words = texts[f"b{k}.txt"].upper().split(" ")
        words[10 : 10 + 3 * k] = prose(3 * k)
        rows = [(f"/e/{k}.txt", 100 * at, " ".join(words[at : at + 7])) for at in range(0, len(words), 7)]
        lines += rows + rows[:3]
    lines += [("/e/new.txt", 0, "never stored before in any book at all"), ("/e/tiny.txt", 0, "too short"), ("/e/blank.txt", 0, "")]
    pick.shuffle(lines)
    editions = {}
    for path, _, text in sorted(set(lines)):
        editions[path] = f"{editions[path]}\n{text}" if path in editions else text
    others = {name: grams(text) for name, text in texts.items()}
    found = near_duplicate_editions(
        spark.createDataFrame(lines, "file_path string, byte_offset long, text string"), spark.createDataFrame(list(texts.items()), "file_name string, text string")
    )
    got = {r["file_path"]: (r["file_name"], r["jaccard"]) for r in found.collect()}
    assert got == {path: best_match(grams(text), others, 0.5) for path, text in editions.items()}
    assert got["/e/3.txt"][0] == "b3-8.txt" and got["/e/new.txt"] == (None, None)


def test_edition_changes_are_signed_line_counts(spark):
    versions = {
        ("/l/1/a.txt", 5): ["x", "y", "y", ""],
        ("/l/2/a.txt", 9): ["y", "x", "z"],
        ("/l/3/a.txt", 9): ["z", "x", "y"],
        ("/l/4/a.txt", 1): ["old"],
        ("/l/5/a.txt", 7): [""],
        ("/l/1/only.txt", 1): ["single"],
        ("/l/1/_h.txt", 1): ["a"],
        ("/l/2/_h.txt", 2): ["b"],
        ("/l/1/n.md", 1): ["a"],
        ("/l/2/n.md", 2): ["b"],
    }
    rows = [(path, 10 * at, text, DAY + dt.timedelta(days=day)) for (path, day), lines in versions.items() for at, text in enumerate(lines)]
    frame = spark.createDataFrame(rows + rows[:4], "file_path string, byte_offset long, text string, modified_at timestamp")
    order = ["/l/4/a.txt", "/l/1/a.txt", "/l/2/a.txt", "/l/3/a.txt"]
    held = {path: Counter(line for line in lines if line) for (path, _), lines in versions.items()}
    want = {
        (new, old, text, held[new][text] - held[old][text])
        for old, new in zip(order, order[1:])
        for text in held[new] | held[old]
        if held[new][text] != held[old][text]
    }
    got = edition_changes(frame)
    assert got.columns == ["file_path", "previous_path", "text", "change"]
    assert want and {tuple(r) for r in got.collect()} == want and got.count() == len(want)
    assert not edition_changes(frame.limit(0)).collect()


def test_percentiles_are_values_that_occur(spark):
    pick = random.Random(1)
    groups = {"hot": [pick.randint(-50, 900) for _ in range(3000)], "one": [7], "two": [1, 2], "same": [4] * 50, "ten": list(range(10))}
    rows = [(group, value) for group, values in groups.items() for value in values] + [(None, 1), ("one", None)]
    got = discrete_percentiles(spark.createDataFrame(rows, "g string, v long"), "g", "v", {"p50": 50, "p90": 90, "p99": 99})
    at = lambda values, percent: sorted(values)[math.ceil(len(values) * percent / 100) - 1]
    want = {(g, len(v), min(v), max(v), at(v, 50), at(v, 90), at(v, 99)) for g, v in groups.items()}
    assert {tuple(r) for r in got.collect()} == want


def test_landing_lags_by_utc_day(spark):
    hour = dt.timedelta(hours=1)
    rows = [("a", DAY - 36 * hour, DAY), ("b", DAY + 23 * hour, DAY + 23.5 * hour), ("c", DAY + 30 * hour, DAY + 24 * hour)]
    frame = spark.createDataFrame(rows, "file_path string, modified_at timestamp, landed_at timestamp")
    got = sorted(tuple(r) for r in landing_lag_report(frame).collect())
    assert got == [(dt.date(2026, 3, 1), 2, 0.5, 0.5, 36.0, 36.0, 36.0), (dt.date(2026, 3, 2), 1, *[-6.0] * 5)]
