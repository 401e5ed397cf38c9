"""Collocations, concordances, name variants, long titles and bodies, against
plain Python.  All texts here are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from quire.operators.collocations import collocations
from quire.operators.concordance import phrase_concordance
from quire.operators.metadata import book_bodies, title_continuations
from quire.operators.names import author_name_variants

BOOKS = "file_name string, text string"


def test_collocations_equal_plain_counts(spark):
    pick = random.Random(6)
    books = [" ".join(pick.choices(["new york", "new", "york", "The", "the", "of", "tea", "-"], [5, 1, 1, 2, 2, 3, 1, 1], k=60)) for _ in range(9)]
    rows = [(str(k), text) for k, text in enumerate(books)] + [("null", None), ("one", "alone"), ("empty", "")]
    pairs = Counter()
    for text in books:
        words = re.sub("[^a-zA-Z ]", "", text).lower().split()
        pairs.update(zip(words, words[1:]))
    total, want = sum(pairs.values()), {}
    for (a, b), count in pairs.items():
        r, c = sum(n for (x, _), n in pairs.items() if x == a), sum(n for (_, y), n in pairs.items() if y == b)
        cells = [(count, r * c), (r - count, r * (total - c)), (c - count, (total - r) * c), (total - r - c + count, (total - r) * (total - c))]
        score = 2 * sum(o * math.log(o * total / product) for o, product in cells if o)
        if count * total > r * c and score >= 5:
            want[a, b] = (count, pytest.approx(score))
    got = {(r["first_word"], r["second_word"]): (r["count"], r["score"]) for r in collocations(spark.createDataFrame(rows, BOOKS), 5).collect()}
    assert ("new", "york") in want and got == want
    assert not collocations(spark.createDataFrame([], BOOKS)).collect()


def plain_concordance(name: str, text: str | None, phrase: str, width: int) -> list[tuple]:
    words = re.findall(r"[^ \t\n\r\f]+", text or "")
    form = lambda word: re.sub("[^a-zA-Z]", "", word).lower()
    wanted = [form(word) for word in phrase.split()]
    join = " ".join
    return [
        (name, i, join(words[max(i - width, 0) : i]), join(words[i : i + len(wanted)]), join(words[i + len(wanted) :][:width]))
        for i in range(len(words) - len(wanted) + 1)
        if [form(word) for word in words[i : i + len(wanted)]] == wanted
    ]


@pytest.mark.parametrize("phrase,width", [("So so", 2), ("of THE!", 5), ("dont", 0), ("so the of", 1)])
def test_concordance_equals_plain_search(spark, phrase, width):
    pick = random.Random(3)
    rows = [(str(k), "".join(pick.choice(["so", "So,", "of", "the", "--", "don't", "\vof", "é"]) + pick.choice([" ", "\n", "\r\n", "  "]) for _ in range(80))) for k in range(6)]
    rows += [("lead", "  so so so"), ("null", None), ("empty", ""), ("apart", "so -- so"), ("marks", "-- 12 ...")]
    want = [row for name, text in rows for row in plain_concordance(name, text, phrase, width)]
    got = phrase_concordance(spark.createDataFrame(rows, BOOKS), phrase, width)
    assert got.columns == ["file_name", "position", "before", "match", "after"]
    assert want and sorted(tuple(r) for r in got.collect()) == sorted(want)


@pytest.mark.parametrize("phrase", ["", "  ", "of -- the", "12"])
def test_phrases_need_letters(spark, phrase):
    with pytest.raises(ValueError):
        phrase_concordance(spark.createDataFrame([], BOOKS), phrase)


def test_name_variants_differ_in_case_space_or_unicode_form(spark):
    # the second has its accent as a character of its own
    authors = ["Zo\u00eb Bell", "Zoe\u0308 Bell", "ZO\u00cb BELL", "ZO\u00cb BELL", " Zo\u00eb Bell\t", "Zoe Bell", "A. Bell", "A Bell", "Solo", "Solo", None, "", "  ", " "]
    rows = [(f"{k:02}", author) for k, author in enumerate(authors)]
    got = {tuple(r) for r in author_name_variants(spark.createDataFrame(rows, "file_name string, author string")).collect()}
    assert got == {(f"{k:02}", authors[k], "zo\u00eb bell", 2 if k in (2, 3) else 1) for k in range(5)}


def test_titles_go_on_in_indented_lines(spark):
    texts = {
        "two": "Title: A Tale \r\n  of Two\r\n\tCities \r\nAuthor: X\r\n   no title\n",
        "end": "x\nTitle: Last\n   line",
        "next": "Title:\n  Below\n  goes on\n",
        "blank": "Title: One\n   \n  late\n",
        "single": "Title: One\nAuthor: Y\n",
        "second": "Title: One\nTitle: Two\n  more\n",
        "open": "Title: no line end",
        "inner": "Title: Keeps  its\n  inner   space\n\n",
        "null": None,
    }
    got = {r["file_name"]: (r["title"], r["full_title"]) for r in title_continuations(spark.createDataFrame(list(texts.items()), BOOKS)).collect()}
    assert got == {
        "two": ("A Tale ", "A Tale of Two Cities"),
        "end": ("Last", "Last line"),
        "next": ("Below", "Below goes on"),
        "inner": ("Keeps  its", "Keeps  its inner   space"),
    }


def plain_body(text: str | None) -> tuple:
    if text is None:
        return None, None, None
    begin = re.search(r"(?:^|(?<=\n))\*\*\* (?:BEGIN|START) OF", text)
    rest = text[begin.start() :].partition("\n")[2] if begin else text
    end = re.search(r"(?:^|(?<=\n))\*\*\* END OF", rest)
    return (rest[: end.start()] if end else rest), bool(begin), bool(end)


def test_bodies_lie_between_the_marker_lines(spark):
    pick = random.Random(9)
    parts = ["*** BEGIN OF X", "*** START OF", "*** END OF IT", "*** end of", " *** END OF", "text \r", "", "été"]
    rows = [(str(k), "\n".join(pick.choices(parts, k=pick.randint(0, 7)))) for k in range(150)] + [("null", None)]
    got = {r["file_name"]: (r["text"], r["has_begin"], r["has_end"]) for r in book_bodies(spark.createDataFrame(rows, BOOKS)).collect()}
    assert got == {name: plain_body(text) for name, text in rows}
