"""The parts of a stored book: its header's longer values and its body."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from quire.functions.header import TITLE_PATTERN

#: Beginnings of the lines around the body of an electronic edition.
BEGIN_MARKERS = ("*** BEGIN OF", "*** START OF")
END_MARKERS = ("*** END OF",)

_SPACE = " \t\n\x0b\f\r"


def _line_start(text: Column, markers: Sequence[str]) -> Column:
    """Position (from 1) of the first line that starts with one of ``markers``, or NULL."""
    lines = F.concat(F.lit("\n"), text)
    found = [F.nullif(F.instr(lines, F.lit("\n" + marker)), F.lit(0)) for marker in markers]
    # least() passes over NULLs
    return reduce(F.least, found)


def after_begin(text: Column, markers: Sequence[str] = BEGIN_MARKERS) -> Column:
    """What follows the first line that starts with one of ``markers``: ``''`` if no
    line does, and the whole text if there is no such line.  NULL for NULL."""
    rest = F.substr(text, _line_start(text, markers))
    line_end = F.instr(rest, F.lit("\n"))
    return F.when(rest.isNull(), text).when(line_end == 0, "").otherwise(F.substr(rest, line_end + 1))


def has_line(text: Column, markers: Sequence[str]) -> Column:
    """Whether a line of ``text`` starts with one of ``markers``; NULL for NULL."""
    return F.when(text.isNotNull(), _line_start(text, markers).isNotNull())


def before_end(text: Column, markers: Sequence[str] = END_MARKERS) -> Column:
    """What precedes the first line that starts with one of ``markers``, or everything."""
    return F.coalesce(F.substr(text, F.lit(1), _line_start(text, markers) - 1), text)


def after_title(text: Column) -> Column:
    """What follows the line end of the title field, or ``''``."""
    title = F.regexp_extract(text, TITLE_PATTERN, 0)
    return F.when(title == "", "").otherwise(F.substr(text, F.instr(text, title) + F.length(title)))


def continuation_lines(rest: Column) -> Column:
    """The lines that ``rest`` starts with, as far as each is indented and not blank,
    without outer white space."""
    lines = F.split(rest, "\n")
    goes_on = F.transform(lines, lambda line: line.rlike(r"^[ \t]") & (F.btrim(line, F.lit(_SPACE)) != ""))
    # another line always ends them here, so the search finds one
    end = F.array_position(F.array_append(goes_on, F.lit(False)), False)
    return F.transform(F.slice(lines, F.lit(1), (end - 1).cast("int")), lambda line: F.btrim(line, F.lit(_SPACE)))


def trimmed(value: Column) -> Column:
    """``value`` without outer white space."""
    return F.btrim(value, F.lit(_SPACE))
