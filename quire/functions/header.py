"""Header fields of a book text, pulled out with Java regular expressions.

Each field is group 1 of the *first* match anywhere in the text, matched
case-sensitively.  ``\\s*`` may cross a line end, so a label with no value
captures the next line; a value must be followed by a line end, so a field on
the last line of a text is missed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Header label patterns (Java regex); group 1 is the value.
TITLE_PATTERN = r"Title:\s*(.+?)\r?\n"
AUTHOR_PATTERN = r"Author:\s*(.+?)\r?\n"
LANGUAGE_PATTERN = r"Language:\s*(.+?)\r?\n"
ENCODING_PATTERN = r"Character set encoding:\s*(.+?)\r?\n"
RELEASE_DATE_PATTERN = r"Release Date:\s*(.+?)(?:\r?\n|\[)"
# Year inside an extracted release date.
YEAR_PATTERN = r"(\d{4})"
# Year taken straight from the Release Date line of the text.
INLINE_YEAR_PATTERN = r"Release Date:.*?(\d{4})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_group(text: Column | str, pattern: str) -> Column:
    """Group 1 of the first match; ``''`` when nothing matches, NULL for NULL."""
    return F.regexp_extract(_col(text), pattern, 1)


def blank_to_null(c: Column) -> Column:
    """``''`` becomes NULL."""
    return F.nullif(c, F.lit(""))


def header_field(text: Column | str, pattern: str) -> Column:
    """A header value, NULL when the label is absent."""
    return blank_to_null(first_group(text, pattern))


def title(text: Column | str) -> Column:
    return header_field(text, TITLE_PATTERN)


def author(text: Column | str) -> Column:
    return header_field(text, AUTHOR_PATTERN)


def language(text: Column | str) -> Column:
    return header_field(text, LANGUAGE_PATTERN)


def encoding(text: Column | str) -> Column:
    return header_field(text, ENCODING_PATTERN)


def release_date(text: Column | str) -> Column:
    """Release date text up to a line end or ``[``; ``''`` when absent."""
    return first_group(text, RELEASE_DATE_PATTERN)


def year_of(release: Column | str) -> Column:
    """First four consecutive digits of a release date as int, else NULL.

    The empty string is turned into NULL before the cast, which ANSI mode
    would otherwise reject."""
    return blank_to_null(first_group(release, YEAR_PATTERN)).cast("int")


def inline_year(text: Column | str) -> Column:
    """First four digits after ``Release Date:`` on the same line, else NULL.

    Unlike :func:`year_of` this does not stop at ``[``, so an e-book number can
    be read as a year, and a date on the next line is not seen."""
    return blank_to_null(first_group(text, INLINE_YEAR_PATTERN)).cast("int")
