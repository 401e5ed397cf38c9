"""Header fields of books stored as lines, without assembling the books.

A book's text is its non-empty lines in offset order joined by LF.  A header
pattern starts with a label and reaches at most to the next line that holds a
character other than white space: a value lies on one line, and only the white
space before it may cross line ends.  So the patterns are matched on the few
lines with a label, together with what follows where the label ends its line.
The first match of a book is the one on the earliest such line.

The text is scanned but never stored or moved: lines without a label drop out
where they are read, and the labels that need a following line are sent to the
lines, not the other way round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions import header as H
from quire.sources.storage import materialize

#: Stretch of a file in which the line after a label is looked for first.
STRETCH_BYTES = 1 << 20
#: Labels up to which they are broadcast to the lines; more are joined by shuffling.
BROADCAST_LABELS = 100_000
# Labels whose presence makes a line a candidate for a header match.
LABELS = ["Title:", "Author:", "Language:", "Character set encoding:", "Release Date:"]
# A line holding only white space (Java's \s without LF, which lines never contain).
BLANK_LINE = r"^[ \t\x0B\f\r]*$"
# A label followed by nothing but white space up to the end of the line.
DANGLING_LABEL = r"(?:Title|Author|Language|Character set encoding|Release Date):[ \t\x0B\f\r]*$"
# Restricts a match to start on the first line of the matched text.
ON_FIRST_LINE = r"\A[^\n]*?"

FIELD_PATTERNS = {
    "title": H.TITLE_PATTERN,
    "author": H.AUTHOR_PATTERN,
    "language": H.LANGUAGE_PATTERN,
    "encoding": H.ENCODING_PATTERN,
    "release_date": H.RELEASE_DATE_PATTERN,
}


def header_fields_from_lines(lines: DataFrame, books: DataFrame) -> DataFrame:
    """``file_name, title, author, year, language, encoding, release_date``
    for every row of ``books(file_path, file_name, last_offset)``, equal to
    matching the header patterns on the joined text of its file.

    ``lines(file_path, byte_offset, text)`` holds non-empty lines, of these and
    other files, and may repeat them; ``last_offset`` is that of a file's last."""
    has_label = F.lit(False)
    for label in LABELS:
        has_label = has_label | F.col("text").contains(label)
    labelled = lines.select("file_path", "byte_offset", "text").filter(has_label).distinct().join(books, "file_path")
    found = materialize(
        labelled.select(
            "file_path",
            "file_name",
            "last_offset",
            F.col("byte_offset").alias("o"),
            F.col("text").alias("line"),
            (F.col("text").rlike(DANGLING_LABEL) & (F.col("byte_offset") < F.col("last_offset"))).alias("dangling"),
        )
    )
    # a line end follows every line but the last
    whole = F.concat("line", F.when(F.col("o") < F.col("last_offset"), "\n").otherwise(""))
    windows = found.filter(~F.col("dangling")).select("file_name", "o", whole.alias("s"))
    dangling = found.filter("dangling").drop("dangling")
    if not dangling.isEmpty():
        windows = windows.unionByName(_with_successors(dangling, lines))

    matched = windows.select(
        "file_name",
        "o",
        *[F.regexp_extract("s", ON_FIRST_LINE + p, 1).alias(f) for f, p in FIELD_PATTERNS.items()],
    )
    firsts = matched.groupBy("file_name").agg(
        *[F.min_by(F.col(f), F.when(F.col(f) != "", F.col("o"))).alias(f) for f in FIELD_PATTERNS]
    )
    out = books.select("file_name").join(firsts, "file_name", "left")
    release = F.coalesce(F.nullif(F.col("release_date"), F.lit("")), F.lit(""))
    return out.select(
        "file_name",
        H.blank_to_null(F.col("title")).alias("title"),
        H.blank_to_null(F.col("author")).alias("author"),
        H.year_of(release).alias("year"),
        H.blank_to_null(F.col("language")).alias("language"),
        H.blank_to_null(F.col("encoding")).alias("encoding"),
        release.alias("release_date"),
    )


def _after(labels: DataFrame, lines: DataFrame, on: list[str]) -> DataFrame:
    """The lines after each of ``labels`` that agree with it in ``on``."""
    if labels.count() <= BROADCAST_LABELS:
        labels = F.broadcast(labels)
    return lines.join(labels, on).filter(F.col("byte_offset") > F.col("o"))


def _next_filled(after: DataFrame) -> DataFrame:
    """``file_path, o, next``: the first line of ``after`` that isn't blank."""
    filled = after.filter(~F.col("text").rlike(BLANK_LINE))
    return filled.groupBy("file_path", "o").agg(F.min(F.struct("byte_offset", "text")).alias("next"))


def _with_successors(dangling: DataFrame, lines: DataFrame) -> DataFrame:
    """``file_name, o, s``: each label line with the text that its value may lie in.

    The next line that isn't blank is looked for in the same and the next stretch
    of the file, and in all of it only for labels that have none there."""
    key = ["file_path", "o"]
    stretch = F.floor(F.col("byte_offset") / STRETCH_BYTES)
    placed = lines.select("file_path", "byte_offset", "text", stretch.alias("stretch"))
    own = F.floor(F.col("o") / STRETCH_BYTES)
    near = _next_filled(_after(dangling.select(*key, F.explode(F.array(own, own + 1)).alias("stretch")), placed, ["file_path", "stretch"]))
    known = materialize(dangling.join(near, key, "left"))
    missing = known.filter("next IS NULL").select(*key)
    if not missing.isEmpty():
        far = _next_filled(_after(missing, placed, ["file_path"])).withColumnRenamed("next", "far")
        known = materialize(known.join(far, key, "left").withColumn("next", F.coalesce("next", "far")).drop("far"))

    # blank lines in between can't hold the value if a line end follows it
    ended = F.coalesce(F.col("next.byte_offset") < F.col("last_offset"), F.lit(False))
    windows = known.filter(ended).select("file_name", "o", F.concat("line", F.lit("\n"), "next.text", F.lit("\n")).alias("s"))
    last = known.filter(~ended).select("file_name", "line", *key)
    if last.isEmpty():
        return windows
    # the label's file ends with blank lines and at most one other, which all count
    rest = _after(last.select(*key), placed, ["file_path"]).groupBy(*key).agg(F.array_sort(F.collect_set(F.struct("byte_offset", "text"))).alias("rest"))
    text = F.concat("line", F.lit("\n"), F.array_join(F.col("rest.text"), "\n"))
    return windows.unionByName(last.join(rest, key).select("file_name", "o", text.alias("s")))
