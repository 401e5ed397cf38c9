"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from quire.plans.expected import expected_sql

TABLES = ["book_texts", "text_lines", "landing_files", "edition_lines"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalize(rows, digits: int = 6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(df, folder: str, sql_name: str, digits: int = 6) -> None:
    """The Spark DataFrame equals ``sql/<sql_name>.sql`` run on ``folder``."""
    con = duck(folder)
    rel = con.sql(expected_sql(sql_name))
    expected_cols = rel.columns
    expected = rel.fetchall()
    assert df.columns == expected_cols, (df.columns, expected_cols)
    got = [tuple(r) for r in df.collect()]
    a, b = normalize(got, digits), normalize(expected, digits)
    assert len(a) == len(b), f"{sql_name}: {len(a)} rows, expected {len(b)}"
    if a != b:
        diff = [(x, y) for x, y in zip(a, b) if x != y][:5]
        raise AssertionError(f"{sql_name}: rows differ, first: {diff}")


def as_landed(spark, books: dict[str, list[str]], gap: int = 10):
    """``books`` as the lines of one file each, some of them twice, and their files."""
    lines = [(name, i * gap, text) for name, texts in books.items() for i, text in enumerate(texts)]
    files = [(name, name, (len(texts) - 1) * gap) for name, texts in books.items()]
    return (
        spark.createDataFrame(lines + lines[::3], "file_path string, byte_offset long, text string"),
        spark.createDataFrame(files, "file_path string, file_name string, last_offset long"),
    )
