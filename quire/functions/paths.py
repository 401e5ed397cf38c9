"""Column expressions over landed file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def base_name(path: Column | str) -> Column:
    """The part of a path after its last ``/``."""
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(p, "/", -1)


def is_hidden(name: Column) -> Column:
    """Hidden files start with ``_`` or ``.`` (manifests, temporary uploads)."""
    return name.startswith("_") | name.startswith(".")


def is_book_file(name: Column) -> Column:
    """A book file ends with ``.txt`` (case-sensitive) and is not hidden."""
    return name.endswith(".txt") & ~is_hidden(name)
