"""DuckDB SQL that states what each query returns, used to test the Spark
plans.  Each ``.sql`` file in ``sql/`` is one statement over views named
after the tables; ``@name@`` inlines another file as a subquery.

Java's regex ``.`` and ``\\s`` differ from RE2's, so the files spell the
character classes out.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

_REF = re.compile(r"@([a-z_]+)@")


@cache
def _raw(name: str) -> str:
    return resources.files("quire.plans").joinpath("sql", f"{name}.sql").read_text()


@cache
def _stop_words() -> str:
    """Spark's default English stop words as a DuckDB list literal."""
    from quire.functions.text import english_stop_words

    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in english_stop_words()) + "]"


def _expand(name: str) -> str:
    if name == "stop_words":
        return _stop_words()
    return expected_sql(name)


def expected_sql(name: str) -> str:
    """The statement of ``sql/<name>.sql`` with its ``@...@`` references inlined."""
    text = _raw(name)
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return _REF.sub(lambda m: _expand(m.group(1)), body).strip()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files("quire.plans").joinpath("sql").iterdir() if p.name.endswith(".sql"))
