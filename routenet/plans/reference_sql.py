"""Plain-SQL statements of what the jobs return, for checking them in another engine.

``clean_tables.sql`` restates the cleaning rules as a WITH list over the five feed tables;
each ``<query>.sql`` continues that list with the query itself.  :func:`statement` joins
the two into one runnable statement (DuckDB dialect).
"""

from __future__ import annotations

from importlib import resources

_SQL = resources.files("routenet.plans") / "sql"

PRELUDE = "clean_tables"


def names() -> list[str]:
    """Queries that have a reference statement."""
    return sorted(p.name[:-4] for p in _SQL.iterdir() if p.name.endswith(".sql") and p.name[:-4] != PRELUDE)


def prelude() -> str:
    """The WITH list that defines the curated tables and reject reports."""
    return (_SQL / f"{PRELUDE}.sql").read_text()


def statement(name: str) -> str:
    body = (_SQL / f"{name}.sql").read_text()
    return prelude() + "\n" + body
