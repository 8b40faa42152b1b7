"""The queries of the library as lazy DataFrame functions.

Each function takes typed input DataFrames (see :mod:`pricepulse.sources`)
and returns a DataFrame; nothing runs until an action or a write.  Some
queries have a DuckDB statement of the same result beside their module
(``<query>.sql``) that the tests compare against.
"""

from __future__ import annotations

from importlib import resources


SQL_FOLDERS = ("pricepulse.plans", "pricepulse.streaming")
"""Packages whose ``sql/`` folder holds statements of query results."""


def _sql_files():
    for package in SQL_FOLDERS:
        folder = resources.files(package).joinpath("sql")
        if folder.is_dir():
            yield from (p for p in folder.iterdir() if p.name.endswith(".sql"))


def result_sql(name: str) -> str | None:
    """The SQL text that states the result of query ``name``, if there is one."""
    for path in _sql_files():
        if path.name == f"{name}.sql":
            return path.read_text(encoding="utf-8")
    return None


def result_sql_names() -> list[str]:
    """Names of the queries that have a SQL statement of their result."""
    return sorted(p.name[:-4] for p in _sql_files())
