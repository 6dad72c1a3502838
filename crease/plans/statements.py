"""Plain-SQL statements of what each report returns, for cross-checking.

``sql/<report>.sql`` states a report's result in portable SQL (run with
DuckDB over the same tables, registered as views under their table names).
Tests compare every report with its statement; reports whose result cannot
be stated this way (streams, archives, approximate counts) have none.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text stating the result of report ``name``."""
    return resources.files("crease.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Reports that have a SQL statement."""
    folder = resources.files("crease.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
