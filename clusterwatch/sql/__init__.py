"""Expected-rows SQL (DuckDB dialect) stating what some queries return.

Each ``<name>.sql`` file beside this module computes the rows of the query
of the same name over views named after the tables.  The test suite runs
them against the library's results.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """``{query name: SQL text}`` for every SQL file in this package."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
