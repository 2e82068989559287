"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each ``<query>.sql`` file reads the raw tables as views named after them and
returns what the query of the same name returns.  The tests run both engines
on small and deliberately dirty tables and compare.
"""

from __future__ import annotations

from importlib import resources


def load_sql() -> dict[str, str]:
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
