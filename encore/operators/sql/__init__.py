"""Expected results of the store queries as DuckDB SQL.

Each ``<query>.sql`` file states, independently of the Spark code, what the
query of the same name returns, over views named like the raw store tables.
The test suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL, for every query that SQL can state exactly."""
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
