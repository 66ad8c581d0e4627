"""SQL statements of what some queries return, for checking them with another engine.

Each ``storewright/plans/sql/<query>.sql`` file is a DuckDB statement over the
landing tables registered as views under their own names. The tests run both
the Spark query and its statement and compare the results.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name to SQL text, for every query with a statement."""
    folder = resources.files("storewright.plans") / "sql"
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
