"""The jobs: each reads the source tables and returns (and, for daily jobs,
stores) one result. ``reference_sql`` gives DuckDB SQL that states, for the
example run days, what many of them return; the tests compare the two."""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """DuckDB SQL per job name, over views named after the source tables."""
    folder = resources.files(__name__) / "sql"
    return {p.name[:-4]: p.read_text(encoding="utf-8") for p in folder.iterdir() if p.name.endswith(".sql")}
