"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``sql/<name>.sql`` file states in plain SQL what the job of that name
returns, over views named like the stored tables.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The SQL text for job ``name``, or None when the job has no SQL statement."""
    path = resources.files("riskloom.plans").joinpath("sql", f"{name}.sql")
    return path.read_text() if path.is_file() else None


def all_reference_sql() -> dict[str, str]:
    folder = resources.files("riskloom.plans").joinpath("sql")
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
