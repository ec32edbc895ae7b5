"""Reference SQL (DuckDB dialect) that states what some jobs return, for tests.

Each ``<job>.sql`` file in this folder computes one job of :mod:`jobs` from the
input tables registered as views under their table names. Like the jobs, the
audit day is the latest day present in the log feeds.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    out = {}
    for f in resources.files(__package__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text()
    return out
