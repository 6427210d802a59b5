"""Reference SQL (DuckDB dialect) stating what some jobs return, kept beside the jobs.

Each ``<job>.sql`` file is one SELECT over the tables registered as views
under their own names; tests compare the Spark job with it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def names() -> list[str]:
    """Jobs that have a reference SQL file."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def text(name: str) -> str:
    """The reference SQL of one job."""
    return (_HERE / f"{name}.sql").read_text()
