"""Named jobs. Each takes a SparkSession and the folder holding the feeds.

Beside a job's module lies, for most jobs, a ``<job>.sql`` file: the same
result stated in plain SQL over the feeds registered as views under their table
names. The tests run it in DuckDB and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def job_sql(name: str) -> str:
    """The SQL statement of job ``name`` (raises if it has none)."""
    return (_HERE / f"{name}.sql").read_text()


def job_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
