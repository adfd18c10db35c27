"""DuckDB statements that state what a job returns, used to test the jobs.

Each ``<job>.sql`` file here computes the result of the job of the same name
over the raw tables registered as views under their table names.  They are
written for clarity, not scale: the Spark jobs are the production path.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(job: str) -> str:
    """The DuckDB statement for ``job``."""
    return (_HERE / f"{job}.sql").read_text()


def jobs_with_sql() -> list[str]:
    """Names of the jobs that have a DuckDB statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
