"""Reference SQL that states what a job returns, for DuckDB over the raw tables.

Each ``<job>.sql`` file beside the job modules computes the job's result from
the tables registered as views under their own names.  Tests run the file in
DuckDB and compare it with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
