"""Reference SQL queries for job results.

Each job with an exact result has a SQL file of the same name next to its module. The query uses
DuckDB's dialect, reads views named after the input tables and assumes a UTC session. It is written
for clarity rather than scale, so that a second engine can verify the job's output.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def get_sql_path(job: Callable) -> Path:
    """Return the path of the reference SQL file for ``job``. The file may not exist."""
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def read_job_sql(job: Callable) -> str:
    """Read the SQL query that reproduces the output of ``job`` with its default parameters."""
    return get_sql_path(job).read_text(encoding="utf-8")
