"""Plain-SQL restatements of jobs, kept beside the job code as ``<job>.sql`` files.

They restate in SQL what a job returns, over views named like the input tables, and serve as an
independent check of the Spark plans on another engine (DuckDB dialect).  A file may reference the
query by its name in double braces (for example the purchase history); it is substituted when the text
is loaded.  Files whose name starts with ``_`` are shared pieces, not jobs.
"""

from __future__ import annotations

import os
import re

HERE = os.path.dirname(__file__)
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _raw(name: str) -> str:
    with open(os.path.join(HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read().strip().rstrip(";")


def job_sql(name: str) -> str:
    """SQL text of job ``name`` with shared sub-queries expanded."""
    return _INCLUDE.sub(lambda m: f"({job_sql(m.group(1))})", _raw(name))


def all_job_sql() -> dict[str, str]:
    return {f[:-4]: job_sql(f[:-4]) for f in sorted(os.listdir(HERE)) if f.endswith(".sql") and not f.startswith("_")}
