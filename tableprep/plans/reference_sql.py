"""Reference SQL (DuckDB dialect) stating what several review jobs return.

Each ``sql/<job>.sql`` file computes the job's result directly over the
tables registered as views under their own names. The test suite runs both
and compares them.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files("tableprep.plans").joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files("tableprep.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
