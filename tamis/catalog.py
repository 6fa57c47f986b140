"""Registry of reports and jobs, with reference SQL for the expected output of some of them."""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from tamis import streaming
from tamis.plans import customers, households, profiles, sales, students, weather

SUBJECTS = (sales, households, students, customers, weather, profiles, streaming)

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN|UNPIVOT)\s+(\w+)")


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all reports and jobs keyed by name, in subject order."""
    return {
        name: getattr(subject, name) for subject in SUBJECTS for name in subject.__all__
    }


def get_reference_queries() -> dict[str, str]:
    """Return the DuckDB reference queries over the raw tables, keyed by job name.

    A query may reference another by name, in which case the dependency is prepended as a CTE.
    """
    sql_dirs = (files(subject) / "sql" for subject in SUBJECTS)
    queries = {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for path in sql_dir.iterdir()
    }

    def resolve_query(name: str) -> str:
        dependencies = sorted(
            queries.keys() & set(_TABLE_NAME_PATTERN.findall(queries[name]))
        )
        ctes = ",\n".join(
            f"{table} AS (\n{resolve_query(table)})" for table in dependencies
        )
        return (
            f"WITH {ctes}\nSELECT * FROM (\n{queries[name]})\n"
            if dependencies
            else queries[name]
        )

    return {name: resolve_query(name) for name in get_jobs() if name in queries}
