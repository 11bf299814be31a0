"""Registry of queries by name, with equivalent SQL for those that can be expressed in SQL."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from leadflow.queries import (
    downstream,
    models,
    queue,
    retries,
    security,
    streams,
    submissions,
    tokens,
)

Query = Callable[[SparkSession, str], DataFrame]

_SQL_FOLDER = files("leadflow.queries") / "sql"


def all_queries() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    return {
        name: function
        for module in (
            tokens,
            submissions,
            downstream,
            queue,
            retries,
            security,
            streams,
            models,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_sql() -> dict[str, str]:
    """Return the equivalent DuckDB statement over the recorded tables for each query that has one."""
    return {
        name: _build_statement(name)
        for name in all_queries()
        if (_SQL_FOLDER / f"{name}.sql").is_file()
    }


def _build_statement(name: str) -> str:
    """Build one statement with the named SQL file and its ``-- uses:`` dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_sql_with_dependencies(name).items()
    )
    return f"WITH RECURSIVE {ctes}\nSELECT * FROM {name}"


def _load_sql_with_dependencies(name: str) -> dict[str, str]:
    sql = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    uses_match = re.search(r"^-- uses: (.*)$", sql, re.MULTILINE)
    sql_by_name: dict[str, str] = {}
    for dependency in uses_match[1].split(", ") if uses_match else []:
        sql_by_name |= _load_sql_with_dependencies(dependency)
    return sql_by_name | {name: sql}
