"""Look up predefined queries and their reference SQL by name."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from holdfast.plans import (
    analysis,
    events,
    learning,
    outreach,
    reports,
    scoring,
    search,
    streams,
    tables,
)

_MODULES = (
    tables,
    events,
    streams,
    scoring,
    outreach,
    reports,
    search,
    analysis,
    learning,
)
_SQL_DIR = resources.files(__package__) / "sql"


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query modules' public ``(spark, data_dir)`` functions, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def has_sql(name: str) -> bool:
    """Return whether the query has a reference SQL file."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def get_query_sql(name: str) -> str:
    """Return a query's DuckDB SQL, assuming default settings and views named after the extracts."""
    return with_dependencies(_read_sql_file(name))


def with_dependencies(query_sql: str) -> str:
    """Make SQL self-contained by recursively prepending its ``-- uses:`` dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        uses_match = re.search(r"^-- uses: (.+)$", sql, flags=re.MULTILINE)
        for name in uses_match.group(1).split(", ") if uses_match else []:
            collect_dependencies(_read_sql_file(name))
            ctes.setdefault(name, _read_sql_file(name))

    collect_dependencies(query_sql)
    if not ctes:
        return query_sql
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{query_sql})"


def _read_sql_file(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
