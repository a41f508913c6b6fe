"""Reference SQL definitions of the reports and jobs.

Each query lives in the ``sql`` directory next to the code it describes. The queries run on DuckDB
against the raw tables and are not optimized for scale; the tests compare the Spark results with
them. A query declares its dependencies in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from importlib.resources import files

SQL_PACKAGES = ("reports", "plans", "streaming")


def get_sql_definition(name: str) -> str | None:
    """Return a self-contained query for a report or job, or None if it has no SQL equivalent."""
    sql = _load_statement(name)
    return None if sql is None else prepend_dependencies(sql)


def prepend_dependencies(sql: str) -> str:
    """Return the query with its transitive dependencies prepended as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_load_statement(dep)})" for dep in _resolve_dependencies(sql)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _load_statement(name: str) -> str | None:
    for package in SQL_PACKAGES:
        sql_file = files("shoplens") / package / "sql" / f"{name}.sql"
        if sql_file.is_file():
            return sql_file.read_text(encoding="utf-8")
    return None


def _resolve_dependencies(sql: str) -> list[str]:
    """Return the names of a query's distinct transitive dependencies in topological order."""
    directives = re.findall(r"^-- uses: (.+)$", sql, flags=re.MULTILINE)
    direct_deps = [dep for directive in directives for dep in directive.split(", ")]
    all_deps = (
        name
        for dep in direct_deps
        for name in (*_resolve_dependencies(_load_statement(dep)), dep)
    )
    return list(dict.fromkeys(all_deps))
