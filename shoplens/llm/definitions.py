"""DuckDB definitions of the corpus queries that can be fully expressed in plain SQL."""

from __future__ import annotations

from importlib.resources import files


def get_sql_definition(name: str) -> str | None:
    """Return the SQL for a function in ``queries``, or None if it has no SQL equivalent."""
    sql_file = files(__package__) / "sql" / f"{name}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
