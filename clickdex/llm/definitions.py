"""Reference definitions of the exact queries, as plain DuckDB SQL in ``sql/<query>.sql``. They assume unique ids."""

from __future__ import annotations

from importlib import resources


def get_query_sql(query: str) -> str:
    """Return the SQL statement for a query. It reads from views named after the input tables."""
    return (resources.files(__package__) / "sql" / f"{query}.sql").read_text("utf-8")
