"""Reference DuckDB SQL for each exact query, stored in ``sql/<query>.sql``.

The SQL is not designed to scale. It documents the queries and provides the expected results for tests.
"""

from __future__ import annotations

from importlib import resources

_SQL_DIR = resources.files("clickdex.plans") / "sql"
_SHARED_CTES = ("ad_terms", "text_terms")


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a SQL definition."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def with_shared_ctes(select_sql: str) -> str:
    """Wrap ``select_sql`` so it can reference the CTEs in ``sql/shared``, such as ``kept`` and ``tokens``."""
    ctes = ",\n".join(
        (_SQL_DIR / "shared" / f"{name}.sql").read_text("utf-8")
        for name in _SHARED_CTES
    )
    return f"WITH\n{ctes}\nSELECT * FROM (\n{select_sql}\n)"


def load_query_sql(query_name: str) -> str:
    """Load a query's reference SQL, which reads from views named after the input tables."""
    return with_shared_ctes((_SQL_DIR / f"{query_name}.sql").read_text("utf-8"))
