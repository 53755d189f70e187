"""Reference implementations of the queries in DuckDB SQL, used to verify the Spark jobs independently."""

from collections.abc import Callable
from importlib.resources import files

# Columns omitted from the reference SQL: free-form JSON, surrogate keys, and values derived from the t-distribution.
SQL_UNSUPPORTED_COLUMNS = {
    "scan_paged_feed": ["record"],
    "scan_array_feed": ["record"],
    "scan_paginated_source": ["record"],
    "ingest_paged_feed": ["payload"],
    "ingest_array_feed": ["payload"],
    "incremental_paged_ingest": ["payload"],
    "incremental_array_ingest": ["payload"],
    "build_star_schema": ["posting_key", "company_key"],
    "salary_significance": ["p_value", "adjusted_p", "significant"],
}


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs from `terms.sql` to a statement. The CTEs assume the UTC time zone."""
    ctes = (files(__package__) / "terms.sql").read_text(encoding="utf-8")
    return f"{ctes}\nSELECT * FROM (\n{statement})"


def plain_sql(query: Callable) -> str | None:
    """Return the reference SQL for `query`, or None if it has none. The SQL reads views named after the input tables."""
    sql_file = files(query.__module__) / f"{query.__name__}.sql"
    return (
        with_shared_ctes(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def sql_covers_all_columns(query: Callable) -> bool:
    """Return whether the query has reference SQL that covers all of its output columns."""
    return (
        plain_sql(query) is not None and query.__name__ not in SQL_UNSUPPORTED_COLUMNS
    )
