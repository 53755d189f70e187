"""Helpers for running reference SQL on a dataset directory with DuckDB and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from demandlens.queries.plain_sql import SQL_UNSUPPORTED_COLUMNS, with_shared_ctes
from tests.support.rows import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return conn.sql(sql).to_arrow_table()


def fetch_sql_rows(statement: str, data_dir: str) -> list[tuple]:
    """Run a SQL statement, which may reference the shared CTEs, and return its rows as tuples."""
    return [
        tuple(row.values())
        for row in run_sql(with_shared_ctes(statement), data_dir).to_pylist()
    ]


def _row_sort_key(row: tuple) -> tuple[str, list[float]]:
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), [value for value in row if isinstance(value, float)]


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows in canonical order, with timestamps as epoch microseconds so time zone names are ignored."""
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_row_sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_type_name(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, types and rows, ignoring row order."""
    schemas = [
        [(field.name, _type_name(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} instead of {schemas[1]}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(
    actual: pa.Table, sql: str, data_dir: str, query_name: str
) -> None:
    assert_tables_equal(
        actual.drop_columns(SQL_UNSUPPORTED_COLUMNS.get(query_name, [])),
        run_sql(sql, data_dir),
    )
