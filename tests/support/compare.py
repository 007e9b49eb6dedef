"""Compare Spark results with DuckDB results, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from clickdex.plans.definitions import with_shared_ctes
from clickdex.sources.tables import SCHEMAS


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def select(data_dir: str, statement: str) -> list[tuple]:
    """Return the sorted rows of a query that may use the shared CTEs, such as ``kept`` and ``tokens``."""
    return collect_sorted_rows(run_sql(data_dir, with_shared_ctes(statement)))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as sorted tuples. Timestamps are naive UTC, and float columns come last in the sort key."""
    table = _normalize_table(result)
    rows = zip(*(column.to_pylist() for column in table.columns))
    sort_columns = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema.types[index]),
    )
    return sorted(
        rows,
        key=lambda row: [
            (row[index] is not None, row[index]) for index in sort_columns
        ],
    )


def assert_same_result(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats to nine digits."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.column_names == expected.column_names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    for got, wanted in zip(collect_sorted_rows(actual), collect_sorted_rows(expected)):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got!r:.400} != {wanted!r:.400}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"


def _normalize_table(result: DataFrame | pa.Table) -> pa.Table:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return table.cast(
        pa.schema(zip(table.column_names, map(_normalize_type, table.schema.types)))
    )


def _normalize_type(kind: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(kind):
        return pa.timestamp("us")
    return pa.list_(kind.value_type) if pa.types.is_list(kind) else kind


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
