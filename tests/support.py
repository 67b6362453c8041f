"""Helpers for comparing results and running reference SQL queries in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

INPUT_TABLES = (
    "raw_matches",
    "landed_matches",
    "load_requests",
    "feed_files",
    "fixtures",
    "divisions",
    "build_log",
)


def run_duckdb_query(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def to_records(data: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dictionaries with timezone-aware timestamps."""
    return _to_arrow(data).to_pylist()


def to_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as tuples of the given columns (all by default), sorted with nulls first."""
    table = _to_arrow(data).select(columns) if columns else _to_arrow(data)
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=_sort_key)


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, including duplicates and ignoring row order."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected), strict=False
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"


def list_data_files(directory: str | Path) -> set[Path]:
    return set(Path(directory).rglob("part-*.parquet"))


def _to_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data if isinstance(data, pa.Table) else data.toArrow()


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _is_close(actual, wanted) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return actual == wanted
