"""Helpers for comparing a job's output with expected rows or a reference SQL query."""

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*[column.to_pylist() for column in table.columns]))


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, allowing a tolerance only for floats."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else list(actual)
    actual_counts = Counter(actual)
    expected_counts = Counter(expected)
    unexpected, missing = (
        sorted(c.elements(), key=_non_float_sort_key)
        for c in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert len(unexpected) == len(
        missing
    ), f"unexpected {unexpected[:3]}, lacking {missing[:3]}"
    for row, expected_row in zip(unexpected, missing):
        assert all(
            map(_values_equal, row, expected_row)
        ), f"got {row}, expected {expected_row}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the SQL result."""
    actual_table = actual.toArrow()
    expected_table = query_duckdb(data_dir, sql)
    assert _columns(actual_table) == _columns(expected_table)
    assert_same_rows(collect_rows(actual_table), collect_rows(expected_table))


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition(", tz")[0]) for field in table.schema
    ]


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
