"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from __future__ import annotations

import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow
from pyspark.sql import DataFrame

from doorward.sources.catalog import TABLE_SCHEMAS, table_path
from doorward.statements import statement


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = table_path(data_dir, name)
        files = f"{path}/*.parquet" if Path(path).is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_reference_query(name: str, data_dir: str) -> pyarrow.Table:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(statement(name)).to_arrow_table()


def get_reference_rows(name: str, data_dir: str) -> list[dict]:
    return run_reference_query(name, data_dir).to_pylist()


def plain(table: pyarrow.Table) -> pyarrow.Table:
    """Cast timestamp columns to timezone-naive UTC to match the reference SQL output."""
    naive_columns = [
        (
            column.cast(pyarrow.timestamp("us"))
            if pyarrow.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pyarrow.table(naive_columns, names=table.column_names)


def records(frame: DataFrame) -> list[dict]:
    return plain(frame.toArrow()).to_pylist()


def rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as tuples in a deterministic order."""
    return _sort_rows(plain((frame.select(*columns) if columns else frame).toArrow()))


def get_query_plan(frame: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        frame.explain("formatted")
    return buffer.getvalue()


def assert_results_equal(frame: DataFrame, expected: pyarrow.Table) -> None:
    actual = plain(frame.toArrow())
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} differs from {expected_row}"


def _sort_rows(table: pyarrow.Table) -> list[tuple]:
    def sort_key(value):
        is_nan = isinstance(value, float) and math.isnan(value)
        return (0,) if value is None else (2,) if is_nan else (1, value)

    row_tuples = zip(*[column.to_pylist() for column in table.columns])
    return sorted(row_tuples, key=lambda row: [sort_key(value) for value in row])


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    return left == right
