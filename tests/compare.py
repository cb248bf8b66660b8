"""Helpers for comparing query results with their reference SQL."""

from __future__ import annotations

import math
import re
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from pitchwire.queries.plain_sql import plain_sql
from pitchwire.sources.tables import SCHEMAS

STATEMENTS = plain_sql(partial=True)


@cache
def database(folder: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each table in the folder."""
    connection = duckdb.connect()
    connection.execute("SET timezone = 'UTC'")
    for name in SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def run_sql(folder: str, statement: str) -> pa.Table:
    return pa.table(database(str(folder)).sql(statement))


def assert_matches_sql(
    result: DataFrame | pa.Table, query_name: str, folder: str
) -> None:
    """Assert that the result matches its reference SQL, ignoring columns listed in `-- leaves out:` comments."""
    statement = STATEMENTS[query_name]
    excluded_cols = [
        column
        for line in re.findall(r"-- leaves out: (.+)", statement)
        for column in line.split(", ")
    ]
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert_same_rows(actual.drop_columns(excluded_cols), run_sql(folder, statement))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the tables are equal as multisets of rows, within floating-point tolerance."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    actual_rows = _sorted_rows(actual, columns)
    expected_rows = _sorted_rows(expected, columns)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row and not all(
            map(_values_match, actual_row, expected_row)
        ):
            raise AssertionError(
                f"{len(actual_rows)} rows for {len(expected_rows)}, of {columns}:\n got {actual_row}\nwant {expected_row}"
            )
    assert len(actual_rows) == len(expected_rows)


def _sorted_rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    def get_values(column: pa.ChunkedArray) -> list:
        return (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()

    return sorted(zip(*(get_values(table[name]) for name in columns)), key=repr)


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs
