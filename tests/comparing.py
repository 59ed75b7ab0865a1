"""Helpers for comparing Spark results with DuckDB reference queries over the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from retailmart.definitions import with_conformed_ctes
from retailmart.sources.schemas import COLUMNS


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each source table in ``folder``."""
    connection = duckdb.connect()
    for table in COLUMNS:
        path = Path(folder, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    return connection


def query_frame(folder: str, query: str) -> pd.DataFrame:
    """Run a DuckDB query that may reference the conformed tables and shared rules."""
    with connect(folder) as connection:
        return connection.sql(with_conformed_ctes(query)).df()


def assert_matches_sql(result: DataFrame, folder: str, sql: str) -> None:
    """Assert equal columns and rows, ignoring row order and allowing a small float tolerance."""
    with connect(folder) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert result.columns == expected.column_names
    actual_rows = _sorted_rows(result.toArrow())
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def exact_values_first(row: tuple) -> tuple:
        doubles = [value for value in row if isinstance(value, float)]
        return [str(value) for value in row if not isinstance(value, float)], doubles

    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=exact_values_first
    )


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
