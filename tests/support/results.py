"""Helpers for collecting job results and comparing them with the reference SQL."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from loanloom.catalog import build_reference_sql
from loanloom.sources.schemas import SCHEMAS

_SPARK_TYPE_NAMES = {
    "HUGEINT": "bigint",
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
}


def _nulls_last_sort_key(row: tuple) -> tuple:
    non_float_values = [value for value in row if not isinstance(value, float)]
    return tuple(
        (value is None, 0 if value is None else value) for value in non_float_values
    )


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame, or the given columns, as tuples sorted in ascending order with nulls last."""
    return sorted(
        to_tuples((df.select(*columns) if columns else df).toArrow()),
        key=_nulls_last_sort_key,
    )


def values(df: DataFrame, column: str, by: str = "application_number") -> list:
    """Collect the values of one column, ordered by the `by` column."""
    return [value for _, value in rows(df, by, column)]


def connect_duckdb(source_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the warehouse tables registered as views."""
    connection = duckdb.connect(config={"threads": 2})
    for table in SCHEMAS:
        path = Path(source_dir) / f"{table}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def _to_spark_type_name(duckdb_type: str) -> str:
    return _SPARK_TYPE_NAMES.get(duckdb_type, duckdb_type.lower())


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_matches_sql(df: DataFrame, name: str, source_dir: str | Path) -> int:
    """Assert that column names, types and rows match the named reference query, and return the row count."""
    with connect_duckdb(source_dir) as connection:
        cursor = connection.execute(build_reference_sql(name))
        expected_dtypes = [
            (column, _to_spark_type_name(str(duckdb_type)))
            for column, duckdb_type, *_ in cursor.description
        ]
        expected = sorted(cursor.fetchall(), key=_nulls_last_sort_key)
    assert (
        df.dtypes == expected_dtypes
    ), f"{name} has the columns {df.dtypes}, not {expected_dtypes}"
    actual = rows(df)
    assert len(actual) == len(
        expected
    ), f"{name} has {len(actual)} rows, not {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{name} has the row {actual_row}, not {expected_row}"
    return len(actual)
