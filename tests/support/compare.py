"""Order-insensitive row comparison helpers, with a tolerance for floating-point sums."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from swapflow.sources.schemas import RAW_TABLE_SCHEMAS

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(source: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each raw table in `source`."""
    connection = duckdb.connect()
    for table in RAW_TABLE_SCHEMAS:
        path = Path(source) / f"{table}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).to_view(table)
    return connection


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    nulls = [value is None for value in row]
    return (
        non_floats,
        nulls,
        [float(f"{value:.9g}") for value in row if isinstance(value, float)],
    )


def _same_value(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-15)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_same_value, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual: DataFrame, query: str, source: str) -> None:
    """Assert that `actual` matches the schema and rows of `query` run on `source` in DuckDB."""
    with connect(source) as connection:
        expected = connection.sql(query)
        types = [str(data_type).lower() for data_type in expected.types]
        columns = [
            (name, _SPARK_TYPES.get(t, t)) for name, t in zip(expected.columns, types)
        ]
        assert actual.dtypes == columns, f"{actual.dtypes} != {columns}"
        assert_same_rows(actual, expected.fetchall())


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or a single column as sorted values."""
    rows = sorted(map(tuple, df.select(*columns).collect()), key=_nulls_first)
    return rows if len(columns) > 1 else [value for (value,) in rows]


def _nulls_first(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]


def data_files(table_path: str) -> set[Path]:
    """Return a partitioned table's Parquet files. Every write generates new file names."""
    return set(Path(table_path).glob("*=*/*.parquet"))


def executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
