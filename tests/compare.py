"""Helpers for comparing results as multisets of rows."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

_DUCKDB_TO_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to tuples and count the occurrences of each."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Run ``sql`` in an in-process DuckDB with the input tables registered as views."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
    return connection.execute(sql)


def _sort_for_comparison(rows: Iterable) -> list[tuple]:
    """Sort rows, rounding floats in the sort key so rounding errors do not affect the order."""

    def sort_key(row: tuple) -> list[str]:
        return [
            f"{value:.6g}" if isinstance(value, float) else repr(value) for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that schema and rows match ``sql``, with a float tolerance for summation order."""
    cursor = run_sql(data_dir, sql)
    types = [(name, str(dtype).lower()) for name, dtype, *_ in cursor.description]
    assert result_df.dtypes == [
        (name, _DUCKDB_TO_SPARK_TYPES.get(dtype, dtype)) for name, dtype in types
    ]
    actual = to_multiset(result_df)
    expected = to_multiset(cursor.fetchall())
    unexpected = (actual - expected).elements()
    missing = (expected - actual).elements()
    approx_missing = [
        tuple(
            pytest.approx(v, rel=1e-9, nan_ok=True) if isinstance(v, float) else v
            for v in row
        )
        for row in _sort_for_comparison(missing)
    ]
    assert _sort_for_comparison(unexpected) == approx_missing
