"""Run DuckDB SQL over a data directory and compare results, ignoring row order and rounding error."""

import math
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection.sql(sql)


def sql_to_matrix(data_dir: str, sql: str) -> tuple[np.ndarray, np.ndarray]:
    """Run a query whose first column is ``trip_key`` and return (keys, other columns), sorted by key."""
    rows = np.array(sorted(run_sql(data_dir, sql).fetchall()), dtype=float)
    return rows[:, 0].astype(int), rows[:, 1:]


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    types = (
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    )
    assert result.dtypes == list(zip(expected.columns, types, strict=True))
    assert_same_rows(result.collect(), expected.fetchall())


def assert_same_rows(actual, expected) -> None:
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert _is_close(got, wanted), f"{tuple(got)} != {tuple(wanted)}"


def _row_sort_key(row) -> list[str]:
    return [repr(value) for value in row if not isinstance(value, float | list)]


def _is_close(got, wanted) -> bool:
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
