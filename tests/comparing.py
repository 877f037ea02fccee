"""Helpers for comparing results with each other, with reference SQL, and with files on disk."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import cache
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame, Row

from farelake.statements import load_statements

_SPARK_TYPE_NAMES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
}


@dataclass(frozen=True)
class Result:
    """The schema, rows and executed physical plan of a collected DataFrame."""

    dtypes: list[tuple[str, str]]
    rows: list[Row] = field(repr=False)
    plan: str = field(repr=False)

    @classmethod
    def of(cls, df: DataFrame) -> "Result":
        rows = df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        return cls(df.dtypes, rows, plan.split("== Initial Plan ==")[0])

    def without(self, *columns: str) -> "Result":
        keep_indices = [
            i for i, (name, _) in enumerate(self.dtypes) if name not in columns
        ]
        rows = [Row(*(row[i] for i in keep_indices)) for row in self.rows]
        return Result([self.dtypes[i] for i in keep_indices], rows, self.plan)


def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    conn = duckdb.connect()
    # Parquet statistics exclude NaN, so DuckDB must not use them to optimise queries.
    conn.execute("SET disabled_optimizers = 'statistics_propagation'")
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        conn.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return conn


@cache
def statement(name: str) -> str:
    """Return the library's SQL statement called `name`."""
    return load_statements()[name]


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run `sql` in DuckDB against the tables in `data_dir` and return the rows."""
    with _connect_duckdb(data_dir) as conn:
        return conn.sql(sql).fetchall()


def _sort_key(row: Sequence[Any]) -> tuple:
    def to_comparable(value: Any) -> tuple:
        if value is None or value != value:
            return (0 if value is None else 1,)
        return (2, float(f"{value:.10g}") if isinstance(value, float) else value)

    return tuple(map(to_comparable, row))


def _values_equal(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-13) or (
            left != left and right != right
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, with NaN equal to NaN and a small float tolerance."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame | Result, sql: str, data_dir: str) -> None:
    """Assert that `result` has the same column names, types and rows as the output of `sql`."""
    with _connect_duckdb(data_dir) as conn:
        expected = conn.sql(sql)
        spark_types = [
            _SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, spark_types))
        assert_same_rows(
            result.rows if isinstance(result, Result) else result, expected.fetchall()
        )


def get_data_file_mtimes(folder: str | Path) -> dict[str, int]:
    """Map each Parquet file visible to readers of `folder` to its modification time."""
    root = Path(str(folder).removeprefix("file:"))
    return {
        str(file.relative_to(root)): file.stat().st_mtime_ns
        for file in root.rglob("*.parquet")
        if not any(part.startswith("_") for part in file.relative_to(root).parts)
    }
