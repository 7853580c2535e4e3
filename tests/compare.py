"""Helpers for comparing Spark results with DuckDB query results and plain Python values."""

from __future__ import annotations

import math
from importlib import import_module
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from airshed.catalogue import QUERY_PACKAGES, discover_queries


def expected_sql_by_query() -> dict[str, str]:
    """Map query names to their reference SQL, omitting queries that have none."""
    statements = {}
    for package in QUERY_PACKAGES:
        module = import_module(f"airshed.{package}.expected_sql")
        statements |= {
            name: getattr(module, f"{name.upper()}_SQL", None)
            for name in discover_queries(package)
        }
    return {name: sql for name, sql in statements.items() if sql}


def run_sql(data_dir: Path | str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                conn.sql(
                    f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return pa.table(conn.sql(sql))


def to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    """Convert the result to an Arrow table with timezone-naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, optionally selecting only the given columns."""
    table = to_arrow_table(result)
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(rows, key=_sort_key)


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    return to_arrow_table(result).to_pylist()


def read_parquet_rows(spark: SparkSession, path: str, *columns: str) -> list[tuple]:
    """Read the Parquet files under `path` and collect them with `collect_rows`."""
    return collect_rows(spark.read.parquet(path), *columns)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} instead of {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    result: DataFrame | pa.Table, data_dir: Path | str, sql: str
) -> int:
    """Assert that the schema and rows match the DuckDB query result, and return the row count."""
    actual = to_arrow_table(result)
    expected = to_arrow_table(run_sql(data_dir, sql))
    assert actual.schema == expected.schema
    assert_same_rows(collect_rows(actual), collect_rows(expected))
    return len(actual)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float | int):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    )
