"""Helpers for comparing Spark and DuckDB results as multisets of rows."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from spanloom import schemas
from spanloom.catalog import Query
from spanloom.sources.dataset import table_path
from spanloom.sql import sql_path, with_shared_ctes


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the dataset's tables. The statement may reference the shared CTEs."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in schemas.TABLE_SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(with_shared_ctes(statement)).to_arrow_table()


def count_rows(data_dir: str, source: str) -> int:
    """Return the number of rows in a table or subquery."""
    return run_sql(data_dir, f"SELECT count(*) FROM {source}")[0][0].as_py()


def normalize_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows sorted by their non-float values, with timestamps as epoch microseconds."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, including duplicates. Floats are compared with a tolerance."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    for actual_row, expected_row in zip(
        normalize_rows(actual), normalize_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual: DataFrame, query: Query, data_dir: str) -> None:
    """Assert that ``actual`` matches the result of the query's reference SQL, which must be non-empty."""
    expected = run_sql(data_dir, sql_path(query).read_text(encoding="utf-8"))
    assert len(expected) > 0, "the dataset does not exercise the query"
    assert_same_rows(actual, expected)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-6)
    return got == wanted
