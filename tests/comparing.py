"""Helpers for comparing the values and types of Spark results with reference SQL and with each other."""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from tillhouse.cli import Query
from tillhouse.sources.schemas import SCHEMAS
from tillhouse.sources.tables import table_path
from tillhouse.sqlfiles import SqlFiles
from tillhouse.storage.table import Table

LIBRARY_SQL = SqlFiles()
DOUBLE_TOLERANCE = 1e-9


def evaluate(name: str, data_dir: str, sql_files: SqlFiles = LIBRARY_SQL) -> pa.Table:
    """Run a reference SQL query in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(table_path(data_dir, table))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(sql_files.statement(name)).to_arrow_table()


def assert_matches_sql(
    result: DataFrame, name: str, data_dir: str, sql_files: SqlFiles = LIBRARY_SQL
) -> None:
    """Assert that the schema and rows match the reference SQL. Columns it leaves unspecified only need to exist."""
    expected = evaluate(name, data_dir, sql_files)
    comparable_df = result.drop(*sql_files.open_columns(name))
    assert set(result.columns) == {
        *expected.column_names,
        *sql_files.open_columns(name),
    }
    assert dict(comparable_df.dtypes) == {
        field.name: from_arrow_type(field.type).simpleString()
        for field in expected.schema
    }
    _assert_same_tables(comparable_df.toArrow(), expected)


def run_comparisons_concurrently(
    request: pytest.FixtureRequest,
    queries: Mapping[str, Query],
    sql_files: SqlFiles = LIBRARY_SQL,
) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit a SQL comparison for each selected test's ``name`` and ``tables`` parameters. Use as a fixture body.

    A query on small tables is a chain of short Spark jobs that leaves most cores idle, so several run concurrently.
    """
    table_sets = request.getfixturevalue("table_sets")

    def compare(name: str, tables: str) -> None:
        spark, data_dir = table_sets[tables]
        assert_matches_sql(queries[name](spark, data_dir), name, data_dir, sql_files)

    tests = [test for test in request.session.items if test.module is request.module]
    cases = [
        test.callspec.params
        for test in tests
        if request.fixturename in test.fixturenames
    ]
    executor = ThreadPoolExecutor(min(6, os.cpu_count()))
    yield {
        (case["name"], case["tables"]): executor.submit(compare, **case)
        for case in cases
    }
    executor.shutdown(cancel_futures=True)


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames are equal, including duplicate counts, ignoring row and column order."""
    assert sorted(actual.dtypes) == sorted(expected.dtypes)
    _assert_same_tables(actual.toArrow(), expected.toArrow())


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timestamps in UTC."""
    table = df.select(*columns or "*").toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def count_rows_written(table: Table, since_version: int) -> int:
    """Count the rows in all files added to the table after ``since_version``."""
    folders = {
        name
        for commit in table.history()
        for name in commit.folders
        if commit.version > since_version
    }
    new_folders = (
        Path(table.folder.locate(name))
        for name in folders - table.commit(since_version).folders.keys()
    )
    return sum(
        pq.read_metadata(file).num_rows
        for folder in new_folders
        for file in folder.glob("*.parquet")
    )


def _assert_same_tables(actual: pa.Table, expected: pa.Table) -> None:
    float_columns = [
        f'"{field.name}"' for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [
        f'"{field.name}"'
        for field in actual.schema
        if not pa.types.is_floating(field.type)
    ]
    order_by = ", ".join(
        [*exact_columns, *(f"round({name}, 6)" for name in float_columns)]
    )
    match_conditions = [
        f"a.{name} IS NOT DISTINCT FROM e.{name}" for name in exact_columns
    ] + [
        f"coalesce(abs(a.{name} - e.{name}) <= {DOUBLE_TOLERANCE} * greatest(1, abs(e.{name})),"
        f" a.{name} IS NULL AND e.{name} IS NULL)"
        for name in float_columns
    ]
    with duckdb.connect() as connection:
        connection.register("actual", actual)
        connection.register("expected", expected)
        mismatches = connection.sql(
            f"SELECT a::VARCHAR, e::VARCHAR FROM (FROM actual ORDER BY {order_by}) a"
            f" POSITIONAL JOIN (FROM expected ORDER BY {order_by}) e WHERE NOT ({' AND '.join(match_conditions)}) LIMIT 3"
        ).fetchall()
    assert (
        not mismatches
    ), f"{actual.num_rows} rows for {expected.num_rows}; found and expected: {mismatches}"
    assert actual.num_rows == expected.num_rows
