"""Compare Spark results with DuckDB SQL results or expected rows, ignoring row order."""

import math
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from roadplume.plans.catalog import discover_queries

QUERIES = discover_queries()


def checking_sql(name: str) -> str | None:
    """Return the reference SQL for the named query's full result, or None if it has none."""
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory connection with one view per Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, float):
        return 1, round(float(f"{value:.10g}"), 7)
    if isinstance(value, dict):
        return _sort_key(sorted(value.items()))
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item) for item in value]
    return 1, value


def is_close(actual, expected, tolerance: float = 1e-9) -> bool:
    """Compare nested values for equality within a floating-point tolerance."""
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    return actual == expected


def assert_rows(
    actual: DataFrame | list, expected: list, tolerance: float = 1e-9
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""

    def row_sort_key(row):
        return _sort_key(
            [None if isinstance(value, float) else value for value in row]
        ), _sort_key(row)

    actual_rows = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=row_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=row_sort_key)
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows)
        if not is_close(*pair, tolerance)
    ]
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {mismatches[:1]}"
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual_rows)} rows differ: {mismatches[:2]}"


def _arrow_to_rows(table: pa.Table) -> list[tuple]:
    return list(
        zip(*(column.to_pylist(maps_as_pydicts="strict") for column in table.columns))
    )


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return _arrow_to_rows(connection.sql(sql).to_arrow_table())


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `actual` has the same columns and rows as `sql` run on the tables in `data_dir`."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert actual.columns == expected.column_names
    assert_rows(_arrow_to_rows(actual.toArrow()), _arrow_to_rows(expected))


@contextmanager
def started_ahead(request, check: Callable) -> Iterator[dict[str, Future]]:
    """Run `check` in a thread pool with the parameters of each selected test in the module.

    Small queries spend most of their time in Spark planning and scheduling, so they benefit from running concurrently.
    """
    pool = ThreadPoolExecutor(5)
    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    selected_items = (
        item for item in module_items if request.fixturename in item.fixturenames
    )
    try:
        yield {
            item.name: pool.submit(check, **item.callspec.params)
            for item in selected_items
        }
    finally:
        pool.shutdown(cancel_futures=True)
