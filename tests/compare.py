"""Helpers for comparing Spark results with DuckDB results or expected rows, ignoring row order."""

import contextlib
import datetime as dt
import io
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

TOLERANCE = 1e-9

Rows = DataFrame | pa.Table | Iterable[tuple]


def run_sql(archive_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query in UTC, with the tables in ``archive_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(archive_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(query))


def collect_rows(result: Rows) -> list[tuple]:
    """Collect rows as tuples, converting nested values to tuples and timestamps to UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return [_normalize_value(row) for row in result]


def assert_rows(actual: Rows, expected: Rows, tolerance: float = TOLERANCE) -> None:
    """Assert that rows match in any order, including duplicates. Floats may differ by ``tolerance``."""
    actual_rows = collect_rows(actual)
    expected_rows = collect_rows(expected)
    float_indexes = {
        i
        for row in actual_rows + expected_rows
        for i, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for i, value in enumerate(row) if i not in float_indexes
        ]
        return exact_values, [
            -math.inf if row[i] is None else round(row[i], 6)
            for i in sorted(float_indexes)
        ]

    pairs = zip(sorted(actual_rows, key=sort_key), sorted(expected_rows, key=sort_key))
    mismatches = [
        (left, right)
        for left, right in pairs
        if left != right and not _is_close(left, right, tolerance)
    ]
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}; (got, wanted): {mismatches[:2]}"
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual_rows)} rows differ; (got, wanted): {mismatches[:3]}"


def assert_matches_sql(actual: DataFrame, archive_dir: str, query: str) -> None:
    """Assert that a DataFrame matches the schema and rows of a DuckDB query over the same archive."""
    expected = run_sql(archive_dir, query)
    assert expected.num_rows, "the statement gives no rows, so it would check nothing"
    actual_schema = actual.schema.simpleString()
    expected_schema = from_arrow_schema(expected.schema).simpleString()
    assert actual_schema == expected_schema, f"{actual_schema}, not {expected_schema}"
    assert_rows(actual, expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, which shows filters untruncated."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value.astimezone(dt.UTC) if isinstance(value, dt.datetime) else value


def _is_close(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, (float, int)):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right
