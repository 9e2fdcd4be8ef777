"""Helpers for comparing result rows, ignoring order and with floating-point tolerance."""

import io
import math
from contextlib import redirect_stdout
from datetime import UTC, datetime
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

from sessionscore.sources.recorded import table_path
from sessionscore.sources.schemas import RECORDED_SCHEMAS


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, dict):
        return tuple(_normalize_value(item) for item in value.values())
    if isinstance(value, list | tuple):
        return tuple(_normalize_value(item) for item in value)
    return value


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps as naive UTC and arrays as tuples."""
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, optionally selecting only the given columns."""
    return [
        tuple(row.values())
        for row in collect_records(df.select(*columns) if columns else df)
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_key(value) -> str:
    if isinstance(value, tuple):
        exact_first = sorted(value, key=lambda item: isinstance(item, float | tuple))
        return "|".join(map(_sort_key, exact_first))
    return f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected)
    expected = [_normalize_value(row) for row in expected]
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the recorded tables in ``data_dir``; return column names and rows."""
    with duckdb.connect() as conn:
        for name in RECORDED_SCHEMAS:
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        result = conn.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    columns, expected = run_sql(data_dir, query)
    assert df.columns == columns
    assert_same_rows(rows(df), expected)


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()
