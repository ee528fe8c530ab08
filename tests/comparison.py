"""Helpers for comparing DataFrames with Python rows and DuckDB query results."""

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from leafmill.sources.inputs import SCHEMAS

_TOLERANCE = 2e-7


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def run_sql(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query against the input tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.is_file() or any(path.glob("*.parquet")):
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return conn.sql(sql).to_arrow_table().to_pylist()


def _sort_key(value):
    """Build a row sort key that ignores floats."""
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return [_sort_key(item) for item in value if not isinstance(item, float)]
    return (
        value.astimezone(timezone.utc).isoformat()
        if isinstance(value, datetime)
        else value
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, abs_tol=_TOLERANCE) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return left == right


def assert_rows(df: DataFrame, expected) -> None:
    """Assert that ``df`` has exactly the expected rows (tuples, or dicts keyed by column name), in any order."""
    expected = list(expected)
    if expected and isinstance(expected[0], dict):
        assert df.columns == list(expected[0])
        expected = [tuple(row.values()) for row in expected]
    actual = [tuple(row.values()) for row in collect_rows(df)]
    for rows in (actual, expected):
        rows.sort(key=lambda row: repr(_sort_key(row)))
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"got {actual_row!r:.1500}\nwanted {expected_row!r:.1500}\n{len(actual)} and {len(expected)} rows"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    assert_rows(df, run_sql(sql, data_dir))
