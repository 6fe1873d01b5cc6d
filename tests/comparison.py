"""Compare the rows of a DataFrame with expected rows or with the result of a DuckDB query."""

import io
import math
import re
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from gridspill.sources.schemas import FEED_SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows in order, normalizing timestamps to UTC regardless of the system time zone."""
    return [
        tuple(map(_normalize_value, row))
        for row in zip(*(column.to_pylist() for column in df.toArrow()), strict=True)
    ]


def assert_rows_equal(
    actual: DataFrame, expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance of 1e-9."""
    expected_rows = (
        collect_rows(expected)
        if isinstance(expected, DataFrame)
        else [tuple(map(_normalize_value, row)) for row in expected]
    )
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(expected_rows, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert _values_equal(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match the result of running ``sql`` on the feeds in ``data_dir``."""
    with connect_with_feed_views(data_dir) as conn:
        expected = conn.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual.dtypes == list(zip(expected.columns, types, strict=True))
        assert_rows_equal(actual, expected.fetchall())


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run ``sql`` on the feeds in ``data_dir`` and return the rows."""
    with connect_with_feed_views(data_dir) as conn:
        return [tuple(map(_normalize_value, row)) for row in conn.sql(sql).fetchall()]


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_shuffle_keys(plan: str) -> list[tuple[str, ...]]:
    """Return the hash partitioning columns of each shuffle in a plan from ``get_physical_plan``."""
    return [
        tuple(re.findall(r"(\w+)#\d+", keys))
        for keys in re.findall(r"Arguments: hashpartitioning\((.*)\)", plan)
    ]


def connect_with_feed_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each raw feed."""
    conn = duckdb.connect()
    for name in FEED_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return conn


def _normalize_value(value):
    if isinstance(value, datetime):
        return (
            value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)
        )
    return value


def _sort_key(row: Sequence) -> list[tuple]:
    return [
        (
            value is not None,
            f"{value + 0.0:.5e}" if isinstance(value, float) else str(value),
        )
        for value in row
    ]


def _values_equal(found, wanted) -> bool:
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_values_equal, found, wanted))
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
