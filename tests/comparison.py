"""Helpers for comparing results as multisets of rows."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(ddl: str, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, ddl.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC datetimes."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = (
        c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def assert_rows(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(
        (tuple(map(_to_naive_utc, row)) for row in expected), key=_sort_key
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"{actual_row} != {expected_row} ({len(actual)} rows, {len(expected)} expected)"
    assert len(actual) == len(expected), f"{len(actual)} rows, {len(expected)} expected"


def run_sql(data_dir: str | Path, query: str, **table_overrides: pa.Table) -> pa.Table:
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        for name, table in table_overrides.items():
            connection.from_arrow(table).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str | Path, query: str) -> None:
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_rows(collect_rows(actual), collect_rows(expected))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _to_naive_utc(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so floating-point noise does not order two results differently."""
    exact_values = [None if isinstance(value, float) else value for value in row]
    return repr(exact_values), [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
