"""Helpers for order-insensitive row comparison and for computing expected results in DuckDB."""

import math
import time
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from sensorlake.definitions import expand_references


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def wait_until(
    get_actual: Callable[[], object], expected: object, timeout_seconds: float = 90
) -> None:
    deadline = time.monotonic() + timeout_seconds
    while get_actual() != expected and time.monotonic() < deadline:
        time.sleep(0.3)
    assert get_actual() == expected


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        result = connection.sql(expand_references(sql))
        return result.columns, result.fetchall()


def _row_sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot misalign the compared rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        key=_row_sort_key,
    )
    expected_rows = sorted(expected, key=_row_sort_key)
    count_message = f"found {len(actual_rows)} rows, expected {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} is not {right}; {count_message}"
    assert len(actual_rows) == len(expected_rows), count_message


def assert_matches_definition(df: DataFrame, data_dir: str, name: str) -> None:
    """Assert that ``df`` matches the result of the SQL definition ``name``, ignoring extra columns."""
    columns, expected = run_sql(data_dir, "{{" + name + "}}")
    assert_same_rows(df.select(columns), expected)
