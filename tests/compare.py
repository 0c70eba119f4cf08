"""Test helpers for comparing tables as multisets of rows, ignoring row order."""

import math
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from hoopmart.schemas import INPUT_TABLES


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(query).to_arrow_table()


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the query result."""
    actual_table = actual.toArrow()
    expected_table = run_sql(query, data_dir)
    assert _column_types(actual_table) == _column_types(expected_table)
    _assert_multisets_equal(_to_tuples(actual_table), _to_tuples(expected_table))


def assert_rows(actual: DataFrame, expected) -> None:
    """Assert that the rows equal ``expected`` (tuples or a DataFrame), ignoring order."""
    if isinstance(expected, DataFrame):
        assert actual.dtypes == expected.dtypes
        expected = _to_tuples(expected.toArrow())
    _assert_multisets_equal(
        _to_tuples(actual.toArrow()), [tuple(row) for row in expected]
    )


def get_file_mtimes(folder: str) -> dict[Path, int]:
    """Return the modification time of each file under a local folder. Fail if there are none."""
    paths = Path(folder.removeprefix("file:")).rglob("*")
    mtimes = {path: path.stat().st_mtime_ns for path in paths if path.is_file()}
    assert mtimes
    return mtimes


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _to_tuples(table: pa.Table) -> list[tuple]:
    columns = [
        (
            map(tuple, column.to_pylist())
            if pa.types.is_list(column.type)
            else column.to_pylist()
        )
        for column in table.columns
    ]
    return list(zip(*columns, strict=True))


def _assert_multisets_equal(actual: list[tuple], expected: list[tuple]) -> None:
    """Remove exact matches, then compare the remaining rows with a floating-point tolerance."""
    actual_counts = Counter(actual)
    expected_counts = Counter(expected)
    extra = sorted((actual_counts - expected_counts).elements(), key=_sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_sort_key)
    assert len(actual) == len(expected), f"surplus: {extra[:3]}, lacking: {missing[:3]}"
    for row, other in zip(extra, missing, strict=True):
        assert len(row) == len(other) and all(
            map(_values_match, row, other)
        ), f"{row} != {other}"


def _sort_key(row: tuple) -> tuple:
    exact = [_exact_key(value) for value in row if not isinstance(value, float)]
    return exact, [
        (value is None, f"{(value or 0) + 0.0:.6e}") for value in _float_values(row)
    ]


def _float_values(row: tuple) -> list:
    return [value for value in row if value is None or isinstance(value, float)]


def _exact_key(value) -> str:
    return repr(value.timestamp() if isinstance(value, datetime) else value)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
