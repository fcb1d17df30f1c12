"""Helpers for comparing Spark results with DuckDB query results and expected rows."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            # Load into a table: with a view, DuckDB relies on Parquet statistics, which exclude NaN.
            if path.stem in query:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create(path.stem)
        return pa.table(connection.sql(query).arrow())


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_row_sort_key
    )


def row_counts(table: DataFrame | pa.Table) -> Counter:
    """Count the occurrences of each row, treating NaNs as equal."""
    return Counter(
        tuple(value if value == value else math.nan for value in row)
        for row in to_sorted_rows(table)
    )


def _row_sort_key(row: tuple) -> tuple:
    def value_sort_key(value):
        if value is None:
            return (0, 0)
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
        return (1, value)

    return tuple(map(value_sort_key, row))


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: list[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, counting duplicates. NaNs are equal; floats may differ by ``tolerance``."""

    def values_equal(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
                math.isnan(a) and math.isnan(b)
            )
        return a == b

    actual_rows = to_sorted_rows(actual)
    expected_rows = sorted(expected, key=_row_sort_key)
    for got, want in zip(actual_rows, expected_rows):
        assert got == want or (
            len(got) == len(want) and all(map(values_equal, got, want))
        ), f"{got} is not {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_tables_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that both tables have the same schema (column names, types and order) and the same rows."""
    actual = actual.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows_equal(actual, to_sorted_rows(expected))


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the mtime of each data file under ``directory``, for checking that a step did not rewrite them."""
    mtimes = {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}
    assert mtimes, f"There are no data files below {directory}"
    return mtimes
