"""Helpers for comparing Spark results with DuckDB and with plain Python rows."""

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame | pa.Table) -> list[tuple]:
    table = df.toArrow() if isinstance(df, DataFrame) else df
    return list(zip(*(column.to_pylist() for column in table.columns)))


def write_report_files(
    data_dir: str, output_dir: Path, prefixes: tuple[str, ...] = ("",)
) -> None:
    """Reconstruct the CSV report files from the ``report_lines`` table."""
    lines = pd.read_parquet(f"{data_dir}/report_lines.parquet").sort_values("line_no")
    for file_name, file_lines in lines.groupby("file_name")["line_text"]:
        if file_name.startswith(prefixes):
            (output_dir / file_name).write_bytes("".join(file_lines + "\n").encode())


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float columns first, so that floating-point error cannot misalign the compared rows."""
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return exact_values, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else str(value is None)
        for value in row
    ]


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return type(actual) is type(expected) and actual == expected


def assert_rows_equal(
    df: DataFrame, expected: list[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual = collect_rows(df)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.column_names
    assert_rows_equal(df, collect_rows(expected))
