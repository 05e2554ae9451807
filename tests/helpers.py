"""Test helpers for comparing results, running reference SQL and inspecting query plans."""

import glob
import math
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.portfolios import TABLES, read


def rows_of(result):
    """Convert a DataFrame, an Arrow table or any iterable of rows to a list of tuples."""
    table = result.toArrow() if hasattr(result, "toArrow") else result
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns), strict=True))
    return [tuple(row) for row in table]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows match, ignoring order. Floats may differ by ``tolerance``; NaN does not match null."""

    def sort_key(row):
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            float(f"{value:.6g}") for value in row if isinstance(value, float)
        ]

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(
                left, right, rel_tol=tolerance, abs_tol=tolerance
            )
        return type(left) is type(right) and left == right

    actual = sorted(rows_of(actual), key=sort_key)
    expected = sorted(rows_of(expected), key=sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"


@cache
def plain_sql(folder, statement):
    """Run a DuckDB statement against the tables in ``folder`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.from_arrow(read(folder, name)).create(name)
        return pa.table(connection.sql(statement))


def read_parquet_rows(folder):
    """Read a Parquet directory into a list of dictionaries without Spark."""
    return pq.read_table(folder).to_pylist()


def read_report_lines(folder):
    """Read the lines of a report's single CSV file."""
    [path] = glob.glob(f"{glob.escape(str(folder))}/*.csv")
    return Path(path).read_text().splitlines()


def get_physical_plan(df):
    """Return the executed physical plan of ``df``, or its initial plan if it has not run yet."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
