"""Helpers for comparing a job's result with a reference SQL statement that DuckDB runs on the same files."""

import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.sql_statements import load_statement


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with one view per Parquet table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def fetch_statement_rows(folder: str, name: str) -> list[tuple]:
    """Run the named reference statement and return its rows."""
    return connect(folder).sql(load_statement(name)).fetchall()


def _sort_key(row: dict) -> tuple[str, str]:
    non_float_values = [value for value in row.values() if not isinstance(value, float)]
    return repr(non_float_values), repr(
        [value + 0.0 for value in row.values() if isinstance(value, float)]
    )


def _values_match(left, right) -> bool:
    """Compare floats with a tolerance, since sums depend on addition order, and all other values exactly."""
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9)
    return left == right


def _format_row_diff(actual_rows: list[dict], expected_rows: list[dict]) -> str:
    actual = Counter(map(repr, actual_rows))
    expected = Counter(map(repr, expected_rows))
    return f"Surplus rows: {list(actual - expected)[:3]}; missing rows: {list(expected - actual)[:3]}"


def assert_matches_sql(result: DataFrame, sql: str, folder: str) -> None:
    """Assert that ``result`` has the same schema and rows as the output of ``sql``, ignoring row order."""
    expected_table = connect(folder).sql(sql).to_arrow_table()
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected_table.schema, True).simpleString()
    )
    actual_rows = sorted(result.toArrow().to_pylist(), key=_sort_key)
    expected_rows = sorted(expected_table.to_pylist(), key=_sort_key)
    assert len(actual_rows) == len(expected_rows), _format_row_diff(
        actual_rows, expected_rows
    )
    for actual, expected in zip(actual_rows, expected_rows, strict=True):
        differences = {
            name: (actual[name], expected[name])
            for name in actual
            if not _values_match(actual[name], expected[name])
        }
        assert not differences, f"{differences} in {actual}"
