"""Helpers for comparing query results with each other and with DuckDB, ignoring row order."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files), hive_partitioning=False).create_view(
            path.stem
        )
    return connection


def run_sql(folder: str | Path, sql: str) -> pa.Table:
    """Run `sql` against a dataset in DuckDB and return an Arrow table."""
    with connect_duckdb(folder) as connection:
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual: DataFrame, folder: str | Path, sql: str) -> None:
    """Assert that `actual` matches the schema and rows returned by `sql` on the dataset."""
    expected = run_sql(folder, sql)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual.schema.simpleString() == expected_schema.simpleString()
    assert_same_records(actual.toArrow().to_pylist(), expected.to_pylist())


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that both DataFrames contain the same rows, including duplicates."""
    assert_same_records(actual.toArrow().to_pylist(), expected.toArrow().to_pylist())


def assert_same_records(actual: list[dict], expected: list[dict]) -> None:
    """Assert that records match, including duplicates, with a float tolerance for summation order."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for row, expected_row in zip(
        sorted(actual, key=_record_sort_key),
        sorted(expected, key=_record_sort_key),
        strict=True,
    ):
        is_match = row.keys() == expected_row.keys() and all(
            _is_close(row[c], expected_row[c]) for c in row
        )
        assert is_match, f"\n  found {row}\n expect {expected_row}"


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting only `columns`."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, which may not be final under adaptive execution."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _record_sort_key(record: dict) -> tuple:
    non_float_key = [
        repr(value) if not isinstance(value, float) else "" for value in record.values()
    ]
    return non_float_key, [
        value for value in record.values() if isinstance(value, float)
    ]


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-12)
    return actual == expected
