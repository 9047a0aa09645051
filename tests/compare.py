"""Compare query results with the results of their reference SQL."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from castmart import schemas
from castmart.sources.warehouse import STAR_TABLES, Warehouse


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in schemas.SCHEMAS_BY_TABLE:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = f"{path}/*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(statement))


def fact_rows(data_dir: str, condition: str = "true") -> list[SimpleNamespace]:
    """Return the distinct fact table rows that match ``condition``, for brute-force checks."""
    rows = run_sql(f"SELECT DISTINCT * FROM streams_fct WHERE {condition}", data_dir)
    return [SimpleNamespace(**row) for row in rows.to_pylist()]


def known_broadcast_rows(
    data_dir: str, condition: str = "true"
) -> list[SimpleNamespace]:
    """Return the ``fact_rows`` with a non-null ``stream_id``."""
    return fact_rows(data_dir, f"stream_id IS NOT NULL AND {condition}")


def assert_matches_sql(result_df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that columns, types and rows, including duplicates, match the SQL result."""
    actual = result_df.toArrow()
    expected = run_sql(statement, data_dir)
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_star_tables(actual: Warehouse, expected: Warehouse) -> None:
    """Assert that two warehouses have the same rows in all three star schema tables."""
    for name in STAR_TABLES:
        assert_same_rows(actual.read(name).collect(), expected.read(name).collect())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _to_tuples(table: pa.Table) -> Iterable[tuple]:
    return zip(*[column.to_pylist() for column in table.columns])


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
