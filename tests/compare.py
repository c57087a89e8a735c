"""Helpers for comparing query results with DuckDB's results on the same snapshot."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(snapshot: Path | str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the snapshot's tables."""
    with duckdb.connect() as conn:
        for table_path in Path(snapshot).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return pa.table(conn.sql(statement))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and with a tolerance for floats."""
    assert actual.column_names == expected.column_names
    assert list(map(_normalize_type_name, actual.schema.types)) == list(
        map(_normalize_type_name, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _normalize_type_name(arrow_type: pa.DataType) -> str:
    if pa.types.is_list(arrow_type):
        return f"list of {arrow_type.value_type}"
    return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def to_sort_key(value) -> str:
        return f"{value + 0.0:.9g}" if isinstance(value, float) else repr(value)

    rows = zip(*map(_python_values, table.columns), strict=True)
    return sorted(rows, key=lambda row: list(map(to_sort_key, row)))


def _python_values(column: pa.ChunkedArray) -> list:
    """Convert a column to a list, with temporal values as integers since Python dates end in 9999."""
    if pa.types.is_temporal(column.type):
        column = column.cast(f"int{column.type.bit_width}")
    return column.to_pylist()


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-9)
    return got == wanted
