"""Compare Spark results with DuckDB results and with each other, regardless of row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, Row


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
        return connection.sql(statement).to_arrow_table()


def rows_of(table: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as sorted tuples, with nulls first and float columns as the last sort keys."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    is_float = [pa.types.is_floating(field.type) for field in arrow_table.schema]
    sort_indices = sorted(
        range(arrow_table.num_columns), key=lambda index: is_float[index]
    )
    rows = zip(*(column.to_pylist() for column in arrow_table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def assert_tables_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, comparing floats to ten significant digits."""
    tables = [
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    ]
    columns, expected_columns = (
        [(f.name, str(f.type)) for f in t.schema] for t in tables
    )
    assert columns == expected_columns, f"{columns} != {expected_columns}"
    rows, expected_rows = map(rows_of, tables)
    for row, expected_row in zip(rows, expected_rows):
        assert all(map(_is_close, row, expected_row)), f"{row} != {expected_row}"
    assert len(rows) == len(
        expected_rows
    ), f"{len(rows)} rows instead of {len(expected_rows)}"


def _is_close(value: object, expected: object) -> bool:
    if isinstance(value, float) and isinstance(expected, float):
        return math.isclose(value, expected, rel_tol=1e-10, abs_tol=1e-10)
    return value == expected


def get_compound_ids(row: Row) -> set[str]:
    """Return the distinct, non-empty compound ids of an experiment row."""
    return set((row.experiment_compound_ids or "").split(";")) - {""}
